"""Rolling severe events up to episodes and to a gap-free county-by-year panel."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import materialize

CASUALTY_SUMS = [
    ("deaths_direct", "DEATHS_DIRECT"),
    ("deaths_indirect", "DEATHS_INDIRECT"),
    ("injuries_direct", "INJURIES_DIRECT"),
    ("injuries_indirect", "INJURIES_INDIRECT"),
]
PANEL_TOTALS = [f"total_{name}" for name, _ in CASUALTY_SUMS]


def _joined_set(c: str) -> F.Column:
    """Distinct non-null values, sorted by code point, joined by ', ' ('' if none)."""
    return F.array_join(F.array_sort(F.collect_set(c)), ", ")


def county_episodes(severe: DataFrame) -> DataFrame:
    """One row per (county, episode, year) of severe events.

    Casualty sums count repeats and skip NULLs (0 when all are NULL); the label set
    is joined into one string; ``first_date`` is the DATE of the row with the
    smallest EVENT_ID, then the smallest DATE. Events without an episode id are
    left out. The grouping key includes the episode, so no group is larger than
    one episode's events in one county-year, however hot the county.
    """
    sums = [F.coalesce(F.sum(src), F.lit(0)).cast("long").alias(name) for name, src in CASUALTY_SUMS]
    return (
        severe.where(F.col("EPISODE_ID").isNotNull())
        .groupBy(
            F.col("CO_FIPS").alias("county_fips"),
            F.col("EPISODE_ID").alias("episode_id"),
            F.col("YEAR").alias("year"),
        )
        .agg(*sums, _joined_set("EVENT_TYPE").alias("event_types"),
             F.min(F.struct("EVENT_ID", "DATE"))["DATE"].alias("first_date"))
    )


def annual_episodes(episodes: DataFrame) -> DataFrame:
    """Per county and year: episode count, casualty totals, joined label strings and
    the first date of the episode with the smallest id."""
    sums = [F.sum(name).cast("long").alias(f"total_{name}") for name, _ in CASUALTY_SUMS]
    return episodes.groupBy("county_fips", "year").agg(
        F.count(F.lit(1)).alias("event_count"),
        *sums,
        _joined_set("event_types").alias("event_types"),
        F.min(F.struct("episode_id", "first_date"))["first_date"].alias("first_event_date"),
    )


def year_bounds(df: DataFrame, year: str = "year") -> tuple[int | None, int | None]:
    """Least and greatest year of a table (one small aggregate)."""
    row = df.agg(F.min(year), F.max(year)).first()
    return row[0], row[1]


def dense_panel(episodes: DataFrame) -> DataFrame:
    """Gap-free panel: every county of ``episodes`` for every year from the least
    to the greatest year there.

    The per county-year roll-up (at most counties x years rows) is cached, so the
    year range, the county list and the observed rows all come from one pass over
    the episodes. The year range is two scalars, so each county expands locally
    with ``explode(sequence(lo, hi))`` -- no cross join -- and the observed
    county-years are attached with a left join on the full key. Years without
    episodes get 0 counts, '' for labels and a NULL date.

    The result is checkpointed to the shared checkpoint folder: later steps and
    retries start from the panel, not from the event scan behind it.
    """
    annual = annual_episodes(episodes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lo, hi = year_bounds(annual)
        if lo is None:
            return materialize(_panel_columns(annual))
        frame = (
            annual.select("county_fips").distinct()
            .select("county_fips", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
        )
        zeros = {"event_count": 0, **{c: 0 for c in PANEL_TOTALS}, "event_types": ""}
        return materialize(_panel_columns(frame.join(annual, ["county_fips", "year"], "left").fillna(zeros)))
    finally:
        annual.unpersist()


def _panel_columns(df: DataFrame) -> DataFrame:
    return df.select("county_fips", F.col("year").cast("int"), "event_count", *PANEL_TOTALS,
                     "event_types", "first_event_date")


def multi_county_episodes(episodes: DataFrame) -> DataFrame:
    """Reach of each severe episode: counties, years, date span and casualties."""
    casualties = sum((F.col(name) for name, _ in CASUALTY_SUMS), F.lit(0))
    # One episode touches few counties and years, so their sets stay small.
    return episodes.groupBy("episode_id").agg(
        F.size(F.collect_set("county_fips")).cast("long").alias("counties"),
        F.size(F.collect_set("year")).cast("long").alias("years"),
        F.min("first_date").alias("first_date"),
        F.max("first_date").alias("last_date"),
        F.sum(casualties).cast("long").alias("casualties"),
    )


def county_dry_spells(panel: DataFrame) -> DataFrame:
    """Each county's longest run of consecutive panel years without an episode.

    Runs are found with the gaps-and-islands trick (year minus its rank among the
    county's quiet years is constant within a run). Windows are partitioned by
    county, so each holds only that county's panel years.
    """
    quiet = panel.where(F.col("event_count") == 0).select(
        "county_fips", "year",
        (F.col("year") - F.row_number().over(Window.partitionBy("county_fips").orderBy("year"))).alias("run"),
    )
    runs = quiet.groupBy("county_fips", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("year").alias("gap_start"), F.max("year").alias("gap_end"),
    )
    best = runs.groupBy("county_fips").agg(
        F.max(F.struct("length", (-F.col("gap_start")).alias("neg_start"), "gap_start", "gap_end")).alias("b")
    ).select("county_fips", F.col("b.length").alias("longest_gap"),
             F.col("b.gap_start").alias("gap_start"), F.col("b.gap_end").alias("gap_end"))
    lo, hi = year_bounds(panel)
    current = panel.groupBy("county_fips").agg(
        F.max(F.when(F.col("event_count") > 0, F.col("year"))).alias("last_active")
    ).select(
        "county_fips",
        (F.lit(hi) - F.coalesce(F.col("last_active"), F.lit(lo - 1 if lo is not None else 0)))
        .cast("int").alias("current_gap"),
    )
    return (
        current.join(best, "county_fips", "left")
        .select("county_fips", F.coalesce("longest_gap", F.lit(0)).cast("int").alias("longest_gap"),
                "gap_start", "gap_end", "current_gap")
    )
