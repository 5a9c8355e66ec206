"""Cleaning landed storm records into dated county events, and event summaries.

A landed record becomes an event when its begin date can be formed; otherwise it
goes to a quarantine with the reason. Its county key is composed from the typed
state and county codes and must pass the county range rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.columns import (
    CASUALTY_COLUMNS, DIRECT_CASUALTY_COLUMNS, any_positive, compose_fips, date_problem, dollars, event_date,
    fips_in_range, null_as_zero_sum, padded_county, padded_state, state_of,
)

EVENT_COLUMNS = [
    "EPISODE_ID", "EVENT_ID", "EVENT_TYPE", "CZ_FIPS", "STATE_FIPS",
    "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT",
    "DAMAGE_PROPERTY", "DATE", "YEAR", "CO_FIPS",
]


def clean_events(raw: DataFrame, extra=()) -> DataFrame:
    """Dated county events from landed records.

    DATE comes from BEGIN_YEARMONTH and BEGIN_DAY (rows without a valid date are
    left to ``quarantine_invalid_dates``); STATE_FIPS and CZ_FIPS are padded codes;
    CO_FIPS is their concatenation and must pass the range rule. Repeats are kept.
    ``extra`` names further columns to keep as they are.
    """
    parsed = raw.select(
        "EPISODE_ID", "EVENT_ID", "EVENT_TYPE",
        padded_county("CZ_FIPS").alias("CZ_FIPS"), padded_state("STATE_FIPS").alias("STATE_FIPS"),
        *CASUALTY_COLUMNS, "DAMAGE_PROPERTY", *extra,
        event_date("BEGIN_YEARMONTH", "BEGIN_DAY").alias("DATE"),
    )
    return (
        parsed.withColumn("CO_FIPS", F.concat("STATE_FIPS", "CZ_FIPS"))
        .where(F.col("DATE").isNotNull() & fips_in_range("CO_FIPS"))
        .withColumn("YEAR", F.year("DATE"))
        .select(*EVENT_COLUMNS, *extra)
    )


def quarantine_invalid_dates(raw: DataFrame) -> DataFrame:
    """Landed records whose begin date cannot be formed, with the reason.

    Together with the rows that get a DATE in ``clean_events`` (before the range
    rule) these are all landed rows, each once.
    """
    reason = date_problem("BEGIN_YEARMONTH", "BEGIN_DAY")
    return (
        raw.select("EVENT_ID", "SOURCE_FILE", "BEGIN_YEARMONTH", "BEGIN_DAY", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def county_code_audit(raw: DataFrame) -> DataFrame:
    """How each stored (STATE_FIPS, CZ_FIPS, CZ_TYPE) composes into a county key.

    Grouping first and composing afterwards keeps the expression work to one
    evaluation per distinct combination.
    """
    combos = raw.groupBy("STATE_FIPS", "CZ_FIPS", "CZ_TYPE").agg(F.count(F.lit(1)).alias("row_count"))
    co = compose_fips("STATE_FIPS", "CZ_FIPS")
    return combos.select(
        "STATE_FIPS", "CZ_FIPS", "CZ_TYPE",
        co.alias("co_fips"),
        fips_in_range(co).alias("in_range"),
        "row_count",
    )


def severe_events(events: DataFrame) -> DataFrame:
    """Events with any injury or death, direct or indirect (the risk model's input)."""
    return events.where(any_positive(CASUALTY_COLUMNS))


def direct_severe_events(events: DataFrame) -> DataFrame:
    """Events with a direct injury or direct death (the event-type breakdown's input)."""
    return events.where(any_positive(DIRECT_CASUALTY_COLUMNS))


def state_year_casualties(events: DataFrame) -> DataFrame:
    """Events, severe events, injuries and deaths per state and year."""
    inj = F.coalesce(F.col("INJURIES_DIRECT"), F.lit(0)) + F.coalesce(F.col("INJURIES_INDIRECT"), F.lit(0))
    dth = F.coalesce(F.col("DEATHS_DIRECT"), F.lit(0)) + F.coalesce(F.col("DEATHS_INDIRECT"), F.lit(0))
    return (
        events.groupBy(state_of("CO_FIPS").alias("state_fips"), F.col("YEAR").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(any_positive(CASUALTY_COLUMNS), 1)).alias("severe_events"),
            F.sum(inj).cast("long").alias("injuries"),
            F.sum(dth).cast("long").alias("deaths"),
        )
    )


def county_damage_totals(latest: DataFrame) -> DataFrame:
    """Events and reported property and crop damage in dollars per county and year.

    ``latest`` holds each event once. Damage that can't be read adds nothing and is
    counted in ``unreadable``.
    """
    kinds = {"property_damage": "DAMAGE_PROPERTY", "crop_damage": "DAMAGE_CROPS"}
    unreadable = sum((F.count_if(F.col(c).isNotNull() & dollars(c).isNull()) for c in kinds.values()), F.lit(0))
    return clean_events(latest, ["DAMAGE_CROPS"]).groupBy(
        F.col("CO_FIPS").alias("county_fips"), F.col("YEAR").alias("year")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.coalesce(F.sum(dollars(c)), F.lit(0.0)).alias(name) for name, c in kinds.items()],
        unreadable.cast("long").alias("unreadable"))


def event_type_trends(severe: DataFrame) -> DataFrame:
    """Severe events per event label and year, with the counties hit and casualties.

    Distinct counties are counted in two grouping steps (label, year, county and
    then label, year), both combined on the map side, instead of a distinct
    aggregate that would copy every row.
    """
    per_county = severe.groupBy("EVENT_TYPE", F.col("YEAR").alias("year"), "CO_FIPS").agg(
        F.count(F.lit(1)).alias("n"), F.sum(null_as_zero_sum(CASUALTY_COLUMNS)).alias("c"))
    return per_county.groupBy("EVENT_TYPE", "year").agg(
        F.sum("n").alias("event_count"),
        F.count(F.col("CO_FIPS")).alias("counties"),
        F.sum("c").cast("long").alias("casualties"),
    )


def late_file_rows(raw: DataFrame) -> DataFrame:
    """Records landed in a later year's file than the year their event began."""
    dated = raw.select(
        "FILE_YEAR", "EVENT_ID",
        F.year(event_date("BEGIN_YEARMONTH", "BEGIN_DAY")).alias("event_year"),
    )
    per_event = (
        dated.where(F.col("event_year") < F.col("FILE_YEAR"))
        .groupBy(F.col("FILE_YEAR").alias("file_year"), "event_year", "EVENT_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_event.groupBy("file_year", "event_year").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("event_count"))
