"""Jobs over a folder of input tables, one per published result.

Each function takes a session and the folder holding ``storm_files``,
``storm_details``, ``census_vulnerability`` and ``tract_shapes`` (Parquet) and
returns the result as a ``DataFrame``. Column names and order are part of each
result's interface.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import (
    approx, bootstrap, capacity, events, frequency, hot_spots, layers, locate, panel, pivot, return_periods,
    revisions, scenarios, segments, shapes, shrinkage, siting, vulnerability,
)
from hazardlens.plans import runs
from hazardlens.plans.context import StormRisk
from hazardlens.session import lasting_path, read_table, scratch_path, table_path
from hazardlens.sources import deliveries, storm_files
from hazardlens.sources.storage import TableStore
from hazardlens.streaming import ingest


def _ctx(spark: SparkSession, data_dir: str, **kw) -> StormRisk:
    return StormRisk(spark, data_dir, **kw)


# ------------------------------------------------------------------ ingest

def storm_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details files of the listing for file years 1999-2024, every revision."""
    return _ctx(spark, data_dir).selection


def storm_raw_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land the selected files into the raw table (partitioned by file year, resumable), or
    reuse it where an earlier call over the same files has stored it."""
    ctx = _ctx(spark, data_dir)
    store = store or TableStore(spark, lasting_path(spark, "storm-etl", table_path(data_dir, "storm_details")))
    return storm_files.load_raw_table(spark, store, ctx.details, ctx.selection)


def landed_file_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file: selected or not, readable or why not, its records and its columns."""
    return deliveries.screen_deliveries(read_table(spark, data_dir, "storm_csv_files"))


def landed_csv_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the records of all readable delivered files in the raw table and return them."""
    store = store or TableStore(spark, scratch_path(spark, "delivered-ingest"))
    return deliveries.land_deliveries(read_table(spark, data_dir, "storm_csv_files"), store)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per selected file, plus a grand-total row."""
    ctx = _ctx(spark, data_dir)
    return storm_files.ingest_summary(ctx.raw, ctx.selection)


def census_county_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).census_counties


def county_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return vulnerability.county_key_violations(_ctx(spark, data_dir).census_counties)


def tract_shape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.ingest_tracts(_ctx(spark, data_dir).tracts)


def tract_shape_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.shape_problems(_ctx(spark, data_dir).tracts)


# ------------------------------------------------------------ landed records

def latest_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.latest_revisions(_ctx(spark, data_dir).raw)


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_changes(_ctx(spark, data_dir).raw)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.duplicate_deliveries(_ctx(spark, data_dir).raw)


def late_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.late_file_rows(_ctx(spark, data_dir).raw)


# ------------------------------------------------------------------ events

def clean_storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).clean


def invalid_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.quarantine_invalid_dates(_ctx(spark, data_dir).raw)


def county_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.county_code_audit(_ctx(spark, data_dir).raw)


def severe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).severe


def direct_severe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).direct


def state_year_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.state_year_casualties(_ctx(spark, data_dir).clean)


def county_damage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported damage in dollars per county and year, each event's newest revision only."""
    return events.county_damage_totals(revisions.latest_revisions(_ctx(spark, data_dir).raw))


def event_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_type_trends(_ctx(spark, data_dir).severe)


def event_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).type_catalog


def severe_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).type_counts


def event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).type_pivot


def event_type_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """County risk layer (boundary and frequency) with the per-label counts."""
    ctx = _ctx(spark, data_dir)
    return pivot.event_type_layer(ctx.risk_layer, ctx.type_pivot)


def approx_distinct_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_episodes(_ctx(spark, data_dir).severe)


# ------------------------------------------------------------------- panel

def county_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).episodes


def county_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).panel


def multi_county_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.multi_county_episodes(_ctx(spark, data_dir).episodes)


def county_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.county_dry_spells(_ctx(spark, data_dir).panel)


def county_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).frequency


def top_frequency_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.top_frequency_counties(_ctx(spark, data_dir).frequency)


def county_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.county_frequency_rank(_ctx(spark, data_dir).frequency)


def state_frequency_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.state_frequency_gini(_ctx(spark, data_dir).frequency)


def state_frequency_lorenz(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.state_frequency_lorenz(_ctx(spark, data_dir).frequency)


def frequency_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.frequency_shift_test(_ctx(spark, data_dir).panel)


def poisson_dispersion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.poisson_dispersion_test(_ctx(spark, data_dir).panel)


def county_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.county_rate_trend(_ctx(spark, data_dir).panel)


# --------------------------------------------------------- census, severity

def vulnerability_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).vulnerability_means.select("state_fips", "pred12_mean", "pred3_mean", "counties")


def vulnerability_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).imputed.select(*vulnerability.IMPUTATION_COLUMNS)


def casualty_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).intensity


def severity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).severity_sample


def severity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).severity_fit


def severity_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap intervals of the severity fit, resampling whole counties."""
    ctx = _ctx(spark, data_dir)
    return bootstrap.severity_interval(ctx.severity_sample, ctx.severity_fit, seed=ctx.seed)


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_intensity_quantiles(_ctx(spark, data_dir).severity_sample)


def loss_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scenarios


def county_annual_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).annual_loss


def loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yearly intensity per county against its simulated loss percentiles."""
    ctx = _ctx(spark, data_dir)
    return scenarios.loss_backtest(ctx.intensity, ctx.annual_loss)


# ------------------------------------------------------------ map layers

def county_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).boundaries


def located_event_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """County that contains each event's begin point, against the county that its codes name."""
    ctx = _ctx(spark, data_dir)
    return locate.located_event_counties(revisions.latest_revisions(ctx.raw), ctx.boundaries)


def boundary_wkt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.boundary_wkt(_ctx(spark, data_dir).boundaries)


def county_risk_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).risk_layer


def lonlat_risk_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).lonlat


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).centroids


def county_geo_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).geo_risk


def missing_map_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return layers.missing_map_counties(ctx.lonlat, ctx.frequency)


def national_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return layers.national_averages(layers.mapped_risk_rows(ctx.lonlat, ctx.annual_loss))


def compound_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).risk_map


# ------------------------------------------------------------------ siting

def scaled_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).scaled


def depot_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).service_areas


def depot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).depots


def depot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return siting.depot_points(_ctx(spark, data_dir).depots)


def service_area_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return siting.service_area_layer(ctx.service_areas, ctx.annual_loss, ctx.lonlat)


def risk_weighted_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).risk_clusters


def depot_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return siting.depot_count_sweep(_ctx(spark, data_dir).scaled)


def depot_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depot: counties, loss served and its share, and distances from the
    counties it serves (mean, loss-weighted, greatest)."""
    ctx = _ctx(spark, data_dir)
    return siting.depot_load_balance(ctx.service_areas, ctx.geo_risk, ctx.depots)


def depot_travel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depot the loss served, and that loss weighted by the distance to the depot."""
    ctx = _ctx(spark, data_dir)
    return siting.depot_travel_load(ctx.service_areas, ctx.geo_risk, ctx.depots)


def cluster_loss_lorenz(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly the clusters of both layouts share the simulated loss."""
    curve = frequency.lorenz_curve(cluster_risk_totals(spark, data_dir), "total_loss", "clustering")
    return curve.select("clustering", "position", F.col("population_share").alias("cluster_share"),
                        F.col("value_share").alias("loss_share"))


def cluster_risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = _ctx(spark, data_dir)
    return siting.cluster_risk_totals(ctx.geo_risk, ctx.service_areas, ctx.risk_clusters)


def _state_points(ctx: StormRisk) -> DataFrame:
    return ctx.scaled.withColumn("state_fips", F.left(F.col("county_fips"), F.lit(2)))


# --------------------------------------------------------------- streaming

def _landing(data_dir: str, name: str = "storm_details") -> str:
    """Streaming source path of a landed table: its folder, or a glob for a single file."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if os.path.isdir(path) else path + "*"


def stream_event_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events appended by the streaming ingest, after all landed records."""
    ctx = _ctx(spark, data_dir)
    out = scratch_path(spark, "stream-clean")
    events_path, _ = ingest.run_event_cleaning(spark, _landing(data_dir), ctx.details.schema, ctx.selection, out)
    return ingest.read_appended(spark, events_path, ctx.clean.schema)


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event table upserted by the streaming ingest under the newest-revision rule."""
    ctx = _ctx(spark, data_dir)
    out = scratch_path(spark, "stream-latest")
    table = ingest.run_latest_revision(spark, _landing(data_dir), ctx.details.schema, ctx.selection, out)
    return spark.read.parquet(table).select(*ctx.raw.columns)


def stream_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose casualty values were revised, kept up to date by the streaming ingest."""
    ctx = _ctx(spark, data_dir)
    out = scratch_path(spark, "stream-revisions")
    return spark.read.parquet(ingest.run_revision_changes(
        spark, _landing(data_dir), ctx.details.schema, ctx.selection, out))


def stream_county_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running severe-event counts per county and year kept by the streaming ingest."""
    ctx = _ctx(spark, data_dir)
    out = scratch_path(spark, "stream-counts")
    table = ingest.run_county_year_counts(spark, _landing(data_dir), ctx.details.schema, ctx.selection, out)
    return spark.read.parquet(table).select("county_fips", "year", "severe_events", "episodes", "casualties")


# ----------------------------------------------------- rates, losses and plans

def county_change_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of years with a steady rate of severe episodes, per county."""
    return segments.change_years(_ctx(spark, data_dir).panel)


def smoothed_county_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe episodes per 100,000 people and year, counted and drawn towards the common rate."""
    ctx = _ctx(spark, data_dir)
    return shrinkage.smoothed_rates(ctx.census_counties, ctx.frequency)


def state_loss_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly loss that each state and the nation see exceeded once in 50, 100 and 250 years."""
    ctx = _ctx(spark, data_dir)
    fit = ctx.severity_params
    return return_periods.state_return_periods(ctx.frequency, fit["shape"], fit["scale"])


def county_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual the rate of each county and its neighbours is."""
    ctx = _ctx(spark, data_dir)
    return hot_spots.county_hot_spots(ctx.lonlat, ctx.centroids)


def depot_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of each county that each depot serves, when none takes much more than an even share."""
    ctx = _ctx(spark, data_dir)
    return capacity.depot_capacity_plan(ctx.depots, ctx.geo_risk)


# --------------------------------------------------------------- full runs

def storm_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every ingest table and report their row counts."""
    return runs.storm_etl_run(spark, data_dir)


def risk_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every risk-model table and report their row counts."""
    return runs.risk_model_run(spark, data_dir)


def landed_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn delivered CSV files into every stored table and report their row counts."""
    return runs.landed_files_run(spark, data_dir)


def landed_files_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the raw, event and panel tables up to date month by month, as files are delivered."""
    return runs.landed_files_update(spark, data_dir)
