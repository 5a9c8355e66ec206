"""End-to-end runs that store every table of the ingest and of the risk model.

``storm_etl_run`` lands and cleans the inputs and stores the panel;
``risk_model_run`` reads those stored tables and stores the map and depot tables.
Both return one row per stored table with its row count. Tables with a county key
are checked for a unique, non-null key before they are written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.operators import evaluation, events, layers, panel, pivot, shapes, siting, vulnerability
from hazardlens.plans.context import StormRisk
from hazardlens.session import lasting_path, read_table, scratch_path, table_path
from hazardlens.sources import csv_files, deliveries, storm_files
from hazardlens.sources.storage import TableStore

log = logging.getLogger(__name__)

TRACTS = "nri_shape_census_tracts"
CENSUS = "census_resilience"
RAW = storm_files.RAW_TABLE
EVENTS = "NOAA_STORM_EVENTS"
QUARANTINE = "NOAA_STORM_EVENTS_QUARANTINE"
TRACT_QUARANTINE = "nri_shape_census_tracts_quarantine"
EPISODES = "NOAA_STORM_EPISODES"
DELIVERIES = "loaded_deliveries"
UPDATES = "monthly_updates"
RISK_LAYER = "disaster_risk_counties_spatial"
TYPE_LAYER = "disasters_type_county"


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count long")


def store_census_csv(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Store the county rows of the published census CSV file, with empty fields as nulls."""
    return store.write(vulnerability.census_counties(csv_files.scan_census_csv(spark, path)), CENSUS, key="county_fips")


def storm_etl_run(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                  raw: DataFrame | None = None) -> DataFrame:
    """Store tract shapes, census counties, the raw table (reused when present),
    cleaned events (invalid dates quarantined) and the county-year panel.

    ``raw`` is a raw table already stored; without it, the landed records are stored first."""
    ctx = StormRisk(spark, data_dir)
    store = store or TableStore(spark, lasting_path(spark, "storm-etl", table_path(data_dir, "storm_details")))
    counts = []
    tracts = store.write(shapes.ingest_tracts(ctx.tracts), TRACTS)
    counts.append((TRACTS, tracts.count()))
    # Checked as delivered: the stored shapes are labelled Web Mercator, whatever they were.
    store.write(shapes.shape_problems(ctx.tracts), TRACT_QUARANTINE)
    census = store.write(layers.ordered_output(ctx.census_counties, "county_fips"), CENSUS, key="county_fips")
    counts.append((CENSUS, census.count()))
    if raw is None:
        raw = storm_files.load_raw_table(spark, store, ctx.details, ctx.selection, RAW)
    counts.append((RAW, raw.count()))
    store.write(events.quarantine_invalid_dates(raw), QUARANTINE)
    clean = store.write(events.clean_events(raw), EVENTS)
    counts.append((EVENTS, clean.count()))
    episodes = panel.county_episodes(events.severe_events(clean))
    stored_panel = store.write(layers.ordered_output(panel.dense_panel(episodes), ["county_fips", "year"]),
                               EPISODES, key=["county_fips", "year"])
    counts.append((EPISODES, stored_panel.count()))
    return _report(spark, counts)


def risk_model_run(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                   seed: int = 36) -> DataFrame:
    """Run the risk model from the stored panel, census and tract shapes to every
    map and depot table. The ingest runs first when its tables are missing."""
    store = store or TableStore(spark, scratch_path(spark, "risk-model"))
    if not store.exists(EPISODES):
        storm_etl_run(spark, data_dir, store)
    ctx = StormRisk(spark, data_dir, seed=seed)
    # The model reads the stored ingest tables instead of rebuilding them.
    ctx.__dict__["panel"] = store.read(EPISODES)
    ctx.__dict__["census_counties"] = store.read(CENSUS)
    ctx.__dict__["tracts"] = store.read(TRACTS).join(
        store.read(TRACT_QUARANTINE), ["TRACTFIPS", "STCOFIPS"], "left_anti")
    try:
        plan = [
            (RISK_LAYER, ctx.risk_layer, "county_fips"),
            ("disaster_risk_clusters", ctx.annual_loss, "county_fips"),
            ("disaster_risk_counties_spatial_corrected", ctx.lonlat, "county_fips"),
            ("strategic_depot_locations", ctx.depots, "depot_id"),
            ("county_depot_assignments", ctx.service_areas, "county_fips"),
            ("strategic_depot_points", siting.depot_points(ctx.depots), "depot_id"),
            ("county_service_areas_spatial",
             siting.service_area_layer(ctx.service_areas, ctx.annual_loss, ctx.lonlat), "county_fips"),
            ("compound_poisson_map", ctx.risk_map, "county_fips"),
        ]
        counts = []
        for name, df, key in plan:
            # County and depot tables are small and read by people: stored sorted.
            counts.append((name, store.write(layers.ordered_output(df, key), name, key=key).count()))
        fit = ctx.severity_params
        log.info("severity fit: shape=%s scale=%s expected_severity=%s n=%s",
                 fit["shape"], fit["scale"], fit["expected_severity"], fit["n"])
        metrics = evaluation.compare_clusterings(ctx.scaled, ctx.geo_risk, ctx.service_areas,
                                                 ctx.risk_clusters).first()
        log.info("clustering metrics: %s", metrics.asDict())
        return _report(spark, counts)
    finally:
        ctx.release()


def landed_files_run(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                     delivered: DataFrame | None = None) -> DataFrame:
    """From delivered CSV files to every stored table: ingest, risk model and the event-type layer.

    ``delivered`` defaults to the folder's table ``storm_csv_files``; for downloaded files,
    pass ``deliveries.read_deliveries(spark, paths)``. Derived tables of an earlier run in
    the same store are replaced.
    """
    store = store or TableStore(spark, scratch_path(spark, "landed-files"))
    if delivered is None:
        delivered = read_table(spark, data_dir, "storm_csv_files")
    ingest = storm_etl_run(spark, data_dir, store, deliveries.land_deliveries(delivered, store, RAW))
    model = risk_model_run(spark, data_dir, store)
    counts = pivot.severe_type_counts(events.direct_severe_events(store.read(EVENTS))).cache()
    try:
        types = pivot.event_type_pivot(counts, pivot.event_type_catalog(counts))
        layer = store.write(pivot.event_type_layer(store.read(RISK_LAYER), types), TYPE_LAYER, key="county_fips")
        return ingest.unionByName(model).unionByName(_report(spark, [(TYPE_LAYER, layer.count())]))
    finally:
        counts.unpersist()


def update_tables(delivered: DataFrame, store: TableStore, month: dt.date) -> None:
    """Add one month's deliveries to the raw, event and panel tables, all in one step.

    Deliveries that an earlier run has loaded are skipped before their text is read. The panel
    is rebuilt from the stored events, since a new year or county changes its whole extent.
    """
    if store.exists(DELIVERIES):
        delivered = delivered.join(store.read(DELIVERIES).select("delivery_id"), "delivery_id", "left_anti")
    with store.together():
        screened = store.write(deliveries.screen_deliveries(delivered).withColumn("month", F.lit(month)), DELIVERIES, "append")
        deliveries.warn_of_unread(store.write(
            screened.where("selected AND status != 'ok'").drop("month"), deliveries.UNREAD_TABLE))
        landed = store.write(deliveries.delivered_records(delivered), f"{RAW}__{month}", partition_by="FILE_YEAR")
        store.write(events.quarantine_invalid_dates(landed), QUARANTINE, "append")
        clean = store.write(events.clean_events(landed), EVENTS, "append")
        # Last, since it moves the month's files to the raw table.
        store.write_partitions(f"{RAW}__{month}", RAW, "FILE_YEAR", replaced=())
        store.drop(f"{RAW}__{month}")
        years = store.write(panel.dense_panel(panel.county_episodes(events.severe_events(clean))), EPISODES,
                            key=["county_fips", "year"])
        counts = [(month, clean.count(), years.count())]
        store.write(store.spark.createDataFrame(counts, "month date, event_rows long, panel_rows long"), UPDATES, "append")


def landed_files_update(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the stored tables up to date month by month, as files were delivered.

    Returns one row per calendar month with a delivery: what landed, what was loaded and how
    many rows the tables then had. Months that an earlier call has finished are not run again.
    """
    store = store or TableStore(spark, scratch_path(spark, "monthly-updates"))
    delivered = read_table(spark, data_dir, "storm_csv_files").withColumn("_month", F.trunc("landed_at", "month"))
    done = {row["month"] for row in store.read(UPDATES).collect()} if store.exists(UPDATES) else set()
    for month in sorted({row["_month"] for row in delivered.select("_month").distinct().collect()} - done):
        update_tables(delivered.where(F.col("_month") == F.lit(month)).drop("_month"), store, month)
    loaded = F.col("selected") & (F.col("status") == "ok")
    months = store.read(DELIVERIES).groupBy("month").agg(
        F.count("*").alias("deliveries"), F.count_if(loaded).alias("loaded"),
        F.coalesce(F.sum(F.when(loaded, F.col("record_count"))), F.lit(0)).alias("records_added"))
    # One row a month: always small enough for one ordered window.
    so_far = F.sum("records_added").over(Window.partitionBy(F.lit(0)).orderBy("month"))
    return months.withColumn("raw_rows", so_far).join(store.read(UPDATES), "month").select(
        "month", "deliveries", "loaded", "records_added", "raw_rows", "event_rows", "panel_rows")
