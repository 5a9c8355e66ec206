"""Per-county counts of severe events by event label, as a wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hazardlens.functions.columns import safe_column_name


def event_type_catalog(direct: DataFrame) -> DataFrame:
    """Distinct non-null labels with their pivot column name and whether another
    label cleans to the same name.

    ``direct`` is any table with an ``EVENT_TYPE`` column: the events themselves,
    or their per-county counts, which hold the same labels in far fewer rows."""
    labels = direct.where(F.col("EVENT_TYPE").isNotNull()).select("EVENT_TYPE").distinct()
    named = labels.withColumn("column_name", F.concat(safe_column_name("EVENT_TYPE"), F.lit("_severe")))
    return named.withColumn(
        "clash", F.count(F.lit(1)).over(Window.partitionBy("column_name")) > 1)


def severe_type_counts(direct: DataFrame) -> DataFrame:
    """Events (not episodes) with direct casualties per county and label."""
    return direct.groupBy(F.col("CO_FIPS").alias("county_fips"), "EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("event_count"))


def event_type_pivot(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per county, one ``<label>_severe`` count column per cleaned label name
    (0 when absent), the number of distinct labels seen and the total events.

    Labels that clean to the same name (such as 'HAIL' and 'Hail') share one column,
    which holds their summed counts; the catalog marks them as clashing. The labels,
    which name the columns, are collected to the driver.
    """
    entries = catalog.orderBy("column_name", "EVENT_TYPE").collect()
    labels_by_column: dict[str, list[str]] = {}
    for e in entries:
        labels_by_column.setdefault(e.column_name, []).append(e.EVENT_TYPE)
    c = counts.where(F.col("county_fips").isNotNull())
    cols = [F.sum(F.when(F.col("EVENT_TYPE").isin(labels), F.col("event_count")).otherwise(0))
            .cast("long").alias(name) for name, labels in labels_by_column.items()]
    return c.groupBy("county_fips").agg(
        *cols,
        # The counts hold one row per county and label, so this counts labels.
        F.count("EVENT_TYPE").alias("severe_event_types"),
        F.sum("event_count").cast("long").alias("total_severe_events"),
    )


def event_type_layer(spatial: DataFrame, pivot: DataFrame) -> DataFrame:
    """The county risk layer with per-label counts; counties without severe events
    keep NULL counts."""
    return spatial.join(pivot, "county_fips", "left")
