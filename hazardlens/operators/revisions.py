"""File revisions of landed records: newest-revision upsert, changes, duplicates.

A year's details file is re-issued with a newer ``_cYYYYMMDD`` stamp, so one event
can be landed from several files. The newest revision wins; within a file an event
appears once, so remaining copies are identical deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.columns import CASUALTY_COLUMNS, revision_stamp

KEY = "EVENT_ID"


def _ranked(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_rev", revision_stamp("SOURCE_FILE"))


def latest_revisions(raw: DataFrame, key: str = KEY) -> DataFrame:
    """One record per event: from the file with the greatest revision stamp, then
    the latest LOAD_TS, then the greatest SOURCE_FILE.

    Written as a grouped ``max`` over a struct led by the ordering fields, so the
    reduction is partial on the map side and the same rule merges batches in any
    order: applying it to (table + batch) is an idempotent upsert.
    """
    cols = [c for c in raw.columns if c != key]
    order = [F.col("_rev"), F.col("LOAD_TS"), F.col("SOURCE_FILE")]
    packed = _ranked(raw).select(key, F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                               *[F.col(c) for c in cols]).alias("r"))
    best = packed.groupBy(key).agg(F.max("r").alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols]).select(*raw.columns)


def upsert_latest(current: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Merge a batch of landed records into an event table by the newest-revision
    rule. Replaying a batch, or merging batches in another order, gives the same
    table."""
    return latest_revisions(current.unionByName(batch.select(*current.columns)), key)


def revision_changes(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Casualty values that differ between an event's oldest and newest file
    revision, one row per event and changed column (NULL differs from numbers)."""
    r = _ranked(raw)
    vals = [F.col(c) for c in CASUALTY_COLUMNS]
    packed = F.struct(F.col("_rev").alias("rev"), F.col("LOAD_TS").alias("loaded"),
                      F.col("SOURCE_FILE").alias("file"), *vals)
    # At least two distinct files exactly when the least and greatest differ.
    per_event = r.groupBy(key).agg(
        F.min("SOURCE_FILE").alias("_first"), F.max("SOURCE_FILE").alias("_last"),
        F.min(packed).alias("old"), F.max(packed).alias("new"),
    ).where(F.col("_first") != F.col("_last"))
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                 F.col(f"new.{c}").alias("new_value"))
        for c in CASUALTY_COLUMNS])
    return (
        per_event.select(key, F.col("old.file").alias("old_file"), F.col("new.file").alias("new_file"),
                         F.explode(changes).alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select(key, "c.column_name", "c.old_value", "c.new_value", "old_file", "new_file")
    )


def first_and_last(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Per event the records that ``revision_changes`` compares, with the columns it reads."""
    r = _ranked(raw)
    packed = F.struct("_rev", "LOAD_TS", "SOURCE_FILE", *CASUALTY_COLUMNS)
    both = r.groupBy(key).agg(F.array(F.min(packed), F.max(packed)).alias("ends"))
    return both.select(key, F.explode("ends").alias("r")).select(
        key, "r.SOURCE_FILE", "r.LOAD_TS", *[f"r.{c}" for c in CASUALTY_COLUMNS])


def duplicate_deliveries(raw: DataFrame, key: str = KEY) -> DataFrame:
    """(file, event) pairs landed more than once, and whether all copies agree in
    every column (NULLs counting as equal). Copies agree exactly when the least and
    greatest of the whole rows are equal."""
    whole = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.groupBy("SOURCE_FILE", key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
        .where(F.col("copies") > 1)
        .select("SOURCE_FILE", key, "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )
