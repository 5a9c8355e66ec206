"""Structured Streaming versions of the storm ingest.

Records arrive as Parquet files in a landing location. Three streams are offered:

* ``run_event_cleaning`` appends cleaned county events to an event table and
  records with an impossible begin date to a quarantine table.
* ``run_latest_revision`` keeps an event table upserted by EVENT_ID under the
  newest-revision rule.
* ``run_county_year_counts`` keeps running severe-event counts, distinct episodes
  and casualties per county and year; late reports update earlier years.

Every sink is a ``foreachBatch`` that is idempotent per batch: rows go to a folder
named after the batch id, which a replayed batch overwrites. Keyed tables are kept as
such a log of changes. At the end of a run the log is reduced to one row per key in a
new folder, so that nothing stored is ever replaced in place. A log of a single batch that
has one row per key is the table itself. With the checkpoint that
Structured Streaming keeps, a stream stopped at any point resumes without loss or
duplicates. Runs use the available-now trigger; a long-running deployment would
pass a processing-time trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.columns import CASUALTY_COLUMNS, null_as_zero_sum
from hazardlens.operators import events, revisions
from hazardlens.sources.storm_files import landed_records


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType, selection: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of selected files as they land, tagged with FILE_YEAR."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landed_records(reader.parquet(landing), selection)


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the batches appended to a table."""
    if not _path_exists(spark, path):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    return [f"{path}/{name}" for f in found if (name := f.getPath().getName()).startswith("batch_id=")]


def _publish(table: DataFrame, out: str, name: str) -> str:
    """Write a new version of a keyed table beside the older ones; returns its path."""
    path = f"{out}/{name}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(path)
    return path


def _run(query) -> None:
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()


def run_event_cleaning(spark: SparkSession, landing: str, schema: T.StructType, selection: DataFrame,
                       out: str, max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Clean landing records continuously; returns the event and quarantine paths."""
    events_path, quarantine_path = f"{out}/events", f"{out}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _append_batch(events.clean_events(batch), events_path, batch_id)
        _append_batch(events.quarantine_invalid_dates(batch), quarantine_path, batch_id)
        batch.unpersist()

    stream = landed_stream(spark, landing, schema, selection, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    return events_path, quarantine_path


def _with_batch_id(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], full)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a batch-appended table (without the batch id)."""
    return _with_batch_id(spark, path, schema).drop("batch_id")


def run_latest_revision(spark: SparkSession, landing: str, schema: T.StructType, selection: DataFrame,
                        out: str, max_files_per_trigger: int | None = None) -> str:
    """Keep each event's newest revision as records arrive; returns the path of the
    event table as of this run."""
    changes = f"{out}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append_batch(revisions.latest_revisions(batch), changes, batch_id)

    stream = landed_stream(spark, landing, schema, selection, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    if len(batches := _batches(spark, changes)) == 1:
        return batches[0]
    return _publish(revisions.latest_revisions(read_appended(spark, changes, stream.schema)), out, "latest")


def run_revision_changes(spark: SparkSession, landing: str, schema: T.StructType, selection: DataFrame,
                         out: str, max_files_per_trigger: int | None = None) -> str:
    """Keep the list of events whose casualty values were revised; returns its path.

    Of each event and batch only the oldest and the newest record are stored. The
    changes follow from the oldest and newest of all batches, in whatever order they came.
    """
    ends = f"{out}/ends"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append_batch(revisions.first_and_last(batch), ends, batch_id)

    stream = landed_stream(spark, landing, schema, selection, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    stored = read_appended(spark, ends, revisions.first_and_last(stream).schema)
    return _publish(revisions.revision_changes(stored), out, "revision-changes")


def run_county_year_counts(spark: SparkSession, landing: str, schema: T.StructType, selection: DataFrame,
                           out: str, max_files_per_trigger: int | None = None) -> str:
    """Keep running severe-event counts per county and year; returns the table path.

    The running state lives in Structured Streaming's state store, one small entry per
    county, year and episode. No watermark is set, because late reports must still
    update old years.
    """
    changes, key = f"{out}/changes", ["county_fips", "year", "EPISODE_ID"]
    stream = landed_stream(spark, landing, schema, selection, max_files_per_trigger)
    severe = events.severe_events(events.clean_events(stream))
    counts = severe.groupBy(F.col("CO_FIPS").alias("county_fips"), F.col("YEAR").alias("year"), "EPISODE_ID").agg(
        F.count(F.lit(1)).alias("severe_events"),
        F.sum(null_as_zero_sum(CASUALTY_COLUMNS)).cast("long").alias("casualties"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch, changes, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{out}/_checkpoint"))
    newest = _with_batch_id(spark, changes, counts.schema).groupBy(*key).agg(
        F.max_by(F.struct("severe_events", "casualties"), "batch_id").alias("r"))
    return _publish(newest.groupBy("county_fips", "year").agg(
        F.sum("r.severe_events").alias("severe_events"),
        F.count("EPISODE_ID").alias("episodes"),
        F.sum("r.casualties").alias("casualties")), out, "counts")
