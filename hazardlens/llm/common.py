"""Helpers shared by the corpus operators: word patterns, running totals, written tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.session import scratch_path

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each query as soon as the query is done."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs a re-read and not a repeat of the work behind the table.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_start(rows: DataFrame, group: list[str], bucket: str, order: list[Column],
                  value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``bucket``, then ``order``. Only the per-bucket sums are ordered
    across buckets, so a group that holds much of the data is still summed by many tasks.
    ``group`` and ``bucket`` must not be null.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
            .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(base, keys)
            .withColumn(out, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_base"))
