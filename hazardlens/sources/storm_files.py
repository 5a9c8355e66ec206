"""Selecting and landing the yearly storm-event detail files.

The file server lists details, fatalities and locations files for many years and
revisions. Only details files whose name starts with the expected prefix and whose
year lies in the study range are landed. Each landed record keeps the name of its
file (``SOURCE_FILE``) and gets the file's year (``FILE_YEAR``).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.functions.columns import revision_stamp, year_from_filename
from hazardlens.sources.storage import TableStore

log = logging.getLogger(__name__)

FIRST_YEAR = 1999
LAST_YEAR = 2024
RAW_TABLE = "noaa_stormevents_ftp_all"


def in_study_range(name: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Whether a file name is that of a details file of a year in the range."""
    return F.coalesce(year_from_filename(name).between(first_year, last_year), F.lit(False))


def select_detail_files(listing: DataFrame, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR) -> DataFrame:
    """Details files of the listing whose captured year lies in the range, inclusive.

    Every revision of a year is kept, also superseded and empty ones; names in
    sub-folders or with another prefix or letter case do not match.
    """
    year = year_from_filename("file_name")
    return (
        listing.select(
            "file_name",
            year.alias("file_year"),
            revision_stamp("file_name").alias("revision"),
            "size_bytes",
            "modified_at",
        )
        .where(in_study_range("file_name", first_year, last_year))
    )


def landed_records(details: DataFrame, selection: DataFrame) -> DataFrame:
    """Records of the selected files, tagged with ``FILE_YEAR``. ``details`` may be a stream."""
    names = selection.select(F.col("file_name").alias("_selected"))
    kept = details.join(names, F.col("SOURCE_FILE") == F.col("_selected"), "left_semi")
    return kept.withColumn("FILE_YEAR", year_from_filename("SOURCE_FILE"))


def ingest_summary(raw: DataFrame, selection: DataFrame) -> DataFrame:
    """Landed rows per selected file, plus a total row with NULL name and year.

    Files without rows appear with ``row_count`` 0. Each row also carries the
    least and greatest ``FILE_YEAR`` among the rows it covers.
    """
    per_file = raw.groupBy(F.col("SOURCE_FILE").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("FILE_YEAR").alias("min_file_year"),
        F.max("FILE_YEAR").alias("max_file_year"),
    )
    files = (
        selection.select("file_name", "file_year")
        .join(per_file, "file_name", "left")
        .select("file_name", "file_year",
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                "min_file_year", "max_file_year")
    )
    total = per_file.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.min("min_file_year").alias("min_file_year"),
        F.max("max_file_year").alias("max_file_year"),
    ).select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("file_year"),
             "row_count", "min_file_year", "max_file_year")
    return files.unionByName(total)


def empty_files(summary: DataFrame) -> DataFrame:
    """Selected files that landed no rows (empty or unreadable)."""
    return summary.where(F.col("file_name").isNotNull() & (F.col("row_count") == 0))


def load_raw_table(spark: SparkSession, store: TableStore, details: DataFrame,
                   selection: DataFrame, name: str = RAW_TABLE) -> DataFrame:
    """Land the selected files into ``name``, partitioned by ``FILE_YEAR``, or reuse what is there.

    The store remembers name, size and time of change of every file landed. Only new files
    are read; years with a file that changed or is no longer selected are landed again. Records
    and memory change in one step, so a run that was stopped can be repeated and never lands a
    file twice. Selected files that hold no rows are logged as empty and skipped.
    """
    memory = f"{name}__loaded_files"
    listed = selection.select("file_name", "file_year", "size_bytes", "modified_at").distinct()
    known = store.read(memory) if store.exists(memory) else listed.limit(0)
    stale = {row["file_year"] for row in known.exceptAll(listed).select("file_year").distinct().collect()}
    new = listed.where(F.col("file_year").isin(stale)).unionByName(listed.exceptAll(known)).distinct()
    if store.exists(name) and not stale and new.isEmpty():
        log.info("reusing raw table %s", name)
        return store.read(name)
    with store.together():
        store.write_partitions(landed_records(details, new), name, "FILE_YEAR", [f"FILE_YEAR={year}" for year in stale])
        store.write(listed, memory)
    stored = store.read(name)
    for row in empty_files(ingest_summary(stored, selection)).collect():
        log.warning("selected file %s is empty or unreadable; skipped", row.file_name)
    return stored
