"""Storm files delivered as text: check every delivery, then land the records of the good ones.

A delivery is one row: delivery_id, file_name, landed_at and content, the whole CSV text.
Files of different years order their columns differently and lack some, so every field is
found by its header name. Python only splits a text into fields; numbers are read, and
columns compared, by Spark.
"""

from __future__ import annotations

import csv
import io
import itertools
import logging
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.functions.columns import plain_number, year_from_filename
from hazardlens.sources.storage import TableStore
from hazardlens.sources.storm_files import RAW_TABLE, in_study_range

log = logging.getLogger(__name__)

UNREAD_TABLE = "unread_deliveries"
FIELDS = {
    "EVENT_ID": "long", "EPISODE_ID": "long", "BEGIN_YEARMONTH": "int", "BEGIN_DAY": "int", "BEGIN_TIME": "int",
    "STATE": "string", "STATE_FIPS": "string", "CZ_TYPE": "string", "CZ_FIPS": "string", "CZ_NAME": "string",
    "EVENT_TYPE": "string", "INJURIES_DIRECT": "long", "INJURIES_INDIRECT": "long", "DEATHS_DIRECT": "long",
    "DEATHS_INDIRECT": "long", "DAMAGE_PROPERTY": "string", "DAMAGE_CROPS": "string", "MAGNITUDE": "double",
    "BEGIN_LAT": "double", "BEGIN_LON": "double", "EVENT_NARRATIVE": "string",
}
ROWS_PER_BATCH = 5000
# A line of two fields put after every text. An open quote swallows it, so a text whose last record differs has one.
END = ["end", "of text"]


class OpenQuote(ValueError):
    """A text breaks off inside a quoted field."""


def _records(content: str) -> Iterator[list[str]]:
    """Records of a CSV text without blank lines, header first. Raises ``OpenQuote`` after the last if it is cut off."""
    csv.field_size_limit(sys.maxsize)
    lines = itertools.chain(io.StringIO(content, newline=""), [",".join(END)])
    last = None
    for record in csv.reader(lines):
        if len(record) > 1 or (record and record[0].strip()):
            if last is not None:
                yield last
            last = record
    if last != END:
        yield last
        raise OpenQuote


def _check(content: str | None) -> tuple[str, int, list[str] | None]:
    """Status, record count and header of one text; the last two only count if it is 'ok'."""
    if not content or content.isspace():
        return "empty", 0, None
    records = _records(content)
    header, count, widest, open_quote = next(records, []), 0, 0, False
    try:
        for record in records:
            count += 1
            widest = max(widest, len(record))
    except OpenQuote:
        open_quote = True
    if "EVENT_ID" not in header:
        return "no_event_id", 0, None
    if open_quote:
        return "unclosed_quote", 0, None
    return ("too_many_fields", 0, None) if widest > len(header) else ("ok", count, header)


def _check_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            status, count, header = _check(batch.column("content")[i].as_py())
            yield pa.record_batch([
                *[batch.column(name).slice(i, 1) for name in ("delivery_id", "file_name")],
                pa.array([status]), pa.array([count], pa.int64()), pa.array([header], pa.list_(pa.string()))],
                names=["delivery_id", "file_name", "status", "record_count", "header"])


def _split_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fields of all good texts, as text. A missing or empty field is null."""
    for batch in batches:
        for i in range(batch.num_rows):
            content = batch.column("content")[i].as_py()
            if _check(content)[0] != "ok":
                continue
            records = _records(content)
            header = next(records)
            places = [header.index(name) if name in header else len(header) for name in FIELDS]
            while part := list(itertools.islice(records, ROWS_PER_BATCH)):
                columns = [pa.array([r[at] or None if at < len(r) else None for r in part], pa.string())
                           for at in places]
                same = pa.array([i] * len(part), pa.int64())
                yield pa.record_batch(
                    [*columns, *[batch.column(name).take(same) for name in ("file_name", "landed_at")]],
                    names=[*FIELDS, "file_name", "landed_at"])


def read_deliveries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Files as downloaded (plain or gzip, UTF-8), as a table of deliveries."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.xxhash64("_metadata.file_path").alias("delivery_id"), "_metadata.file_name",
                    F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("content")))


def screen_deliveries(deliveries: DataFrame) -> DataFrame:
    """Whether each delivery is selected and readable, its record count and how its columns differ.

    status is the first that applies: 'empty', 'no_event_id', 'unclosed_quote',
    'too_many_fields' or 'ok'. One bad record makes the whole delivery unreadable.
    """
    checked = deliveries.select("delivery_id", "file_name", "content").mapInArrow(
        _check_all, "delivery_id long, file_name string, status string, record_count long, header array<string>")
    expected = F.array(*map(F.lit, FIELDS))
    return checked.select(
        "delivery_id", "file_name", in_study_range("file_name").alias("selected"), "status", "record_count",
        F.array_join(F.array_sort(F.array_except(expected, "header")), ", ").alias("missing_columns"),
        F.array_join(F.array_sort(F.array_except("header", expected)), ", ").alias("extra_columns"))


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """Every record of the selected, readable deliveries, with its file, landing time and file year."""
    texts = ", ".join(f"{name} string" for name in FIELDS)
    split = (deliveries.where(in_study_range("file_name")).select("file_name", "landed_at", "content")
             .mapInArrow(_split_all, f"{texts}, file_name string, landed_at timestamp"))
    return split.select(
        *[(F.col(name) if kind == "string" else plain_number(name, kind)).alias(name) for name, kind in FIELDS.items()],
        F.col("file_name").alias("SOURCE_FILE"), F.col("landed_at").alias("LOAD_TS"),
        year_from_filename("file_name").alias("FILE_YEAR"))


def warn_of_unread(unread: DataFrame) -> None:
    """Log how many deliveries were left out, and why."""
    for row in unread.groupBy("status").count().collect():
        log.warning("skipped %s deliveries: %s (see table %s)", row["count"], row["status"], UNREAD_TABLE)


def land_deliveries(deliveries: DataFrame, store: TableStore, name: str = RAW_TABLE) -> DataFrame:
    """Store the records of all good deliveries by file year, and a table of those left out."""
    warn_of_unread(store.write(screen_deliveries(deliveries).where("selected AND status != 'ok'"), UNREAD_TABLE))
    return store.write(delivered_records(deliveries), name, partition_by="FILE_YEAR")
