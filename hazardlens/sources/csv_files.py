"""Reading delimited text files: the census CSV and the yearly storm-event files.

Several yearly files can carry their columns in different orders. A multi-file CSV
read binds columns by position, so files are grouped by header first: each group
is one Spark read, and the groups are combined by column name. Missing columns
become NULL and duplicate rows are kept.

Gzip files cannot be split, so each file is read by one task. Before reading, a
screening pass decompresses every selected file in its own task and reports the
empty and unreadable ones; those are skipped rather than half-read.
"""

from __future__ import annotations

import gzip
import logging
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.columns import year_from_filename

log = logging.getLogger(__name__)

CENSUS_ENCODING = "ISO-8859-1"
CENSUS_FIELDS = T.StructType([
    *[T.StructField(name, T.StringType()) for name in ("GEO_ID", "GEO_LEVEL", "WATER_TRACT")],
    T.StructField("POPUNI", T.LongType()), *[T.StructField(name, T.DoubleType()) for name in ("PRED12_PE", "PRED3_PE")]])
SCREEN_SCHEMA = "path string, length long, readable boolean, rows_seen long, problem string"


def _conform(df: DataFrame, schema: T.StructType, keep=()) -> DataFrame:
    """Select the schema's columns by name, casting each; absent ones become NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields], *keep)


def scan_csv(spark: SparkSession, path, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """A CSV file (or files sharing one header) read by column name into ``schema``."""
    raw = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
           .option("multiLine", True).csv(path))
    return _conform(raw, schema)


def scan_census_csv(spark: SparkSession, path: str, schema: T.StructType = CENSUS_FIELDS) -> DataFrame:
    """The census resilience CSV, which is Latin-1 encoded. Empty fields are null, also quoted ones."""
    read = scan_csv(spark, path, schema, CENSUS_ENCODING)
    return read.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                         for f in schema])


def _screen(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            data = bytes(content) if content is not None else b""
            if not data:
                rows.append((path, 0, False, 0, "empty"))
                continue
            try:
                text = gzip.decompress(data) if path.endswith(".gz") else data
                lines = text.count(b"\n")
                rows.append((path, len(data), lines > 0, lines, None if lines > 0 else "no rows"))
            except (OSError, EOFError, zlib.error) as err:
                rows.append((path, len(data), False, 0, f"unreadable: {err}"))
        yield pd.DataFrame(rows, columns=["path", "length", "readable", "rows_seen", "problem"])


def screen_files(spark: SparkSession, paths) -> DataFrame:
    """One row per file: whether it decompresses and holds at least one line.

    Files are checked where the binary-file scan reads them (a file is never split
    across tasks); only the small verdicts return.
    """
    paths = [_qualify(spark, p) for p in paths]
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    verdicts = files.mapInPandas(_screen, SCREEN_SCHEMA)
    # The scan skips zero-length files; they are reported as empty.
    requested = spark.createDataFrame([(p,) for p in paths], "path string")
    return requested.join(verdicts, "path", "left").select(
        "path", F.coalesce("length", F.lit(0)).alias("length"),
        F.coalesce("readable", F.lit(False)).alias("readable"),
        F.coalesce("rows_seen", F.lit(0)).alias("rows_seen"),
        F.when(F.col("readable").isNull(), F.lit("empty")).otherwise(F.col("problem")).alias("problem"))


def _qualify(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return str(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hpath).toString())


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    # With a header and no schema inference Spark reads only the first line.
    return tuple(spark.read.option("header", True).csv(path).columns)


def scan_yearly_csv(spark: SparkSession, paths, schema: T.StructType, skip_bad: bool = True) -> DataFrame:
    """Yearly details files into one table with ``FILE_YEAR`` from each file name.

    Files are screened first; empty or unreadable ones are logged and skipped (or
    raise when ``skip_bad`` is false). The remaining files are grouped by header and
    combined by name.
    """
    paths = list(paths)
    verdicts = screen_files(spark, paths).collect() if paths else []
    good = [v.path for v in verdicts if v.readable]
    for v in verdicts:
        if not v.readable:
            if not skip_bad:
                raise ValueError(f"cannot read {v.path}: {v.problem}")
            log.warning("skipping %s: %s", v.path, v.problem)
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in good:
        groups.setdefault(_header(spark, p), []).append(p)
    parts = []
    for files in groups.values():
        df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(files)
        part = _conform(df.withColumn("_file", F.col("_metadata.file_name")), schema, keep=["_file"])
        if "SOURCE_FILE" in schema.fieldNames() and "SOURCE_FILE" not in df.columns:
            part = part.withColumn("SOURCE_FILE", F.col("_file"))
        parts.append(part.withColumn("FILE_YEAR", year_from_filename(F.col("_file"))).drop("_file"))
    if not parts:
        empty = T.StructType(list(schema.fields) + [T.StructField("FILE_YEAR", T.IntegerType())])
        return spark.createDataFrame([], empty)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
