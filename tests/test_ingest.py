"""Landing, cleaning, revisions and streaming: laws that hold however the work is split."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hazardlens.functions import columns as C
from hazardlens.operators import approx, events, revisions
from hazardlens.plans.context import StormRisk
from hazardlens.sources import storm_files
from hazardlens.sources.storage import KeyViolation, TableStore
from hazardlens.streaming import ingest
from tests.conftest import as_bag, data_root


@pytest.fixture(scope="module")
def ctx(spark):
    return StormRisk(spark, os.path.join(data_root(), "sf0.01"))


def test_code_composition_on_odd_values(spark):
    rows = [("6", "37"), ("06", "037"), ("6.0", "37.0"), (" 6 ", " 37 "), ("XX", "1O1"), (None, None),
            ("", "-"), ("n/a", "999"), ("1e1", "7.9"), ("NaN", "12"), ("\t6\n", "\r\n37\f"),
            ("1e15", "20000000000000000"), ("1e999", "-1")]
    got = [r[0] for r in spark.createDataFrame(rows, "s string, c string")
           .select(C.compose_fips("s", "c")).collect()]
    assert got == ["06037", "06037", "06037", "06037", "99999", "99999", "99999", "99999", "10007", "99012", "06037",
                   "1000000000000000" + "20000000000000000", "99-01"]


def test_date_rules(spark):
    rows = [(202002, 29), (202102, 29), (202104, 31), (202113, 1), (202101, None), (202101, 0), (202112, 31), (12, 5), (100_0001, 1)]
    df = spark.createDataFrame(rows, "ym int, d int").select(
        C.date_problem("ym", "d").alias("p"), C.event_date("ym", "d").alias("date"))
    got = [(r.p, r.date) for r in df.collect()]
    assert got == [(None, dt.date(2020, 2, 29)), ("bad_day", None), ("bad_day", None), ("bad_month", None),
                   ("null_day", None), ("bad_day", None), (None, dt.date(2021, 12, 31)),
                   ("bad_day", None), ("bad_day", None)]


def test_range_rule_keeps_unknown_county_of_first_state(spark):
    codes = ["01001", "01000", "01999", "56045", "56046", "56999", "99001", "72001"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "c string")
           .select(C.fips_in_range("c")).collect()]
    assert got == [True, False, True, True, False, False, False, False]


def test_clean_and_quarantine_partition_the_landed_rows(ctx):
    raw = ctx.raw.count()
    quarantined = events.quarantine_invalid_dates(ctx.raw).count()
    with_date = ctx.raw.where(C.event_date("BEGIN_YEARMONTH", "BEGIN_DAY").isNotNull()).count()
    assert quarantined + with_date == raw
    assert ctx.clean.count() <= with_date


def test_raw_table_reuse_and_resume(spark, ctx, tmp_path):
    class Stopped(Exception):
        pass

    def rows(table):
        return as_bag(table.select(*ctx.raw.columns).collect())

    store = TableStore(spark, str(tmp_path))
    some = ctx.selection.where("file_year < 2005")
    part = storm_files.load_raw_table(spark, store, ctx.details, some)
    expected = rows(storm_files.landed_records(ctx.details, some))
    assert rows(part) == expected and part.columns == ctx.raw.columns
    # A run that stops midway leaves the table as it was.
    with pytest.raises(Stopped), store.together():
        storm_files.load_raw_table(spark, store, ctx.details, ctx.selection)
        raise Stopped
    assert rows(store.read(storm_files.RAW_TABLE)) == expected
    # Only files that are new to the listing are read; the input here has no others.
    later = ctx.details.join(some.select("file_name"), F.col("SOURCE_FILE") == F.col("file_name"), "left_anti")
    assert rows(storm_files.load_raw_table(spark, store, later, ctx.selection)) == rows(ctx.raw)
    # With the same listing no record is read: an empty input changes nothing.
    assert rows(storm_files.load_raw_table(spark, store, ctx.details.limit(0), ctx.selection)) == rows(ctx.raw)
    # Years of a changed or removed file are landed again.
    changed = ctx.selection.where("file_year != 2004").withColumn(
        "size_bytes", F.when(F.col("file_year") == 2010, 1).otherwise(F.col("size_bytes")))
    got = storm_files.load_raw_table(spark, store, ctx.details.limit(0), changed)
    assert rows(got) == rows(ctx.raw.where("FILE_YEAR NOT IN (2004, 2010)"))


def test_key_check_refuses_to_write(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="key-store-"))
    df = spark.createDataFrame([("01001",), ("01001",), (None,)], "county_fips string")
    with pytest.raises(KeyViolation):
        store.write(df, "t", key="county_fips")
    assert not store.exists("t")


def test_upsert_is_order_free_and_idempotent(ctx):
    raw = ctx.raw
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=2)
    expected = as_bag(revisions.latest_revisions(raw).collect())
    table = revisions.latest_revisions(parts[2])
    for p in (parts[1], parts[0], parts[1]):
        table = revisions.upsert_latest(table, p)
    assert as_bag(table.collect()) == expected


def test_duplicate_report_sees_differing_copies(spark):
    rows = [("f1", 1, 5, None), ("f1", 1, 5, None), ("f1", 2, 5, "a"), ("f1", 2, 6, "a"), ("f2", 1, 5, None)]
    df = spark.createDataFrame(rows, "SOURCE_FILE string, EVENT_ID long, INJURIES_DIRECT long, CZ_NAME string")
    got = {(r.SOURCE_FILE, r.EVENT_ID): (r.copies, r.identical)
           for r in revisions.duplicate_deliveries(df).collect()}
    assert got == {("f1", 1): (2, True), ("f1", 2): (2, False)}


def test_approximate_aggregates_stay_within_bounds(ctx):
    exact = {(r.s, r.y): r.n for r in ctx.severe.where(F.col("EPISODE_ID").isNotNull())
             .groupBy(C.state_of("CO_FIPS").alias("s"), F.col("YEAR").alias("y"))
             .agg(F.countDistinct("EPISODE_ID").alias("n")).collect()}
    for r in approx.approx_distinct_episodes(ctx.severe).collect():
        assert abs(r.episodes - exact.get((r.state_fips, r.year), 0)) <= 0.1 * exact.get((r.state_fips, r.year), 0)
    sample = ctx.severity_sample.withColumn("state_fips", C.state_of("county_fips")).toPandas()
    for r in approx.approx_intensity_quantiles(ctx.severity_sample).collect():
        values = sorted(sample[sample.state_fips == r.state_fips].intensity)
        assert r.n == len(values)
        for p, est in zip((0.25, 0.5, 0.75, 0.9), (r.p25, r.p50, r.p75, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - math.ceil(p * len(values))) for k in ranks) <= math.ceil(0.01 * len(values))


def test_streams_end_where_the_batch_jobs_do_and_resume_cleanly(spark, ctx, tmp_path):
    landing = os.path.join(data_root(), "sf0.01", "storm_details.parquet*")
    out = str(tmp_path / "clean")
    path, qpath = ingest.run_event_cleaning(spark, landing, ctx.details.schema, ctx.selection, out)
    first = as_bag(ingest.read_appended(spark, path, ctx.clean.schema).collect())
    assert first == as_bag(ctx.clean.collect())
    assert ingest.read_appended(spark, qpath, events.quarantine_invalid_dates(ctx.raw).schema).count() == \
        events.quarantine_invalid_dates(ctx.raw).count()
    # Restarting from the checkpoint finds nothing new and changes nothing.
    ingest.run_event_cleaning(spark, landing, ctx.details.schema, ctx.selection, out)
    assert as_bag(ingest.read_appended(spark, path, ctx.clean.schema).collect()) == first

    latest = ingest.run_latest_revision(spark, landing, ctx.details.schema, ctx.selection, str(tmp_path / "latest"))
    got = spark.read.parquet(latest).select(*ctx.raw.columns)
    assert as_bag(got.collect()) == as_bag(revisions.latest_revisions(ctx.raw).collect())


def test_event_stream_stores_its_first_batch_once_and_merges_later_ones(spark, tmp_path):
    old, new = "StormEvents_details-ftp_v1.0_d2020_c20210101.csv.gz", "StormEvents_details-ftp_v1.0_d2020_c20220101.csv.gz"
    schema = "EVENT_ID long, SOURCE_FILE string, LOAD_TS timestamp, CZ_NAME string"
    selection = spark.createDataFrame([(old,), (new,)], "file_name string")
    at, landing, out = dt.datetime(2022, 1, 2), str(tmp_path / "landing"), str(tmp_path / "out")

    def run(*rows):
        if rows:
            spark.createDataFrame([(*r, at, name) for *r, name in rows], "EVENT_ID long, SOURCE_FILE string, LOAD_TS timestamp, "
                                  "CZ_NAME string").coalesce(1).write.mode("append").parquet(landing)
        table = spark.read.parquet(ingest.run_latest_revision(
            spark, landing, spark.createDataFrame([], schema).schema, selection, out))
        return sorted((r.EVENT_ID or 0, r.CZ_NAME, r.FILE_YEAR) for r in table.collect())

    first = [(0, "no id", 2020), (1, "newer", 2020), (2, None, 2020)]
    assert run((1, new, "newer"), (1, old, "older"), (1, new, "newer"), (2, old, None), (None, old, "no id"),
               (3, "other.csv", "not selected")) == first
    assert run() == first
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"_checkpoint", "changes"}
    assert run((1, old, "late"), (2, new, "second")) == [*first[:2], (2, "second", 2020)]
