"""Reading CSV files by header, screening bad files, and SQL over stored tables."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import types as T

from hazardlens.operators import layers
from hazardlens.sources import csv_files
from hazardlens.sources.storage import TableStore

DETAILS = T.StructType([
    T.StructField("EVENT_ID", T.LongType()), T.StructField("STATE_FIPS", T.StringType()),
    T.StructField("CZ_FIPS", T.StringType()), T.StructField("EVENT_TYPE", T.StringType()),
    T.StructField("INJURIES_DIRECT", T.LongType()), T.StructField("SOURCE_FILE", T.StringType()),
])


def _write_gz(path, text: str):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)


def test_yearly_files_bind_by_name_and_skip_bad_ones(spark, tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    a = d / "StormEvents_details-ftp_v1.0_d2001_c20250101.csv.gz"
    b = d / "StormEvents_details-ftp_v1.0_d2002_c20250101.csv.gz"
    empty = d / "StormEvents_details-ftp_v1.0_d2003_c20250101.csv.gz"
    broken = d / "StormEvents_details-ftp_v1.0_d2004_c20250101.csv.gz"
    _write_gz(a, 'EVENT_ID,STATE_FIPS,CZ_FIPS,EVENT_TYPE,INJURIES_DIRECT\n1,6,37,"Hail, large",2\n2,06,037,Tornado,0\n')
    # Same columns in another order, one missing, one extra.
    _write_gz(b, "CZ_FIPS,EVENT_ID,EXTRA,STATE_FIPS,EVENT_TYPE\n5,3,x,1,Flood\n5,3,x,1,Flood\n")
    empty.write_bytes(b"")
    # Made up for the test: a file cut off in the middle of its gzip stream.
    broken.write_bytes(gzip.compress(b"EVENT_ID\n9\n" * 50)[:30])
    paths = [str(p) for p in (a, b, empty, broken)]
    verdicts = {os.path.basename(v.path): v for v in csv_files.screen_files(spark, paths).collect()}
    assert not verdicts[empty.name].readable and not verdicts[broken.name].readable
    assert verdicts[a.name].readable and verdicts[b.name].rows_seen == 3
    assert verdicts[a.name].problem is None and verdicts[empty.name].problem == "empty"
    df = csv_files.scan_yearly_csv(spark, paths, DETAILS)
    rows = sorted(df.collect(), key=lambda r: r.EVENT_ID)
    assert [(r.EVENT_ID, r.STATE_FIPS, r.CZ_FIPS, r.EVENT_TYPE, r.INJURIES_DIRECT, r.FILE_YEAR) for r in rows] == [
        (1, "6", "37", "Hail, large", 2, 2001), (2, "06", "037", "Tornado", 0, 2001),
        (3, "1", "5", "Flood", None, 2002), (3, "1", "5", "Flood", None, 2002)]
    assert {r.SOURCE_FILE for r in rows} == {a.name, b.name}
    with pytest.raises(ValueError):
        csv_files.scan_yearly_csv(spark, paths, DETAILS, skip_bad=False)


def test_census_csv_keeps_latin1_text(spark, tmp_path):
    path = tmp_path / "census.csv"
    path.write_bytes("GEO_ID,NAME,POPUNI\n0500000US01001,Doña Ana,12\n".encode("latin-1"))
    schema = T.StructType([T.StructField("GEO_ID", T.StringType()), T.StructField("NAME", T.StringType()),
                           T.StructField("POPUNI", T.LongType())])
    row = csv_files.scan_census_csv(spark, str(path), schema).first()
    assert (row.NAME, row.POPUNI) == ("Doña Ana", 12)


def test_parameterised_sql_and_rebuild_from_sql(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(spark.createDataFrame([("01001", 1.0), ("02001", 2.0), ("01003", None)],
                                      "county_fips string, rate double"), "freq")
    got = store.sql("SELECT county_fips FROM freq WHERE left(county_fips, 2) = :state", ["freq"], state="01")
    assert sorted(r[0] for r in got.collect()) == ["01001", "01003"]
    rebuilt = store.replace_from_sql("freq", "SELECT county_fips, coalesce(rate, 0.0) AS rate FROM freq",
                                     ["freq"], key="county_fips")
    assert sorted(r.rate for r in rebuilt.collect()) == [0.0, 1.0, 2.0]


def test_ordered_output_puts_nulls_last(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, v int")
    assert [r.k for r in layers.ordered_output(df, "k").collect()] == ["a", "b", None]
