"""Delivered CSV files: screening, and records bound by column name. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip

from hazardlens.operators import events
from hazardlens.plans import runs
from hazardlens.sources import deliveries
from hazardlens.sources.storage import TableStore
from tests.conftest import as_bag

NAME = "StormEvents_details-ftp_v1.0_d{}_c20250101.csv.gz"
AT = dt.datetime(2025, 1, 2)
ALL = ",".join(deliveries.FIELDS)


def table(spark, texts, year=2001):
    return spark.createDataFrame([(i, NAME.format(year), AT, t) for i, t in enumerate(texts)],
                                 "delivery_id long, file_name string, landed_at timestamp, content string")


def test_screening_names_the_first_fault(spark):
    texts = {
        "empty": [None, "", " \r\n\t"],
        "no_event_id": ["<html>,\nno", "event_id,STATE\n1,X\n", ' EVENT_ID\n"1\n'],
        "unclosed_quote": ['EVENT_ID,STATE\n1,"X\n2,Y\n', 'EVENT_ID,STATE\n1,X,Y\n"', 'EVENT_ID\n"'],
        "too_many_fields": ["EVENT_ID,STATE\n1,X\n2,Y,\n"],
        "ok": [f"{ALL}\n", 'EVENT_ID,WFO,STATE,AB\n\n1,"a\n\nb ""c"", d"\n  \r\n1\n1'],
    }
    rows = deliveries.screen_deliveries(table(spark, sum(texts.values(), []))).orderBy("delivery_id").collect()
    assert [r.status for r in rows] == [status for status, group in texts.items() for _ in group]
    assert [r.record_count for r in rows] == [0] * (len(rows) - 1) + [3]
    assert (rows[-2].missing_columns, rows[-2].extra_columns) == ("", "")
    assert rows[-1].extra_columns == "AB, WFO"
    assert rows[-1].missing_columns == ", ".join(sorted(set(deliveries.FIELDS) - {"EVENT_ID", "STATE"}))
    assert rows[0].missing_columns is None and rows[0].extra_columns is None


def test_only_details_files_of_the_study_years_are_selected(spark):
    for year, selected in ((1998, False), (1999, True), (2024, True), (2025, False)):
        assert deliveries.screen_deliveries(table(spark, ["EVENT_ID\n1\n"], year)).first().selected is selected
        assert deliveries.delivered_records(table(spark, ["EVENT_ID\n1\n"], year)).count() == int(selected)


def test_records_bind_by_header_name(spark, tmp_path):
    texts = ['STATE,EVENT_ID,MAGNITUDE,EVENT_NARRATIVE,X\n TEXAS ,3.0,1.5,"He said ""hail"",\r\nthen left",9\nOHIO,x,1f,"",\n',
             "EVENT_ID,STATE,INJURIES_DIRECT\n900719925474099301,,2.5\n4\n4\n",
             'EVENT_ID\n5\n"']
    stored = deliveries.land_deliveries(table(spark, texts), TableStore(spark, str(tmp_path)))
    got = sorted(((r.EVENT_ID, r.STATE, r.MAGNITUDE, r.EVENT_NARRATIVE, r.INJURIES_DIRECT) for r in stored.collect()), key=repr)
    assert got == sorted([
        (3, " TEXAS ", 1.5, 'He said "hail",\r\nthen left', None), (None, "OHIO", None, None, None),
        (900719925474099301, None, None, None, None), (4, None, None, None, None), (4, None, None, None, None)], key=repr)
    first = stored.first()
    assert (first.SOURCE_FILE, first.LOAD_TS, first.FILE_YEAR) == (NAME.format(2001), AT, 2001)
    unread = TableStore(spark, str(tmp_path)).read(deliveries.UNREAD_TABLE).collect()
    assert [(r.delivery_id, r.status) for r in unread] == [(2, "unclosed_quote")]


def test_no_record_ends_a_text(spark):
    texts = ["EVENT_ID,STATE\n1,A\nend,of text\n3,C", "end,of text\n1,A", '"EVENT_ID\n1', "EVENT_ID,STATE\nend,of text"]
    checked = deliveries.screen_deliveries(table(spark, texts)).orderBy("delivery_id").collect()
    assert [(r.status, r.record_count) for r in checked] == [("ok", 3), ("no_event_id", 0), ("no_event_id", 0), ("ok", 1)]
    got = deliveries.delivered_records(table(spark, texts[:1])).collect()
    assert sorted((r.EVENT_ID or 0, r.STATE) for r in got) == [(0, "of text"), (1, "A"), (3, "C")]


def test_column_order_changes_nothing(spark):
    a = table(spark, ["EVENT_ID,STATE,CZ_FIPS\n1,A,037\n2,B,5\n"])
    b = table(spark, ["CZ_FIPS,EVENT_ID,STATE\n037,1,A\n5,2,B\n"])
    assert sorted(deliveries.delivered_records(a).collect(), key=str) == sorted(deliveries.delivered_records(b).collect(), key=str)


def test_downloaded_files_become_deliveries(spark, tmp_path):
    with gzip.open(tmp_path / NAME.format(2003), "wt") as file:
        file.write("EVENT_ID,STATE\n7,X\n8,Y\n")
    rows = deliveries.delivered_records(deliveries.read_deliveries(spark, str(tmp_path))).collect()
    assert sorted((r.EVENT_ID, r.STATE, r.FILE_YEAR) for r in rows) == [(7, "X", 2003), (8, "Y", 2003)]


def test_monthly_updates_match_one_load(spark, tmp_path):
    def row(number, month, text, year=2001):
        return number, NAME.format(year), dt.datetime(2025, month, 9), text

    def csv(*events):
        return "EVENT_ID,EPISODE_ID,BEGIN_YEARMONTH,BEGIN_DAY,STATE_FIPS,CZ_FIPS,DEATHS_DIRECT\n" + "\n".join(
            f"{i},{i},{ym},{day},1,3,1" for i, ym, day in events)

    rows = [row(1, 1, csv((1, 200101, 1), (2, 200102, 30))), row(2, 1, '"', 2002), row(3, 3, csv((3, 200505, 5)), 2005),
            row(4, 3, csv((9, 200101, 1)), 1990), row(5, 4, "EVENT_ID\n", 2006)]
    schema = "delivery_id long, file_name string, landed_at timestamp, content string"
    spark.createDataFrame(rows[:2], schema).write.parquet(str(tmp_path / "early" / "storm_csv_files.parquet"))
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "all" / "storm_csv_files.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    runs.landed_files_update(spark, str(tmp_path / "early"), store)
    expected = [(dt.date(2025, 1, 1), 2, 1, 2, 2, 1, 1), (dt.date(2025, 3, 1), 2, 1, 1, 3, 2, 5),
                (dt.date(2025, 4, 1), 1, 1, 0, 3, 2, 5)]
    for _ in range(2):  # the second call finds every month done
        got = runs.landed_files_update(spark, str(tmp_path / "all"), store)
        assert sorted(tuple(r) for r in got.collect()) == expected
    whole = deliveries.delivered_records(spark.createDataFrame(rows, schema))
    assert as_bag(store.read(runs.RAW).collect()) == as_bag(whole.collect())
    assert as_bag(store.read(runs.EVENTS).collect()) == as_bag(events.clean_events(whole).collect())
    assert store.read(runs.QUARANTINE).count() == 1
