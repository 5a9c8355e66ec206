"""Tables that are replaced, added to and dropped in one step."""

from __future__ import annotations

import os

import pytest

from hazardlens.sources.storage import TableStore
from tests.conftest import as_bag


def table(spark, *values):
    return spark.createDataFrame([(v, f"p{v % 2}") for v in values], "v long, `odd part` string")


def values(store, name="t"):
    return sorted(r.v for r in store.read(name).collect())


def test_replace_append_and_drop(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.write(table(spark, 1, 2), "t")
    store.write(store.read("t").where("v = 1"), "t")  # reads the table it replaces
    assert values(store) == [1] and sorted(r.v for r in first.collect()) == [1, 2]
    store.write(table(spark, 3), "t", "append")
    assert values(TableStore(spark, str(tmp_path))) == [1, 3]
    with pytest.raises(ValueError):
        store.write(table(spark, 4), "t", "fail")
    store.drop("absent")
    store.drop("t")
    assert not store.exists("t") and not any(name.startswith("_version") for name in os.listdir(tmp_path / "t"))


def test_stopped_write_leaves_all_tables_readable(spark, tmp_path):
    store, other = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    store.write(table(spark, 1), "t")
    with pytest.raises(ZeroDivisionError), store.together():
        store.write(table(spark, 2), "t")
        store.write(table(spark, 2), "u")
        assert values(store) == values(store, "u") == [2] and values(other) == [1]
        raise ZeroDivisionError
    assert values(store) == values(other) == [1] and not other.exists("u")
    with pytest.raises(RuntimeError), store.together():
        store.write(table(spark, 5), "t")
        other.write(table(spark, 6), "t")
    assert values(store) == [6]


def test_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(table(spark, 1, 2, 3), "t", partition_by="odd part")
    store.write_partitions(table(spark, 5), "t", "odd part")
    assert values(store) == [2, 5] and store.read("t").columns == ["v", "odd part"]
    store.write_partitions(table(spark, 7, 8), "t", "odd part", replaced=())
    assert values(store) == [2, 5, 7, 8]
    store.write_partitions(table(spark).limit(0), "t", "odd part", replaced=["odd part=p1"])
    assert values(store) == [2, 8]
    assert store.write(table(spark).limit(0), "t", partition_by="odd part").count() == 0


def test_partitions_written_in_the_same_step_are_moved_and_not_copied(spark, tmp_path):
    def files(name):
        return {p.name for p in (tmp_path / name).rglob("part-*")}

    def rows(*values):
        return spark.createDataFrame(values, "x int, year int")

    store = TableStore(spark, str(tmp_path))
    store.write_partitions(rows((1, 2001)), "all", "year")
    before = files("all")
    with store.together():
        store.write(rows((1, 2001), (None, 2002), (1, 2001)), "new", partition_by="year")
        store.write(rows(), "none", partition_by="year")
        moved = files("new")
        for name in ("new", "none"):
            store.write_partitions(name, "all", "year", replaced=())
            store.drop(name)
    assert as_bag(store.read("all").collect()) == as_bag([(1, 2001)] * 3 + [(None, 2002)])
    assert files("all") == before | moved and not files("new") and not store.exists("new")
    # Others may read a table of an earlier step, so its files stay where they are.
    with pytest.raises(ValueError):
        store.write_partitions("all", "other", "year")
    assert store.read("all").count() == 4
