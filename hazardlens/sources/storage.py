"""Storing result tables as Parquet folders under one root.

A ``TableStore`` is where jobs put the tables they produce. Writes replace a table
whole, add to it or refuse to touch an existing one, and several tables can change
together. A primary-key check runs before any county table is written, because a
Parquet table cannot enforce one itself.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def _names(columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns or ())


class KeyViolation(ValueError):
    """Raised when a table's key is null or repeated."""


def primary_key_violations(df: DataFrame, keys) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts.

    An empty result means the key holds.
    """
    keys = _names(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | any_null)
    )


def require_key(df: DataFrame, keys) -> None:
    """Raise ``KeyViolation`` when ``keys`` is not a primary key of ``df``."""
    bad = primary_key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolation(f"key {keys} violated, e.g. {[r.asDict() for r in bad]}")


class TableStore:
    """Parquet tables under one root folder.

    A table is a list of folders. Every change writes new folders and then, in one step, a new
    list of all tables; readers follow the newest list. So a table that is being replaced stays
    readable, also by frames read before, and a run that stops midway changes nothing. One run
    may write at a time. Folders of replaced tables stay until they are cleared away.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[tuple[str, str]] = []
        self._pending: dict | None = None

    def _path(self, relative: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{relative}")

    def _files(self):
        return self._path("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, dict]:
        """Number and content of the newest list: table name -> folders and schema."""
        fs, lists = self._files(), self._path("_lists")
        names = [f.getPath().getName() for f in fs.listStatus(lists)] if fs.exists(lists) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        source = fs.open(self._path(f"_lists/{number:010d}"))
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def _tables(self) -> dict:
        return self._newest()[1] if self._pending is None else self._pending

    @contextmanager
    def together(self) -> Iterator[None]:
        """Changes made inside become visible to others in one step at the end, or not at all."""
        if self._pending is not None:
            yield
            return
        number, self._pending = self._newest()
        before = json.dumps(self._pending)
        try:
            yield
            if json.dumps(self._pending) != before:
                fs, draft = self._files(), self._path(f"_lists/draft-{uuid.uuid4().hex}")
                out = fs.create(draft)
                out.write(bytearray(json.dumps(self._pending).encode()))
                out.close()
                final = self._path(f"_lists/{number + 1:010d}")
                if fs.exists(final) or not fs.rename(draft, final):
                    raise RuntimeError(f"another run changed the tables in {self.root}")
        finally:
            self._pending = None

    def exists(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str) -> DataFrame:
        """The stored table, with the columns in the order in which they were written."""
        table = self._tables()[name]
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.root}/{name}/{folder}" for folder in table["folders"]]
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*folders)
                .select(*[F.col(f"`{c}`") for c in schema.names]))

    def _store(self, df: DataFrame, name: str, partition_by: list[str]) -> list[str]:
        """Write ``df`` to a new folder; returns it, or one folder for each of its partitions."""
        version = f"_version=v{uuid.uuid4().hex[:12]}"
        self._made.append((name, version))
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{name}/{version}")
        if not partition_by:
            return [version]
        found = self._files().globStatus(self._path(f"{name}/{version}" + "/*=*" * len(partition_by)))
        return sorted(f.getPath().toString().split(f"/{name}/", 1)[1] for f in found)

    def write(self, df: DataFrame, name: str, if_exists: str = "replace",
              partition_by=None, key=None) -> DataFrame:
        """Store ``df`` as ``name`` and return the stored table.

        ``if_exists`` is 'replace', 'append' or 'fail'. With ``key`` the primary key
        is checked first, so a failing table is never written.
        """
        if if_exists not in ("replace", "append", "fail"):
            raise ValueError(f"unknown mode {if_exists}")
        if if_exists == "fail" and self.exists(name):
            raise ValueError(f"table {name} exists")
        if key is not None:
            require_key(df, key)
        with self.together():
            old = self._pending.get(name, {"folders": []})["folders"] if if_exists == "append" else []
            folders = self._store(df, name, _names(partition_by))
            self._pending[name] = {"folders": old + folders, "schema": df.schema.jsonValue()}
        log.info("stored table %s", name)
        return self.read(name)

    def _move(self, source: str, name: str) -> list[str]:
        """Move the folders of ``source`` to ``name`` and leave ``source`` empty; returns them."""
        if source in self._newest()[1]:
            raise ValueError(f"others may be reading table {source}, so its files are not moved")
        table, fs = self._pending[source], self._files()
        fs.mkdirs(self._path(name))
        for version in {folder.split("/", 1)[0] for folder in table["folders"]}:
            if not fs.rename(self._path(f"{source}/{version}"), self._path(f"{name}/{version}")):
                raise RuntimeError(f"could not move {source}/{version} to {name}")
            self._made.remove((source, version))
            self._made.append((name, version))
        self._pending[source] = table | {"folders": []}
        return table["folders"]

    def write_partitions(self, df: DataFrame | str, name: str, partition_by, replaced=None) -> DataFrame:
        """Add ``df`` to a partitioned table. Partitions in ``replaced``, such as 'FILE_YEAR=2003',
        lose their old rows; by default, all that ``df`` has rows for.

        ``df`` may be the name of a table written inside the same ``together`` with the same partitions.
        Its files are then moved, not copied, and frames read from it before can no longer be used."""
        def partition(folder: str) -> str:
            return folder.split("/", 1)[1]

        with self.together():
            schema = self._pending[df]["schema"] if isinstance(df, str) else df.schema.jsonValue()
            folders = self._move(df, name) if isinstance(df, str) else self._store(df, name, _names(partition_by))
            replaced = set(map(partition, folders)) if replaced is None else set(replaced)
            old = [f for f in self._pending.get(name, {"folders": []})["folders"] if partition(f) not in replaced]
            self._pending[name] = {"folders": old + folders, "schema": schema}
        return self.read(name)

    def drop(self, name: str) -> None:
        """Forget table ``name``, if there is one. Files are deleted only if this object wrote them."""
        with self.together():
            self._pending.pop(name, None)
        for made in [m for m in self._made if m[0] == name]:
            self._files().delete(self._path("/".join(made)), True)
            self._made.remove(made)

    def sql(self, query: str, tables=(), **params) -> DataFrame:
        """Run parameterised Spark SQL over stored tables.

        Each name in ``tables`` is exposed as a temporary view of the stored table;
        ``params`` bind named markers such as ``:state`` safely, never by pasting text.
        """
        for name in tables:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=params or None)

    def replace_from_sql(self, name: str, query: str, tables=(), key=None, **params) -> DataFrame:
        """Rebuild table ``name`` from a query, which may read the table itself."""
        return self.write(self.sql(query, tables, **params), name, key=key)
