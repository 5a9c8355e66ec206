"""Reproducible shuffle of documents into shards, with a computable shard and slot.

Every row gets a gap-free global number; a keyed permutation of these numbers is the
shuffled order, dealt out to the shards in turn. The counts of any two shards therefore
differ by one at most, and slots have no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import running_start
from hazardlens.llm.permutation import permute

BUCKETS = 4096


def shard_documents(docs: DataFrame, shards: int, key: int = 0, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (from 0 in each shard) to every row.

    Rows are numbered by the hash of ``doc_id``, then ``doc_id`` and ``tie_break``, so the
    same rows always land in the same places, however they are partitioned. Rows that
    repeat a doc_id, and null ids, get places of their own. Columns named ``shard`` or
    ``slot`` are replaced; an empty table stays empty.
    """
    # The document's own columns travel in one struct, where no name can clash.
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("_row")).withColumn(
        "_bucket", F.pmod(F.xxhash64("_row.doc_id"), F.lit(BUCKETS)))
    order = [F.col(f"_row.{name}") for name in ("doc_id", *tie_break)]
    rows = running_start(rows, [], "_bucket", order, F.lit(1), "_number")
    rows = permute(rows, "_number", docs.count(), key, "_place")
    return rows.select("_row.*", (F.col("_place") % shards).cast("int").alias("shard"),
                       F.floor(F.col("_place") / shards).cast("long").alias("slot"))
