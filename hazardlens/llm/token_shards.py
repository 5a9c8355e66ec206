"""Write token sequences in training order as binary shards.

Documents are cut into sequences of a fixed number of tokens. A keyed permutation gives
every sequence its slot in the training order. Sequences are partitioned by shard, sorted by slot and
written to shard files of a fixed stride, so slot s stands in file s // per_shard at byte
(s % per_shard) * length * 2: a reader goes through files in order and resumes anywhere.

Tokens are hard to compress, so copies of them are what fills the disk. Each shuffle's files
go as soon as it is done, and shards are written a part at a time: besides the shards, there
is one compressed copy of all tokens and a shuffle of that part.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.common import shuffles_removed, written
from hazardlens.llm.permutation import permute

#: How the tokenizer's vocabulary expects text to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BUCKETS = 4096
#: Shards are written in so many parts, one after the other.
PARTS = 4
#: Tasks that write a part; each has one shard, or several where there are more.
MAX_TASKS = 5000


def _encoder(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _sequences(ranks, length: int, end: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                rows, pieces, sizes, data = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    tokens = np.array([*encoder.encode_ordinary(text or ""), end], dtype="<u2")
                    for piece, at in enumerate(range(0, len(tokens), length)):
                        sequence = tokens[at:at + length]
                        rows.append(row)
                        pieces.append(piece)
                        sizes.append(len(sequence))
                        data.append(sequence.tobytes())
                yield pa.record_batch([part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                                       pa.array(sizes, pa.int32()), pa.array(data, pa.binary())],
                                      names=["doc_id", "piece", "n_tokens", "tokens"])

    return cut


def _write(folder: str, per_shard: int, length: int, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by slot, and all of a shard in one task. A file gets its name when complete."""
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        attempt, shard, out = TaskContext.get().taskAttemptId(), None, None

        def close() -> None:
            if out:
                out.close()
                store.move(f"{root}/.{shard:06d}-{attempt}", f"{root}/{shard:06d}.bin")

        for batch in batches:
            for slot, tokens in zip(batch.column("slot").to_pylist(), batch.column("tokens").to_pylist()):
                if slot // per_shard != shard:
                    close()
                    shard = slot // per_shard
                    out = store.open_output_stream(f"{root}/.{shard:06d}-{attempt}")
                out.write(tokens + np.full(length - len(tokens) // 2, end, dtype="<u2").tobytes())
            yield batch.select(["slot", "doc_id", "piece", "n_tokens"])
        close()

    return write


def write_token_shards(docs: DataFrame, rank_file: str, folder: str, length: int = 512, per_shard: int = 8192,
                       end: int = 50256, key: int = 0) -> DataFrame:
    """Tokenise all documents and write them to ``folder``, a URI that every executor can reach.

    ``rank_file`` is a byte-pair vocabulary of fewer than 65,536 tokens. Every document ends
    with the token ``end``, which also fills up its last sequence; null and empty texts
    give that token alone. Returns one row per sequence: slot, shard, offset (in bytes),
    doc_id, piece (its place in the document) and n_tokens. Reruns give the same files.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and "://" not in folder else folder
    cut = docs.select("doc_id", "text").mapInArrow(
        _sequences(ranks, length, end), "doc_id long, piece int, n_tokens int, tokens binary")
    place = Window.partitionBy("_bucket").orderBy("doc_id", "piece", F.xxhash64("tokens"))
    with shuffles_removed(spark):
        numbered = written(
            cut.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)))
            .withColumn("_place", F.row_number().over(place) - 1), "sequences", "zstd")
        # One row a bucket: always small enough for one ordered window and for a broadcast.
        before = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        sizes = numbered.groupBy("_bucket").count()
        total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        first = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
        rows = numbered.join(F.broadcast(first), "_bucket").withColumn("_number", F.col("_first") + F.col("_place"))
        rows = permute(rows, "_number", total, key, "slot").withColumn("_shard", F.floor(F.col("slot") / per_shard))
        shards = -(-total // per_shard)
        index = []
        for part in range(PARTS):
            low, high = shards * part // PARTS, shards * (part + 1) // PARTS
            ready = (rows.where((F.col("_shard") >= low) & (F.col("_shard") < high))
                     .repartitionById(min(max(high - low, 1), MAX_TASKS), (F.col("_shard") - low).cast("int"))
                     .sortWithinPartitions("slot").select("slot", "doc_id", "piece", "n_tokens", "tokens"))
            index.append(written(ready.mapInArrow(
                _write(folder, per_shard, length, end), "slot long, doc_id long, piece int, n_tokens int"), "shard-index"))
    return reduce(DataFrame.unionByName, index).select(
        "slot", F.floor(F.col("slot") / per_shard).alias("shard"), (F.col("slot") % per_shard * length * 2).alias("offset"),
        "doc_id", "piece", "n_tokens")
