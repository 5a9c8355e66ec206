"""Exact deduplication by sorting content.

Sampled splitters range-partition the normalised texts and each partition is sorted, so
equal texts stand side by side and one comparison with the neighbour finds them. The
splitters also use a text's hash, length and id: a text with very many copies is spread
over several partitions. The run of copies at the edges of a partition is then joined to
its continuation next door.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import SPACE, text_or_empty, written

PREFIX = 32
RUNS = ("doc_id long, text_sha256 string, keep_id long, run_size long, first boolean, "
        "part int, edge boolean")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before it and describe the runs of equal texts."""
    part = TaskContext.get().partitionId()
    schema = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
                        ("run_size", pa.int64()), ("first", pa.bool_()), ("part", pa.int32()), ("edge", pa.bool_())])
    ids, shas, last, opening = [], [], None, True  # the run that is still open: its ids and hashes, in pieces

    def described(doc_id: pa.Array, sha: pa.Array, starts: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(doc_id)))
        first = np.zeros(len(doc_id), dtype=bool)
        first[starts] = True
        return pa.record_batch([
            doc_id, sha, doc_id.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)),
            pa.array(first), pa.array(np.full(len(doc_id), part, dtype=np.int32)), pa.array(np.repeat(edge, sizes)),
        ], schema=schema)

    def one_run(edge: bool) -> pa.RecordBatch:
        return described(pa.concat_arrays(ids), pa.concat_arrays(shas), np.array([0]), np.array([edge]))

    for batch in batches:
        if not batch.num_rows:
            continue
        doc_id, norm, sha = (batch.column(name) for name in ("doc_id", "norm", "text_sha256"))
        differs = np.ones(len(norm), dtype=bool)
        differs[0] = last is None or norm[0].as_py() != last
        differs[1:] = pc.not_equal(norm[1:], norm[:-1]).to_numpy(zero_copy_only=False)
        last = norm[-1].as_py()
        starts = np.flatnonzero(differs)
        if not len(starts):
            ids.append(doc_id)
            shas.append(sha)
            continue
        if starts[0]:
            ids.append(doc_id[:starts[0]])
            shas.append(sha[:starts[0]])
        if ids:
            yield one_run(opening)
            opening = False
        if len(starts) > 1:
            done = slice(starts[0], starts[-1])
            edge = np.zeros(len(starts) - 1, dtype=bool)
            edge[0] = opening
            opening = False
            yield described(doc_id[done], sha[done], starts[:-1] - starts[0], edge)
        ids, shas = [doc_id[starts[-1]:]], [sha[starts[-1]:]]
    if ids:
        yield one_run(True)


def content_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without ASCII white space.

    Returns one row per input row: doc_id, keep_id, group_size, kept and text_sha256 (of
    the text without white space). The row with the longest original text stays, of those
    the smallest doc_id. Null and empty texts, and texts of white space alone, are equal.
    Of rows that repeat a doc_id and text, one is kept.
    """
    order = ["_prefix", "text_sha256", "_shorter", "doc_id"]
    rows = (docs.select("doc_id", F.regexp_replace(text_or_empty(), SPACE, "").alias("norm"),
                        (-F.char_length(text_or_empty())).alias("_shorter"))
            .withColumn("_prefix", F.substring("norm", 1, PREFIX))
            .withColumn("text_sha256", F.sha2(F.encode("norm", "UTF-8"), 256)))
    order = [F.col(c).asc_nulls_last() for c in order]
    runs = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("doc_id", "norm", "text_sha256").mapInArrow(_runs, RUNS), "content-runs")
    # At most two runs of a partition touch its edges: one row each, whatever the size of the data.
    edges = (runs.filter("edge and first").groupBy("text_sha256")
             .agg(F.min_by("keep_id", "part").alias("_keep"), F.sum("run_size").alias("_size"),
                  F.min("part").alias("_part")))
    return (runs.join(F.broadcast(edges), "text_sha256", "left")
            .select("doc_id", F.when(F.col("_part").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
                    F.coalesce("_size", "run_size").alias("group_size"),
                    (F.col("first") & (F.col("part") == F.coalesce("_part", "part"))).alias("kept"),
                    "text_sha256"))
