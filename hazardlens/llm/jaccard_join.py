"""Exact Jaccard join of documents in the metric space of their word shingles.

1. Pivots. Every shingle s is a pivot, the set {s}. A document's nearest pivots are its own
   shingles, all equally near; a fixed order of the shingles breaks the tie and so gives
   each document one Voronoi region. Documents within the threshold differ in few
   shingles, so a document is also copied to the regions of its next few shingles: no
   link crosses a border unseen. Shingles that very many documents share come last in
   the order and rarely make a region.
2. Windows. Inside a region, the distances of two documents to further pivots (how many
   of their shingles fall into each of 256 classes) cannot differ by more than the distance
   between the documents. Pairs beyond that are out; the others tie their documents into
   cells. Every link lies inside one cell.
3. The cells are joined again, now on whole sets, and exactly. A large cell is cut into
   blocks, and each pair of blocks is a task.

Tasks return only as many links as connect their documents, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import written
from hazardlens.llm.components import connected_components
from hazardlens.llm.rolling import mix, shingle_sets

CLASSES = 256
#: A shingle is common if it makes a region of more than this share of the documents, and of this many.
COMMON_SHARE, COMMON_DOCS = 1 / 2000, 50
BLOCK_SHINGLES = 1_000_000
WINDOW_DOCS = 4096
FIRST_SETS = 8
LINKS = "a long, b long"


def _prefix(n: int, percent: int) -> int:
    """So many first shingles of a set of n hold one of each partner's first ones."""
    return n + (-percent * n // 100) + 1


def _sketches(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: its set's size, hash and class counts, and the pivots it is copied to."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.binary()),
                        ("classes", pa.binary()), ("pivots", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, classes, pivots = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                hashes.append(np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes())
                counts = np.bincount(s & np.uint64(CLASSES - 1), minlength=CLASSES)
                classes.append(np.minimum(counts, 255).astype(np.uint8).tobytes())  # cut counts are no further apart
                k = _prefix(len(s), percent) if len(s) else 0
                if len(common) and len(s):
                    shared = np.isin(s, common, assume_unique=True)
                    s = np.concatenate([s[~shared], s[shared]])
                pivots.append(s[:k].view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
                                   pa.array(classes, pa.binary()), pa.array(pivots, pa.list_(pa.int64()))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash binary, classes binary, pivots array<long>")


def _merge(labels: np.ndarray, members: np.ndarray) -> None:
    """Give all ``members``, and whatever shares a label with them, one label."""
    own = labels[members]
    if (own != own[0]).any():
        labels[np.isin(labels, own)] = own.min()


def _cells(sizes: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """Tie the documents of a region, sorted by size, that may be within the threshold."""
    labels = np.arange(len(sizes))
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i, end in enumerate(ends.tolist()):
        if end - i > WINDOW_DOCS:  # too many to compare: one cell for all, which loses no link
            _merge(labels, np.arange(i, end))
        else:
            others = i + 1 + np.flatnonzero(labels[i + 1:end] != labels[i])  # the rest is tied to it already
            rows = classes[others]
            apart = (np.maximum(rows, classes[i]) - np.minimum(rows, classes[i])).sum(axis=1, dtype=np.int64)
            near = others[apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]
            if len(near):
                _merge(labels, np.append(near, i))
    return labels


def _region_links(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Regions come one after another, each sorted by size; one may go on in the next batch."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            pivot = table.column("pivot").to_numpy()
            cut = int(np.searchsorted(pivot, pivot[-1])) if len(pivot) else 0
            rest = table.slice(cut)
            yield from regions(table.slice(0, cut))
        if rest is not None:
            yield from regions(rest)

    def regions(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        pivot, ids, sizes = (table.column(c).to_numpy() for c in ("pivot", "doc_id", "n_shingles"))
        classes = np.frombuffer(b"".join(table.column("classes").to_pylist()), dtype=np.uint8).reshape(-1, CLASSES)
        starts = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1]))
        a, b = [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pivot)]):
            labels = _cells(sizes[start:end], classes[start:end], percent)
            tied = labels != np.arange(end - start)
            a.append(ids[start:end][tied])
            b.append(ids[start:end][labels[tied]])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return link


def _exact_links(percent: int):
    def link(block: pd.DataFrame) -> pd.DataFrame:
        """Link the sets of one group, by shared shingles.

        After a few sets the largest cluster so far is fixed. Its members need no comparison of
        their own: any link that leaves the cluster is found from its other end.
        """
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
        ids, sizes = block["doc_id"].to_numpy(), np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        by_shingle, first = owner[np.argsort(shingle, kind="stable")], np.cumsum(counts) - counts
        labels, at, member = np.arange(len(sets)), np.append(0, np.cumsum(sizes)), None
        for i in range(len(sets)):
            if i == FIRST_SETS:
                member = int(np.argmax(labels == np.bincount(labels).argmax()))
            if member is not None and labels[i] == labels[member]:
                continue
            own = shingle[at[i]:at[i + 1]]
            own = own[counts[own] > 1]
            if not len(own):
                continue
            lengths = counts[own]
            places = np.arange(lengths.sum()) + np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths)
            shared = np.bincount(by_shingle[places], minlength=len(sets))
            near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
            if len(near) > 1:
                _merge(labels, near)
        tied = labels != np.arange(len(sets))
        return pd.DataFrame({"a": ids[tied], "b": ids[labels[tied]]})

    return link


def _cell_links(docs: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Join the documents of each cell exactly."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("component"), batch.column("blocks"), found],
                                  names=["doc_id", "component", "blocks", "shingles"])

    blocks = cells.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = docs.select("doc_id", "text").join(cells.join(blocks, "component"), "doc_id")
    members = (members.select("doc_id", "text", "component", "blocks")
               .mapInArrow(sets, "doc_id long, component long, blocks long, shingles binary")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    # Each pair of blocks of a cell meets in one group: a document goes to the pairs of its own block.
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (members.withColumn("other", pairs)
            .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInPandas(_exact_links(percent), LINKS))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, A-Z as a-z. Returns one row
    per input row: doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. A text of fewer words is one shingle; null and empty texts have none and link
    with nothing. Rows that repeat a doc_id count as documents with one id; a null id
    links nothing. Shingles are compared by 64-bit hashes.
    """
    n_docs = docs.count()
    first = _sketches(docs, width, percent, np.empty(0, np.uint64))
    least = max(COMMON_DOCS, n_docs * COMMON_SHARE)
    # The prefixes hold at most 1 / COMMON_SHARE such shingles for each shingle of an average prefix.
    common = (first.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count()
              .filter(F.col("count") > least).select("pivot").toPandas()["pivot"])
    common = np.sort(common.to_numpy(dtype=np.int64).view(np.uint64))
    sketches = written(_sketches(docs, width, percent, common), "sketches")

    same = ["n_shingles", "set_hash"]
    alike = (sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
             .agg(F.min("doc_id").alias("chosen"), F.first("classes").alias("classes"),
                  F.first("pivots").alias("pivots")))  # equal sets have equal ones
    alike = written(alike, "distinct-sets")
    regions = alike.select(F.explode("pivots").alias("pivot"), F.col("chosen").alias("doc_id"))
    shared = regions.groupBy("pivot").count().filter("count > 1").select("pivot")
    regions = (regions.join(shared, "pivot")
               .join(alike.select(F.col("chosen").alias("doc_id"), "n_shingles", "classes"), "doc_id"))
    ties = (regions.repartition("pivot").sortWithinPartitions("pivot", "n_shingles")
            .select("pivot", "doc_id", "n_shingles", "classes").mapInArrow(_region_links(percent), LINKS))
    cells = connected_components(ties)
    cells = cells.unionByName(cells.select(F.col("component").alias("id"), "component").distinct())
    cells = cells.join(alike.select(F.col("chosen").alias("id"), "n_shingles"), "id").withColumnRenamed("id", "doc_id")
    links = connected_components(_cell_links(docs, cells, width, percent))
    found = (alike.join(links, F.col("chosen") == F.col("id"), "left")
             .select(*same, F.coalesce("component", "chosen").alias("component_id")))
    return (sketches.select("doc_id", *same).join(found, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each linked group, the one with the smallest doc_id, with its columns.

    Documents without words and rows without a doc_id stay. doc_id is taken as the key.
    """
    others = similar_documents(docs, percent, width).filter("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
