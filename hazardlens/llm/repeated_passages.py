"""Remove passages that already stand in a document with a smaller id.

Suffixes of all documents are compared by their first ``length`` bytes. Comparing them all
would mean shuffling every position, so a first pass finds where comparing can matter: of
the short strings inside a passage, the one with the smallest hash marks it, and equal
passages have equal marks. Only suffixes whose mark occurs in two documents are gathered,
by mark, and sorted by the polynomial hash of their first bytes, which prefix sums give in
constant time. Neighbours of equal hash are then compared byte by byte.

Documents that share a very common mark are split over several groups. Each group finds what
its own smallest document repeats; only the passages of these smallest documents are then
compared across groups.

A document that equals an earlier one as a whole needs no search: all of it goes. Only the
first of equal texts takes part, so that groups of copies never meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.common import written
from hazardlens.llm.rolling import chunks, mix, prefix_hashes, stretch_hashes

DOCS_PER_BUCKET = 2000
#: A mark that more documents share is split into groups of about this many or fewer.
DOCS_PER_MARK = 5000
#: Bits of a short mark; those above hold the logarithm of its number of groups.
MARK_BITS = np.uint64(58)
BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


def _marks(data: np.ndarray, length: int) -> np.ndarray:
    """For each place where a passage of ``length`` bytes starts, the smallest hash inside."""
    seed = max(1, 2 * length // 5)
    if len(data) < length:
        return np.empty(0, np.uint64)
    starts = np.arange(len(data) - seed + 1)
    least = mix(stretch_hashes(prefix_hashes(BYTES[data]), starts, starts + seed))
    width, want = 1, length - seed + 1
    while 2 * width <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - (want - width)], least[want - width:]) if want > width else least


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for first, data, offsets in chunks(batch.column("text")):
        for i in range(len(offsets) - 1):
            yield first + i, data[offsets[i]:offsets[i + 1]]


def _short(marks: np.ndarray, buckets: int) -> np.ndarray:
    """Marks of so few bits that, within a bucket, 32 tell them apart."""
    return marks % np.uint64(buckets << 32)


def _send_marks(length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the marks of a batch of documents by bucket."""
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for row, data in _texts(batch):
                found.append((row, np.unique(_short(_marks(data, length), buckets))))
            marks = np.concatenate([m for _, m in found])
            owners = np.repeat(ids[[r for r, _ in found]], [len(m) for _, m in found])
            bucket = (marks % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            parts = [order[cuts[b]:cuts[b + 1]] for b in full]
            marks = (marks // np.uint64(buckets)).astype(np.uint32)
            yield pa.record_batch([pa.array(full), pa.array([marks[p].tobytes() for p in parts], pa.binary()),
                                   pa.array([owners[p].tobytes() for p in parts], pa.binary())],
                                  names=["bucket", "marks", "owners"])

    return send


def _shared_marks(buckets: int, most: int):
    def share(packed: pd.DataFrame) -> pd.DataFrame:
        """Marks of one bucket that occur in two documents or more, with their split, listed by document."""
        marks = np.frombuffer(b"".join(packed["marks"]), dtype=np.uint32)
        owners = np.frombuffer(b"".join(packed["owners"]), dtype=np.int64)
        _, place, counts = np.unique(marks, return_inverse=True, return_counts=True)
        shared = counts[place] > 1
        marks = marks[shared].astype(np.uint64) * np.uint64(buckets) + np.uint64(packed["bucket"].iloc[0])
        marks |= np.ceil(np.log2(np.maximum(1, counts[place][shared] / most))).astype(np.uint64) << MARK_BITS
        owners = owners[shared]
        order = np.argsort(owners, kind="stable")
        ids, starts = np.unique(owners[order], return_index=True)
        parts = np.split(marks[order], starts[1:])[:len(ids)]
        return pd.DataFrame({"doc_id": ids, "marks": [m.tobytes() for m in parts]})

    return share


def _send_passages(length: int, buckets: int):
    low = (np.uint64(1) << MARK_BITS) - np.uint64(1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of text whose passages have one shared mark; part is 0 if the mark isn't split."""
        for batch in batches:
            ids, shared = batch.column("doc_id").to_numpy(), batch.column("marks").to_pylist()
            for row, data in _texts(batch):
                marks = _short(_marks(data, length), buckets)
                cuts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
                ends = np.append(cuts[1:], len(marks))
                found = np.frombuffer(b"".join(shared[row]), dtype=np.uint64)
                found = found[np.argsort(found & low)]
                known = np.isin(marks[cuts], found & low)
                cuts, ends = cuts[known], ends[known]
                splits = found[np.searchsorted(found & low, marks[cuts])] >> MARK_BITS
                own = mix(ids[row:row + 1].astype(np.uint64)) & ((np.uint64(1) << splits) - np.uint64(1))
                part = np.where(splits > 0, own.astype(np.int64) + 1, 0)
                text = data.tobytes()
                yield pa.record_batch([
                    pa.array((marks[cuts] % np.uint64(buckets)).astype(np.int64)), pa.array(part), pa.array(np.full(len(cuts), ids[row])),
                    pa.array(cuts), pa.array([text[a:b + length - 1] for a, b in zip(cuts.tolist(), ends.tolist())], pa.binary()),
                ], names=["bucket", "part", "doc_id", "start", "stretch"])

    return send


def _covered(length: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Sort the suffixes of a group; list those that a smaller document has too.

        If marks are split, other groups may have a smaller document yet: the suffixes left
        are then listed with their passage.
        """
        sizes = np.array([len(s) for s in rows["stretch"]])
        data = np.frombuffer(b"".join(rows["stretch"]), dtype=np.uint8)
        counts = sizes - length + 1
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        owner, start = np.repeat(rows["doc_id"].to_numpy(), counts), np.repeat(rows["start"].to_numpy(), counts) + inside
        hashes = stretch_hashes(prefix_hashes(BYTES[data]), place, place + length)
        order = np.lexsort((owner, hashes))
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]  # of each group, a suffix of the smallest document
        later = owner[order] > owner[first]
        left = order[~later] if rows["part"].iloc[0] else order[:0]
        text = data.tobytes()
        left = pd.DataFrame({"doc_id": owner[left], "first": start[left], "last": start[left] + length,
                             "passage": [text[p:p + length] for p in place[left].tolist()]})
        order, first = order[later], first[later]
        for low in range(0, len(order), 1 << 16):
            span = np.arange(length)
            a, b = (data[place[x[low:low + (1 << 16)], None] + span] for x in (order, first))
            if (a != b).any():
                raise ValueError("two different passages have the same hash")
        owner, start = owner[order], start[order]
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1))[:len(owner)])
        ends = np.append(begins[1:], len(owner))[:len(begins)] - 1
        gone = pd.DataFrame({"doc_id": owner[begins], "first": start[begins], "last": start[ends] + length, "passage": None})
        return pd.concat([gone, left]) if len(left) else gone

    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        firsts, lasts = batch.column("firsts").to_pylist(), batch.column("lasts").to_pylist()
        for row, data in _texts(batch):
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, np.array(firsts[row] or [], dtype=np.int64), 1)
            np.add.at(change, np.array(lasts[row] or [], dtype=np.int64), -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            kept = data[~gone].tobytes()
            out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [()] * 5
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a passage of ``length`` bytes that a document with a smaller id has too.

    Texts are UTF-8 bytes, null is empty. Returns doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and kept, the remaining bytes. doc_id is taken as the key; rows without one
    stay whole. Repeats inside a document stay.
    """
    texts = docs.select("doc_id", "text")
    named = texts.filter("doc_id is not null")
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // DOCS_PER_BUCKET)
    whole = named.select("doc_id", F.unhex(F.sha2("text", 256)).alias("content"),
                         F.octet_length("text").cast("long").alias("n_bytes")).filter(F.col("n_bytes") >= length)
    copies = written(whole.join(whole.groupBy("content").agg(F.min("doc_id").alias("first_id")), "content")
                     .filter("doc_id != first_id").select("doc_id", "n_bytes"), "copies")
    shared = (named.join(copies, "doc_id", "left_anti").select("doc_id", "text")
              .mapInArrow(_send_marks(length, buckets), "bucket long, marks binary, owners binary")
              .groupBy("bucket").applyInPandas(_shared_marks(buckets, DOCS_PER_MARK), "doc_id long, marks binary")
              .groupBy("doc_id").agg(F.collect_list("marks").alias("marks")))
    found = (named.join(shared, "doc_id").select("doc_id", "text", "marks")
             .mapInArrow(_send_passages(length, buckets), "bucket long, part long, doc_id long, start long, stretch binary")
             .groupBy("bucket", "part").applyInPandas(_covered(length), "doc_id long, first long, last long, passage binary"))
    same = Window.partitionBy("passage", F.when(F.col("passage").isNull(), F.col("doc_id")))
    covered = (found.withColumn("least", F.min("doc_id").over(same)).filter("passage is null or least < doc_id")
               .select("doc_id", "first", "last")
               .unionByName(copies.select("doc_id", F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("last")))
               .groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))
    # Both joins shuffle the same texts by doc_id, so Spark shuffles them once.
    none = F.lit(None).cast("array<long>")
    return (named.join(covered, "doc_id", "left").select("doc_id", "text", "firsts", "lasts")
            .unionByName(texts.filter("doc_id is null").withColumns({"firsts": none, "lasts": none}))
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
