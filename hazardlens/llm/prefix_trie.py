"""Prefix trie of conversations, built from vertical bitmaps.

1. Conversations are sorted by id and cut into shards. A shard indexes each (position, turn) to
   the set of its conversations that have this turn there, one bit each. Depth-first, the
   members of a node are intersected with the postings of the next position: each intersection
   is a child, its set bits are the child's members, and members without a next turn end there.
2. The same node can occur in many shards. Its path, a chain of turn hashes, names it: members
   add up, and lists of ended conversations follow one another, since shards hold id ranges.
3. Each node of the whole trie is credited to its smallest member. A node's subtree in one shard
   then sums up exactly what is credited to that shard, and the shards' sums give the whole.

Every shuffle moves one short row for each node of a shard, not the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import WORD, written

#: A shard is full with so many conversations or turns. A longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 17
NODES = pa.schema([
    ("shard", pa.int64()), ("node", pa.int64()), ("above", pa.int64()), ("last", pa.int64()), ("path", pa.binary()),
    ("depth", pa.int64()), ("first_id", pa.int64()), ("members", pa.int64()), ("words", pa.int64()),
    ("n_ended", pa.int64()), ("ended", pa.string())])
NODES_SQL = ("shard long, node long, above long, last long, path binary, depth long, first_id long, members long, "
             "words long, n_ended long, ended string")
TOTALS = pa.schema([("path", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("parent_conv_id", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                    ("saved_tokens", pa.int64())])
TOTALS_SQL = ("path binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, "
              "n_leaves long, saved_tokens long")


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of one shard in depth-first order, as rows of NODES.

    ``ids`` ascend; ``turns`` holds each conversation's (hash, words) in order.
    """
    postings: dict[tuple[int, bytes | None], int] = {}
    for i, turns_of_one in enumerate(turns):
        for key in [*((depth, turn) for depth, (turn, _) in enumerate(turns_of_one)), (len(turns_of_one), None)]:
            postings[key] = postings.get(key, 0) | 1 << i
    rows, stack = [], [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while stack:
        members, depth, above, path, words = stack.pop()
        node = len(rows)
        ended = members & postings.get((depth, None), 0)
        rows.append((above, path, depth, members, words, ended))
        open_ = members ^ ended
        while open_:
            turn, n_words = turns[(open_ & -open_).bit_length() - 1][depth]
            child = open_ & postings[depth, turn]
            stack.append((child, depth + 1, node, hashlib.sha256(path + turn).digest()[:16], n_words))
            open_ ^= child
    last = list(range(len(rows)))
    for node in range(len(rows) - 1, 0, -1):
        last[rows[node][0]] = max(last[rows[node][0]], last[node])
    for node, (above, path, depth, members, words, ended) in enumerate(rows):
        listed = []
        rest = ended
        while rest:
            listed.append(ids[(rest & -rest).bit_length() - 1])
            rest &= rest - 1
        yield (ids[0], node, above, last[node], path, depth, ids[(members & -members).bit_length() - 1],
               members.bit_count(), words, len(listed), ",".join(map(str, listed)))


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into shards and list the nodes of each."""
    def turns():
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "hash", "words")))

    def nodes():
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*shard_nodes(ids, shard)), NODES)], schema=NODES)

    ids, shard, held = [], [], 0
    for conv_id, rows in groupby(turns(), itemgetter(0)):
        conversation = [(turn, words) for _, turn, words in rows if turn is not None]
        if ids and (len(ids) == size or held + len(conversation) > SHARD_TURNS):
            yield nodes()
            ids, shard, held = [], [], 0
        ids.append(conv_id)
        shard.append(conversation)
        held += len(conversation)
    if ids:
        yield nodes()


def _subtree_totals(shard: pa.Table) -> pa.Table:
    """What one shard adds to each of its nodes, from the nodes credited to its conversations."""
    shard = shard.sort_by("node")
    above, last, first_id, conv_id, n_convs, n_ended, words = (
        shard.column(name).to_numpy() for name in ("above", "last", "first_id", "conv_id", "n_convs", "ends", "words"))
    credited = first_id == conv_id
    children = np.bincount(above[credited & (above >= 0)], minlength=len(above))

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(credited, values, 0))])
        return sums[last + 1] - sums[:-1]

    parent = pa.array(conv_id[np.maximum(above, 0)], mask=~credited | (above < 0))
    return pa.Table.from_arrays(
        [shard.column("path").combine_chunks(), shard.column("depth").combine_chunks(), pa.array(conv_id),
         pa.array(n_convs), parent, pa.array(children), pa.array(below(n_ended == n_convs)),
         pa.array(below((n_convs - 1) * words))], schema=TOTALS)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's lists joined by commas; a path's rows follow one another."""
    def pieces():
        for batch in batches:
            yield from zip(batch.column("path").to_pylist(), batch.column("ended").to_pylist())

    for path, lists in groupby(pieces(), itemgetter(0)):
        whole = hashlib.sha256(next(lists)[1].encode())
        for _, more in lists:
            whole.update(b"," + more.encode())
        yield pa.record_batch([pa.array([path], pa.binary()), pa.array([whole.hexdigest()])], names=["path", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns one row per node: conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in its subtree, itself
    included), saved_tokens (words that a cache of common beginnings saves in its subtree) and
    ends_sha256 (of the sorted, comma-joined ids of conversations that end there).

    Turns are ordered by ``turn``, null first; equal numbers by content. Null role and text are
    empty. Repeated rows are further turns. Rows without conv_id are left out. ``conversations``
    may name more conv_ids, which then count even without turns; ``shard_size`` is the number of
    conversations in a shard and changes no result. Without any conversation there
    is no node. Two different turns count as equal only if 128 bits of their SHA-256 agree.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", "turn", F.unhex(F.substring(F.sha2(F.encode(whole, "UTF-8"), 256), 1, 32)).alias("hash"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = written(rows.filter("conv_id is not null"), "turns")
    order = ["conv_id", "turn", "hash"]
    nodes = written(rows.repartitionByRange("conv_id").sortWithinPartitions(*order)
                    .select("conv_id", "hash", "words").mapInArrow(partial(_shards, size=shard_size), NODES_SQL), "shard-nodes")
    whole_nodes = nodes.groupBy("path").agg(F.min("first_id").alias("conv_id"), F.sum("members").alias("n_convs"),
                                            F.sum("n_ended").alias("ends"))
    totals = (nodes.drop("ended", "n_ended").join(whole_nodes, "path")
              .groupBy("shard").applyInArrow(_subtree_totals, TOTALS_SQL)
              .groupBy("path", "depth", "conv_id", "n_convs")
              .agg(F.max("parent_conv_id").alias("parent_conv_id"),
                   *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]))
    ends = (nodes.filter("n_ended > 0").select("path", "shard", "ended").repartition("path")
            .sortWithinPartitions("path", "shard").mapInArrow(_hash_lists, "path binary, ends_sha256 string"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (totals.join(ends, "path", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
