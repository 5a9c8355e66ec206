"""Find benchmark items in documents, also when words were changed, added or left out.

Windows as long as an item are embedded by a random walk: the walk copies the current
word, and a random bit of the word and the step decides whether it moves on. Two windows
with few edits fall into step again soon, so their embeddings agree in most places. A hash
table on a few sampled places finds such pairs with some chance; many tables over several
walks find nearly all. Every pair found is then verified by its exact edit distance.

Only windows that share a run of words with some item are embedded. An item of n words
with k edits keeps a run of (n - k) / (k + 1) words, so this leaves out no match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.rolling import mix

WORD = re.compile(r"\w+")
WALKS, TABLES, PLACES, STRETCH = 8, 6, 3, 3
LONGEST_RUN = 4
ITEMS_PER_PASS = 5_000
GAP = -1


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def edits_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits that turn the item into a stretch of the text: (edits, start, end)."""
    cost, start = np.zeros(len(text) + 1, dtype=np.int64), np.arange(len(text) + 1)
    place = np.arange(len(text) + 1)
    for i, word in enumerate(item.tolist(), 1):
        # Best of replacing (or keeping) and leaving out the word; then additions, as a running minimum.
        change, gone = cost[:-1] + (text != word), cost[1:] + 1
        new = np.append(i, np.minimum(change, gone))
        begin = np.append(0, np.where(change <= gone, start[:-1], start[1:]))
        level = (new - place) * (len(text) + 2) + place  # ties go to the earlier place
        source = np.minimum.accumulate(level) % (len(text) + 2)
        cost, start = new[source] + place - source, begin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class ItemIndex:
    """Hash tables over the embedded items of one pass."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float) -> None:
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray, int]] = []
        self.runs: dict[int, dict[int, set[tuple[int, int]]]] = defaultdict(lambda: defaultdict(set))
        self.tables: dict[int, list[dict[int, list[int]]]] = {}
        by_length = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])
            edits = int(max_edits * len(ids) + 1e-9)
            run = min(LONGEST_RUN, ceil((len(ids) - edits) / (edits + 1)))
            for offset, key in enumerate(self._run_keys(ids, run, np.arange(len(ids) - run + 1)).tolist()):
                self.runs[run][key].add((len(ids), offset))
            by_length[len(ids)].append(len(self.items))
            self.items.append((item_id, ids, edits))
        for length, members in by_length.items():
            keys = self._embed(np.array([self.items[m][1] for m in members]))
            self.tables[length] = []
            for column in keys.T.tolist():
                table = defaultdict(list)
                for key, member in zip(column, members):
                    table[key].append(member)
                self.tables[length].append(dict(table))
        self.runs = {run: dict(keys) for run, keys in self.runs.items()}
        self.run_keys = {run: np.sort(np.fromiter(keys, dtype=np.int64)) for run, keys in self.runs.items()}

    @staticmethod
    def _run_keys(ids: np.ndarray, run: int, places: np.ndarray) -> np.ndarray:
        key = np.zeros(len(places), dtype=np.uint64)
        for k in range(run):
            key = mix(key + ids[places + k].astype(np.uint64) + np.uint64(1))
        return key.view(np.int64)

    @staticmethod
    def _embed(windows: np.ndarray) -> np.ndarray:
        """Random walks over windows of one length; returns a hash for each window and table."""
        count, length = windows.shape
        padded = np.column_stack([windows, np.full(count, GAP)])
        rows, keys = np.arange(count), []
        for walk in range(WALKS):
            at, steps = np.zeros(count, dtype=np.int64), np.empty((STRETCH * length, count), dtype=np.uint64)
            for step in range(STRETCH * length):
                word = padded[rows, at].astype(np.uint64)
                steps[step] = word
                bit = mix(word * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step * WALKS + walk)) & np.uint64(1)
                at = np.minimum(at + bit.astype(np.int64), length)
            # Places late in the walk are mostly past the end; sample where all walks still read words.
            places = np.random.default_rng(walk).integers(0, max(1, int(1.7 * length)), (TABLES, PLACES))
            for sampled in places:
                key = np.zeros(count, dtype=np.uint64)
                for place in sampled:
                    key = mix(key + steps[place] + np.uint64(1))
                keys.append(key)
        return np.column_stack(keys).view(np.int64)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yields (number of the text, item_id, edits, first word, number of words), once a pair."""
        ids, windows = [], defaultdict(set)
        for number, text in enumerate(texts):
            get = self.vocabulary.get
            ids.append(np.array([get(w, 0) for w in words_of(text)], dtype=np.int32))
            unknown = np.append(0, np.cumsum(ids[-1] == 0))
            for run, known in self.run_keys.items():
                if len(ids[-1]) < run:
                    continue
                # A run without unknown words may occur in an item.
                places = np.flatnonzero(unknown[run:] == unknown[:-run])
                if not len(places):
                    continue
                keys = self._run_keys(ids[-1], run, places)
                found = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
                for place, key in zip(places[found].tolist(), keys[found].tolist()):
                    for length, offset in self.runs[run][key]:
                        windows[length].add((number, place - offset))
        for length, starts in windows.items():
            starts = sorted(starts)
            for low in range(0, len(starts), 4096):
                yield from self._matches(ids, length, starts[low:low + 4096])

    def _matches(self, ids: list[np.ndarray], length: int, starts: list[tuple[int, int]]) -> Iterator[tuple]:
        embedded = np.full((len(starts), length), GAP, dtype=np.int64)
        for row, (number, start) in enumerate(starts):
            part = ids[number][max(0, start):start + length]
            embedded[row, max(0, -start):max(0, -start) + len(part)] = part
        pairs = set()
        for table, column in zip(self.tables[length], self._embed(embedded).T.tolist()):
            for row, key in enumerate(column):
                for member in table.get(key, ()):
                    pairs.add((row, member))
        for row, member in sorted(pairs):
            (number, start), (item_id, item, most) = starts[row], self.items[member]
            low = max(0, start - most)
            edits, first, last = edits_within(item, ids[number][low:max(0, start + length + most)])
            if edits <= most:
                yield number, item_id, edits, low + first, last - first


def find_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Documents that hold a benchmark item with at most ``max_edits`` edits per word of it.

    ``items`` has item_id and text. Words are runs of letters and digits, in lower case; an
    edit changes, adds or leaves out a word. Returns one row per document and item: doc_id,
    item_id, and edits, first_word and n_words of the best match found. Items without words
    match nothing; those without an item_id count as one. Items are taken in passes of some thousands, each over all documents.
    """
    passes = max(1, ceil(items.count() / ITEMS_PER_PASS))
    numbered = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("_pass"))
    found = None
    for number in range(passes):
        rows = numbered.filter(F.col("_pass") == number).select("item_id", "text").collect()
        part = _one_pass(docs, ItemIndex([tuple(r) for r in rows], max_edits))
        found = part if found is None else found.unionByName(part)
    best = F.min(F.struct("edits", "first_word", "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _one_pass(docs: DataFrame, index: ItemIndex) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("item_id", "edits", "first_word", "n_words")
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                found = list(zip(*index.search(part.column("text").to_pylist()))) or [()] * 5
                yield pa.record_batch([part.column("doc_id").take(pa.array(found[0], pa.int64())),
                                       *(pa.array(column, pa.int64()) for column in found[1:])], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, edits long, first_word long, n_words long")


def without_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The documents that hold none of the items, with their columns.

    doc_id is taken as the key. Rows without one are judged by a hash of their text.
    """
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    found = find_items(docs.select(key.alias("doc_id"), "text"), items, max_edits).select(F.col("doc_id").alias("_key"))
    # The document's own columns travel in one struct, where no name can clash.
    return (docs.select(key.alias("_key"), F.struct("*").alias("_row")).join(found.distinct(), "_key", "left_anti")
            .select("_row.*"))
