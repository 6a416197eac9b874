"""Benchmark decontamination: find passages of benchmark items inside documents.

Windows as long as an item slide over each document, and the SimHash of each
window's shingles is looked up in an index of the items' fingerprints. The index splits 64 bits
into 8 blocks: two fingerprints within 23 bits differ in two bits at most on
some block, so looking up every block with up to two bits changed misses none.
Candidates are confirmed by the exact similarity of their shingles, each
weighted by how often it occurs.

Windows are hashed only where so many of their shingles stand in some item
that the similarity can reach the threshold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.llm.words import NOT_ALPHANUMERIC, mix, run_hashes, words_of
from feedrail.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75
#: At the least similarity a bit differs with a chance of 0.17: 11 bits on average, more than 23 in one of ten thousand cases.
RADIUS = 23
BLOCKS = 8
#: A block of 8 bits with none, one or two of them changed.
CHANGES = np.array([0, *(1 << a for a in range(8)), *(1 << a | 1 << b for a, b in combinations(range(8), 2))], np.uint8)
#: Pairs of a window and an item that are looked up at once.
PAIRS = 1 << 20
#: Shingles of windows that are fingerprinted at once.
HASHES = 1 << 17
#: Items and characters of items that are sent to the tasks at once; more items take more passes.
BLOCK_ITEMS, BLOCK_CHARS = 10_000, 10_000_000


def _fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes.

    The first, second, ... occurrence of a shingle in a row have hashes of their own, so that rows agree in as
    many bits as their shingles with their counts do, whatever repeats.
    """
    rows, count = shingles.shape
    out = np.zeros(rows, np.uint64)
    step = max(1, HASHES // count)
    for at in range(0, rows, step):
        own = np.sort(shingles[at: at + step], axis=1)
        place = np.broadcast_to(np.arange(count), own.shape)
        first = np.ones(own.shape, bool)
        first[:, 1:] = own[:, 1:] != own[:, :-1]
        nth = place - np.maximum.accumulate(np.where(first, place, 0), axis=1)
        own = mix(own + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype("<u8")
        bits = np.unpackbits(own.view(np.uint8).reshape(len(own), count, 8), axis=2, bitorder="little")
        out[at: at + step] = np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > count, axis=1, bitorder="little").view(
            "<u8").ravel()
    return out


class Fingerprints:
    """Multi-index of the fingerprints of items with one length."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.tables = []
        for block in range(BLOCKS):
            own = (fingerprints >> np.uint64(8 * block)).astype(np.uint8)
            near = (CHANGES[:, None] ^ own).ravel()
            order = np.argsort(near, kind="stable")
            self.tables.append((np.searchsorted(near[order], np.arange(257)), order % len(own)))

    def within(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item whose fingerprints are at most ``RADIUS`` bits apart."""
        step = max(1, PAIRS // len(self.fingerprints))
        found = [(at, *self._within(windows[at: at + step])) for at in range(0, len(windows), step)]
        return np.concatenate([w + at for at, w, _ in found]), np.concatenate([i for *_, i in found])

    def _within(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = []
        for block, (first, items) in enumerate(self.tables):
            value = (windows >> np.uint64(8 * block)).astype(np.uint8).astype(np.int64)
            count = first[value + 1] - first[value]
            window = np.repeat(np.arange(len(windows)), count)
            at = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + first[value][window]
            pairs.append(window * len(self.fingerprints) + items[at])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))
        near = np.bitwise_count(windows[window] ^ self.fingerprints[item]) <= RADIUS
        return window[near], item[near]


class Items:
    """Benchmark items by number of words."""

    def __init__(self, ids: list, texts: list[str]):
        own: dict[int, list[tuple]] = {}
        for words in words_of(pa.array(texts, pa.string()), NOT_ALPHANUMERIC):
            for i, row in enumerate(words.rows):
                hashes = words.hash[words.first[i]: words.first[i + 1]]
                if len(hashes):
                    own.setdefault(len(hashes), []).append((ids[row], hashes))
        self.by_length = {}
        shingles: dict[int, list[np.ndarray]] = {}
        for length, items in own.items():
            n = min(length, SHINGLE_WORDS)
            start = np.arange(length - n + 1)
            made = [run_hashes(h, start, start + n) for _, h in items]
            index = Fingerprints(_fingerprints(np.stack(made)))
            self.by_length[length] = [i for i, _ in items], [Counter(m.tolist()) for m in made], index
            shingles.setdefault(n, []).extend(made)
        self.shingles = {n: np.unique(np.concatenate(made)) for n, made in shingles.items()}

    def found_in(self, hashes: np.ndarray, hits: dict[int, np.ndarray]) -> dict:
        """Best match of each item in one document: similarity, first word and number of words.

        ``hits``: for each shingle size, where the document has a shingle of some item.
        """
        best: dict = {}
        shingles: dict[int, np.ndarray] = {}
        known = {n: np.searchsorted(at, np.arange(len(hashes) + 1)) for n, at in hits.items()}
        for length, (ids, wanted, index) in self.by_length.items():
            n = min(length, SHINGLE_WORDS)
            count = length - n + 1
            # Common shingles c of two windows with the same count give the similarity c / (2 * count - c).
            needed = math.ceil(2 * count * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) - 1e-9)
            if length > len(hashes) or len(hits[n]) < needed:
                continue
            held = known[n][count: len(hashes) - n + 2] - known[n][: len(hashes) - length + 1]
            start = np.flatnonzero(held >= needed)
            if not len(start):
                continue
            if n not in shingles:
                at = np.arange(len(hashes) - n + 1)
                shingles[n] = run_hashes(hashes, at, at + n)
            windows = np.lib.stride_tricks.sliding_window_view(shingles[n], count)[start]
            for w, item in zip(*(x.tolist() for x in index.within(_fingerprints(windows)))):
                common = (Counter(windows[w].tolist()) & wanted[item]).total()
                similarity = common / (2 * count - common)
                if similarity >= LEAST_SIMILARITY:
                    match = similarity, -int(start[w]), length
                    best[ids[item]] = max(best.get(ids[item], match), match)
        return best


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                     ("first_word", pa.int64()), ("n_words", pa.int64())])


def _search(ids: list, texts: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(ids, texts)
        for batch in batches:
            rows = []
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
                hits = {}
                for n, known in items.shingles.items():
                    start = np.arange(max(0, len(words.hash) - n + 1))
                    own = run_hashes(words.hash, start, start + n)
                    hit = start[known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own]
                    # A run of words may not reach into the next document.
                    row = np.searchsorted(words.first, hit, "right") - 1
                    hits[n] = hit[hit + n <= words.first[row + 1]]
                for row in np.unique(np.searchsorted(words.first, np.concatenate([*hits.values(), []]), "right") - 1):
                    a, b = words.first[row], words.first[row + 1]
                    own_hits = {n: h[(h >= a) & (h < b)] - a for n, h in hits.items()}
                    doc_id = batch.column(0)[words.rows.start + int(row)].as_py()
                    rows += [{"doc_id": doc_id, "item_id": i, "similarity": s, "first_word": -at, "n_words": n}
                             for i, (s, at, n) in items.found_in(words.hash[a:b], own_hits).items()]
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return run


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``documents`` (``doc_id``, ``text``).

    Returns one row for each document and item that it holds at a similarity
    of 0.75 or more: ``doc_id``, ``item_id``, ``similarity``, ``first_word``
    and ``n_words`` of the best window (words from 0). Case and punctuation
    don't count. Items under five words must occur as a whole. NULL texts and
    texts without words match nothing; an empty benchmark gives no rows. A
    repeated document gives repeated rows.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars")).first()
    blocks = max(1, -(-size.n // BLOCK_ITEMS), -(-(size.chars or 0) // BLOCK_CHARS))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    found = [spark.createDataFrame([], "doc_id long, item_id long, similarity double, first_word long, n_words long")]
    for block in range(blocks if size.chars else 0):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(
            "item_id", F.coalesce("text", F.lit("")).alias("text")).collect()
        found.append(rows.mapInArrow(_search([r.item_id for r in own], [r.text for r in own]), found[0].schema))
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
