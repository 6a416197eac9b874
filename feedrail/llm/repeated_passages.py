"""Removal of passages of 50 words or more that stand in an earlier document too.

Every window of 50 words has an anchor: the smallest hash of its runs of 20
words. Equal windows have equal anchors, so only documents that share an
anchor can share a window. The first document with an anchor is the reference
for it. A suffix automaton of each reference goes to the documents that share
its anchors; they stream through it, and where the longest match ending at a
word has 50 words or more, that window is a repetition.

A window may be missing from the anchor's first document and stand in a later
one. Such windows are few, and are counted by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.llm.rows import KEY, id_of, numbered, row_key
from feedrail.llm.words import SPACES, Words, mix, run_hashes, words_of
from feedrail.session import scratch_path
from feedrail.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
#: Documents that one task compares with one reference; more are split over several tasks.
SHARE_ROWS = 500


class SuffixAutomaton:
    """All runs of words of one document."""

    def __init__(self, words: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in words:
            state = self._add(self.length[last] + 1, {})
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at < 0:
                self.link[state] = 0
            else:
                to = self.next[at][word]
                if self.length[to] == self.length[at] + 1:
                    self.link[state] = to
                else:
                    copy = self._add(self.length[at] + 1, dict(self.next[to]))
                    self.link[copy], self.link[to], self.link[state] = self.link[to], copy, copy
                    while at >= 0 and self.next[at].get(word) == to:
                        self.next[at][word] = copy
                        at = self.link[at]
            last = state

    def _add(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def matches(self, words: list[int]) -> np.ndarray:
        """Length of the longest run ending at each word that the document holds too."""
        state, long, out = 0, 0, []
        following, link, length = self.next, self.link, self.length
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                long = length[state]
            if word in following[state]:
                state = following[state][word]
                long += 1
            out.append(long)
        return np.array(out, np.int64)


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and anchor of every window of a chunk of documents."""
    n = len(words.hash)
    if n < WINDOW_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.arange(n - ANCHOR_WORDS + 1)
    least, width, wanted = run_hashes(words.hash, start, start + ANCHOR_WORDS), 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width:])
    row = np.repeat(np.arange(len(words.rows)), np.diff(words.first))
    inside = np.flatnonzero(row[: len(least)] == row[WINDOW_WORDS - 1:])
    return inside, least[inside]


def _kept_digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count, digest without any removal, and distinct anchors of each document."""
    for batch in batches:
        for words in words_of(batch.column(1), SPACES, lower=False):
            start, anchor = _anchors(words)
            cuts = np.searchsorted(start, words.first)
            own = batch.slice(words.rows.start, len(words.rows))
            digests = [_kept_digest((text or "").encode().split()) for text in own.column(1).to_pylist()]
            anchors = [np.unique(anchor[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([own.column(0), pa.array(np.diff(words.first)), pa.array(digests),
                                   pa.array(anchors, pa.list_(pa.int64()))], ["id", "n", "digest", "anchors"])


_FOUND = pa.schema([("id", pa.decimal128(38, 0)), ("start", pa.int64()), ("end", pa.int64()), ("h1", pa.int64()),
                    ("h2", pa.int64())])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream documents past the automaton of their reference, which comes first.

    Gives a row for each repeated passage, and a row with hashes for each
    window that has one of the given anchors but isn't in the reference.
    """
    automaton = None
    for batch in batches:
        for words in words_of(batch.column("text"), SPACES, lower=False):
            start, anchor = _anchors(words)
            rows = batch.slice(words.rows.start, len(words.rows))
            ids, anchors = rows.column("id").to_pylist(), rows.column("anchors")
            for i, doc_id in enumerate(ids):
                a, b = words.first[i], words.first[i + 1]
                hashes = words.hash[a:b]
                if not anchors[i].is_valid:
                    automaton = SuffixAutomaton(hashes.tolist())
                    continue
                x, y = np.searchsorted(start, (a, b))
                own = start[x:y] - a
                repeated = automaton.matches(hashes.tolist())[own + WINDOW_WORDS - 1] >= WINDOW_WORDS
                at = own[repeated]
                edge = np.flatnonzero(np.diff(at) > 1)
                first, last = at[np.append(0, edge + 1)] if len(at) else at, at[np.append(edge, -1)] if len(at) else at
                open_ = own[~repeated & np.isin(anchor[x:y].view(np.int64), anchors[i].values.to_numpy())]
                h1 = run_hashes(hashes, open_, open_ + WINDOW_WORDS).view(np.int64)
                h2 = run_hashes(mix(hashes + np.uint64(1)), open_, open_ + WINDOW_WORDS).view(np.int64)
                none = pa.nulls(len(first), pa.int64())
                yield pa.record_batch([
                    pa.array([doc_id] * (len(first) + len(open_)), _FOUND.field("id").type), pa.array(np.concatenate([first, open_])),
                    pa.array(np.concatenate([last, open_]) + WINDOW_WORDS),
                    pa.concat_arrays([none, pa.array(h1)]), pa.concat_arrays([none, pa.array(h2)])], schema=_FOUND)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = text.encode().split()
            keep = np.ones(len(words), bool)
            for span in spans:
                keep[span["start"]: span["end"]] = False
            removed.append(int((~keep).sum()))
            digests.append(_kept_digest([words[i] for i in np.flatnonzero(keep)]))
        yield pa.record_batch([batch.column("id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                              ["id", "n_removed", "cut_digest"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_spans(texts: DataFrame, surveyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of words to remove (``id``, ``start``, ``end``), and the texts that they may lie in.

    ``texts``: unique ``id`` and ``text``. ``surveyed``: their anchors.
    """
    anchors = surveyed.select("id", F.explode("anchors").alias("anchor"))
    first = anchors.groupBy("anchor").agg(F.min("id").alias("reference"), F.max("id").alias("last")).where(
        "reference < last").drop("last")
    pairs = _stored(anchors.join(first, "anchor").where("id > reference").groupBy("reference", "id")
                    .agg(F.collect_list("anchor").alias("anchors")), "anchor-pairs")
    involved = pairs.select("id").union(pairs.select("reference")).distinct()
    texts = _stored(texts.join(involved, "id", "left_semi"), "sharing-texts")

    shares = pairs.groupBy("reference").agg(F.ceil(F.count(F.lit(1)) / SHARE_ROWS).cast("int").alias("shares"))
    references = shares.select(F.col("reference").alias("id"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
                               .alias("share")).join(texts, "id")
    rows = (pairs.join(shares, "reference").withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int"))
            .join(texts, "id").select("reference", "share", "id", "text", "anchors"))
    references = references.select(F.col("id").alias("reference"), "share", "id", "text",
                                   F.lit(None).cast("array<bigint>").alias("anchors"))
    # A reference has a smaller id than all documents compared with it, so it comes first.
    found = _stored(rows.unionByName(references).repartition("reference", "share")
                    .sortWithinPartitions("reference", "share", "id")
                    .mapInArrow(_match, f"id {KEY}, start long, end long, h1 long, h2 long"), "matches")
    left = found.where("h1 IS NOT NULL")
    earliest = left.groupBy("h1", "h2").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    later = left.join(earliest, ["h1", "h2"]).where("id > least")
    return found.where("h1 IS NULL").select("id", "start", "end").union(later.select("id", "start", "end")), texts


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word in a window of 50 words that an earlier document has too.

    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of
    the words left, joined by one space). Windows are judged on the texts as
    they came. NULL and empty texts have no words, texts under 50 words stay
    whole. Ids must be whole numbers, and documents count in their order; each
    row with a repeated id is a document of its own, and rows with a NULL id
    come last. Other columns are ignored.
    """
    rows = numbered(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    texts = rows.select(row_key("id").alias("id"), "text")
    surveyed = _stored(texts.mapInArrow(_survey, f"id {KEY}, n long, digest string, anchors array<long>"), "survey")
    spans, sharing = repeated_spans(texts, surveyed)
    cut = (sharing.join(spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "id")
           .mapInArrow(_cut, f"id {KEY}, n_removed long, cut_digest string"))
    return surveyed.select("id", "n", "digest").join(cut, "id", "left").select(
        id_of("id").alias(id_column), F.col("n").alias("n_words"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut_digest", "digest").alias("kept_sha256"))


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeats(read_table(spark, root, "documents"))
