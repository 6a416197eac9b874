"""License scans: known phrases, and an exact set-similarity join of text blocks with license notices.

A block is a line of text, or a window of words somewhat longer than the
notice, as notices are often wrapped over several lines. A notice matches when
a block holds at least ``CONTAINMENT`` of its distinct words. Words are ordered by how rare
they are in the whole corpus, so that only blocks with one of a notice's
rarest words become candidates; length and positions rule out most of those
before words are counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.llm.words import NOT_ALPHANUMERIC, Words, word_hash, words_of
from feedrail.sources.tables import read_table

CONTAINMENT = 0.8
#: Words in a window for each word of the notice: leaves room for comment marks and inserted words.
WINDOW = 1.5
#: Phrases whose words must stand next to each other, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of public license notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work is licensed under the gnu general public license": "gpl",
}


def _phrase_places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word position and phrase number of every place where a phrase stands."""
    row = np.repeat(np.arange(len(words.rows)), np.diff(words.first))
    rows, places, kinds = [], [], []
    for k, phrase in enumerate(PHRASES):
        own = [word_hash(w) for w in phrase.split()]
        at = np.flatnonzero(words.hash == np.uint64(own[0]))
        at = at[at + len(own) <= len(words.hash)]
        for i, h in enumerate(own[1:], 1):
            at = at[(words.hash[at + i] == np.uint64(h)) & (row[at + i] == row[at])]
        rows.append(row[at])
        places.append(at - words.first[row[at]])
        kinds.append(np.full(len(at), k))
    return np.concatenate(rows), np.concatenate(places), np.concatenate(kinds)


def _count_words(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in words_of(batch.column(0), NOT_ALPHANUMERIC):
                at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == words.hash], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    return run


class Notices:
    """The words of the ``texts`` as ranks in corpus order, rarest first."""

    def __init__(self, texts: list[list[str]], order: np.ndarray, containment: float):
        self.sorted = np.sort(order)
        self.rank = np.argsort(order)
        ranks = {int(h): i for i, h in enumerate(order)}
        self.sets = [sorted({ranks[word_hash(w)] for w in text}) for text in texts]
        self.needed = [math.ceil(containment * len(s)) for s in self.sets]
        self.width = [math.ceil(WINDOW * len(text)) for text in texts]
        self.by_prefix: dict[int, list[tuple[int, int]]] = {}
        for k, (own, needed) in enumerate(zip(self.sets, self.needed)):
            for position, word in enumerate(own[:len(own) - needed + 1]):
                self.by_prefix.setdefault(word, []).append((k, position))
        self.prefixes = np.array(sorted(self.by_prefix))

    def matches(self, words: Words) -> dict[int, dict[int, float]]:
        """Share of each notice found in one block, by row and notice, where it meets the threshold."""
        at = np.minimum(np.searchsorted(self.sorted, words.hash), len(self.sorted) - 1)
        hits = np.flatnonzero(self.sorted[at] == words.hash)
        rank = self.rank[at[hits]]
        # A block's number: the lines and rows that began before it.
        lines = np.union1d(np.flatnonzero(words.data == 10), self._row_starts(words))
        block = np.searchsorted(lines, words.start[hits], "right")
        row = np.searchsorted(words.first, hits, "right") - 1
        out: dict[int, dict[int, float]] = {}
        for k, notice in enumerate(self.sets):
            for r, common in self._in_windows(k, hits, rank, row, words.first):
                out.setdefault(r, {})[k] = common / len(notice)
        wanted = np.isin(block, np.unique(block[np.isin(rank, self.prefixes)]))
        rank, block, row, place = rank[wanted], block[wanted], row[wanted], hits[wanted]
        cuts = np.flatnonzero(np.diff(block)) + 1
        for own, r, at in zip(np.split(rank, cuts), row[np.concatenate(([0], cuts))] if len(row) else (),
                              np.split(place, cuts)):
            own, span = np.unique(own), at[-1] - at[0] + 1
            found = set(own.tolist())
            for position, word in enumerate(own.tolist()):
                for k, i in self.by_prefix.get(word, ()):
                    notice, needed = self.sets[k], self.needed[k]
                    if span > self.width[k]:  # words scattered over a long line; the windows find what stands together
                        continue
                    if len(own) < needed or 1 + min(len(notice) - i, len(own) - position) <= needed - i:
                        continue
                    common = len(found.intersection(notice))
                    if common >= needed:
                        best = out.setdefault(int(r), {})
                        best[k] = max(best.get(k, 0.0), common / len(notice))
        return out

    def _in_windows(self, k: int, place: np.ndarray, rank: np.ndarray, row: np.ndarray,
                    first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Rows with a window that matches notice ``k``, and the most distinct words that one window holds."""
        notice, needed, width = self.sets[k], self.needed[k], self.width[k]
        rare = place[np.isin(rank, notice[:len(notice) - needed + 1])]
        if not len(rare):
            return
        after = np.searchsorted(rare, place)
        apart = np.minimum(np.abs(rare[np.minimum(after, len(rare) - 1)] - place),
                           np.abs(place - rare[np.maximum(after - 1, 0)]))
        near = (apart < width) & np.isin(rank, notice)
        place, rank, row = place[near], rank[near], row[near]
        # A word counts in the windows that begin after its previous place, so each window counts it once.
        order = np.argsort(rank, kind="stable")
        again = np.flatnonzero(np.diff(rank[order]) == 0)
        previous = np.full(len(place), -1)
        previous[order[again + 1]] = place[order[again]]
        begin = np.maximum(np.maximum(previous, place - width) + 1, first[row])
        size = int(first[-1]) + 1
        held = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(place + 1, minlength=size))
        start = np.flatnonzero(held >= needed)
        of = np.searchsorted(first, start, "right") - 1
        for r in np.unique(of).tolist():
            yield r, int(held[start[of == r]].max())

    @staticmethod
    def _row_starts(words: Words) -> np.ndarray:
        return words.start[words.first[:-1][words.first[:-1] < words.first[1:]]]


def _scan(texts: list[list[str]], notice_labels: list[str], order: np.ndarray, containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = Notices(texts, order, containment)
        phrase_labels = list(PHRASES.values())
        for batch in batches:
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
                n = len(words.rows)
                places: dict[int, list[tuple[int, int]]] = {}
                for row, place, kind in zip(*(x.tolist() for x in _phrase_places(words))):
                    places.setdefault(row, []).append((place, kind))
                matched = notices.matches(words)
                found = [places.get(i, []) for i in range(n)]
                base = [{phrase_labels[k] for _, k in f} for f in found]
                more = [{notice_labels[k] for k in matched.get(i, ())} for i in range(n)]
                score = [1.0 if f else max(matched.get(i, {0: 0.0}).values()) for i, f in enumerate(found)]
                yield pa.record_batch([
                    batch.column(0).slice(words.rows.start, n), pa.array(np.diff(words.first)),
                    pa.array([len(f) for f in found], pa.int64()),
                    pa.array([min(f)[0] if f else None for f in found], pa.int64()),
                    pa.array([max(f)[0] if f else None for f in found], pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base]),
                    pa.array([",".join(sorted(x | y)) for x, y in zip(base, more)]), pa.array(score, pa.float64()),
                ], ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return run


def notice_words(text: str) -> list[str]:
    """Words as the scan takes them from documents: only A-Z lower-cased, split at all other ASCII signs."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())


def license_scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 containment: float = CONTAINMENT, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find license phrases and notices in every whole text.

    ``notices`` maps texts to search for, of any length and as they were
    published, to their labels.

    Returns for each row ``id_column``, ``n_words``, ``n_base`` (places with a
    phrase), ``first_word`` and ``last_word`` (smallest and largest start of
    one, else NULL), ``base_labels`` (of phrases), ``labels`` (of notices too)
    and ``score`` (1 with a phrase, else the largest share of a notice that
    one line or window holds, or 0). NULL and empty texts have no words. Rows with NULL
    or repeated ids are scanned like others; other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = [notice_words(text) for text in notices]
    if not texts or not all(texts):
        raise ValueError("each notice needs words, and there must be one at least")
    vocabulary = np.array(sorted({word_hash(w) for text in texts for w in text}), np.uint64)
    counted = (rows.select("text").mapInArrow(_count_words(vocabulary), "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).collect())
    seen = np.zeros(len(vocabulary), np.int64)
    for r in counted:
        seen[r.word] = r.n
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _scan(texts, list(notices.values()), vocabulary[np.lexsort((vocabulary, seen))], containment),
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double").withColumnRenamed("id", id_column)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return license_scan(read_table(spark, root, "documents"))
