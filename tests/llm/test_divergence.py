"""Transducers and the audit of sources, against direct computation over words and texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedrail.llm import divergence
from feedrail.llm.transducer import Transducer

SCHEMA = "doc_id long, lang string, source string, text string, place long, term string, n string, docs long"


def read(transducer: Transducer, words: list[bytes]) -> list[int]:
    length = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(length)
    return transducer.ordinals(*transducer.run(np.frombuffer(b"".join(words), np.uint8), end - length, end)).tolist()


@pytest.mark.parametrize("seed", range(40))
def test_transducers_number_their_words_with_the_fewest_states(seed):
    draw = random.Random(seed)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(seed % 2, 6))).encode() for _ in range(seed * 3)})
    own = Transducer(words)
    others = [w + b"a" for w in words] + [w[:-1] for w in words] + [b"", b"zz"]
    place = {w: i for i, w in enumerate(words)}
    assert read(own, words + others) == [place.get(w, -1) for w in words + others]
    starts = {w[:i] for w in words for i in range(len(w) + 1)} | {b""}
    assert len(own.final) == len({frozenset(w[len(s):] for w in words if w.startswith(s)) for s in starts})


def made_up() -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeßé", k=draw.randint(1, 5))) for _ in range(300)] + ["w" * 70]
    weights = [1 / (i + 1) for i in range(300)] + [0.05]
    rows = []
    for i in range(240):
        own = draw.choices(words, weights, k=draw.randint(1, 60))
        rows.append((i, draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "ç", "A", None]),
                     "".join(w.upper() + draw.choice([" ", "-", "7", "\n"]) for w in own)))
    return rows + [(900, "en", "silent", None), (901, "en", "mute", "12 34"), (902, "xx", "a", "too rare"),
                   (903, "xx", "b", ""), (904, "yy", "alone", "one one"), (905, "yy", "alone", "one"),
                   (905, "yy", "alone", "one"), (None, "de", "a", "é É")]


def expected(rows: list[tuple]) -> list[tuple]:
    texts = [(lang or "", source or "", Counter(re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))))
        for _, lang, source, text in rows]
    out = []
    for lang in {x[0] for x in texts}:
        docs = Counter(t for own, _, c in texts if own == lang for t in c)
        kept = [t for t, n in docs.items() if n >= 3]
        groups: dict = {}
        for own, source, c in texts:
            if own == lang:
                groups.setdefault(source, Counter()).update(c)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s, p in share.items():
            found = {"pair": {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in share.items() if o != s},
                     "term": {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if groups[s][t] and p[t] > whole[t]}}
            for part, values in found.items():
                order = sorted(values, key=lambda x: (-values[x], x.encode()))
                out += [(lang, s, part, x, values[x], i) for i, x in enumerate(order, 1) if part == "pair" or i <= 200]
    return sorted(out)


@pytest.mark.parametrize("head_terms", [1 << 18, 50, 0])
def test_divergence_matches_direct_counts(spark, head_terms):
    rows = made_up()
    documents = spark.createDataFrame([(*r, 7, "x", "y", 7) for r in rows], SCHEMA).repartition(3)
    got = divergence.source_divergence(documents, head_terms=head_terms)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
