"""Mixing against direct computation, over rows made up for these tests."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from feedrail.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, target string, words long, copies string"


def made_up(rows: list[tuple], spark):
    return spark.createDataFrame([(*r, 7, "x", 7, "y") for r in rows], SCHEMA).repartition(3)


def documents() -> list[tuple]:
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * int(draw.paretovariate(1) * 20)), f"s{int(draw.random() ** 3 * 7)}") for i in range(900)]
    rows += [(1000 + i, "same words here", "copies") for i in range(400)]  # one large group of copies
    return rows + [(2000, None, "s1"), (2001, "", "none"), (2002, " \t\v\f\r\n", "none"), (2003, "a b c d", None),
                   (2004, " x\ty ", None), (None, "no id", "s1"), (7, "same id", "s2"), (7, "same id", "s2")]


def targets(sizes: dict) -> dict:
    """Share by weight, and share what full sources can't take again, until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    out, free, rest = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = rest / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 2 * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in free}
        out |= {s: 2 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        free -= full
    return out


def test_mix(spark):
    rows = documents()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows]
    of_source: dict = {}
    for (*_, s), n in zip(rows, sizes):
        of_source[s] = of_source.get(s, 0) + n
    want = targets(of_source)
    frame = made_up(rows, spark)
    got = mixing.mix(frame).collect()
    assert sorted((str(r.doc_id), r.size, r.source_size) for r in got) == sorted(
        (str(i), n, of_source[s]) for (i, _, s), n in zip(rows, sizes))
    assert {r.copies for r in got} <= {0, 1, 2}
    taken: dict = {}
    for r in got:
        at = r.source_size, round(r.target, 6)
        taken[at] = taken.get(at, 0) + r.size * r.copies
    assert sorted(taken) == sorted({(of_source[s], round(t, 6)) for s, t in want.items()})
    assert all(abs(n - t) <= max(3, 0.001 * t) for (_, t), n in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(frame.repartition(5)).collect()))


@pytest.mark.parametrize("share", [0.01, 0.3, 0.999, 1.0, 1.2, 1.97, 2.0])
def test_tilts_meet_the_targets(spark, share):
    """The rates that the tilt gives, against bisection."""
    draw = random.Random(5)
    sizes = [int(draw.paretovariate(0.8) * 10) for _ in range(500)]
    rows = spark.createDataFrame([("a", n) for n in sizes], "source_key string, size long")
    goal = share * sum(sizes)
    tilt = mixing.solve(rows.groupBy("source_key", "size").agg(F.count("*").alias("docs")), spark.createDataFrame(
        [("a", sum(sizes), goal)], "source_key string, words long, target double")).first().tilt

    def total(tilt):
        return sum(n * min(2, math.exp(min(tilt * n, 1))) for n in sizes)

    low, high = -20.0, math.log(2)
    for _ in range(200):
        low, high = (low, (low + high) / 2) if total((low + high) / 2) > goal else ((low + high) / 2, high)
    assert total(tilt) == pytest.approx(goal, rel=2e-4)
    assert share == 2 or tilt == pytest.approx(low, rel=0.01, abs=1e-7)


def test_tables_without_words(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    got = mixing.mix(made_up([(1, None, None), (2, "", "s")], spark)).collect()
    assert sorted((r.doc_id, r.size, r.target, r.copies * r.size) for r in got) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
