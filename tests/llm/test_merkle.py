"""The manifest against a tree built row by row, over rows made up for these tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from feedrail.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place long, tree string, id string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple, more: int = 0) -> str:
    values = [*row[:3], None if row[3] is None else row[3] + more, row[4]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands left and right of it in each run."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = p - p % fanout
            paths[i].append(("".join(nodes[run:p]), "".join(nodes[p + 1:run + fanout])))
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [p // fanout for p in at]
    return nodes[0], paths


def expected(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
    trees = {g: tree([leaf_of(r) for r in groups[g]], fanout) for g in order}
    root, tops = tree([trees[g][0] for g in order], fanout)
    out = []
    for g, rest in zip(order, tops):
        for row, path in zip(groups[g], trees[g][1]):
            done = leaf_of(row, int(row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0))
            for left, right in path + rest:
                done = digest(left, done, right)
            out.append((row[0], leaf_of(row), trees[g][0], root, digest(*(x for p in path + rest for x in p)), done,
                        done == root))
    return sorted(out, key=str)


ROWS = [
    *((i * 3 % 101, f"s{i % 3}", "en", i, "é" * i) for i in range(101)), *((i, None, "de", None, "x") for i in range(16)),
    *((i, "s", "fr", 1, "") for i in range(17)), (5, "a", None, 2, None), (6, "a", "", 2, "lone"), (7, "a", "zß", 2, "y"),
    (None, "a", "en", 2, "no id"), (4, "s", "en", 9, "same id"), (8, "s", "es", 1, "twice"), (8, "s", "es", 1, "twice"),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:2], ROWS[-3:-2] + ROWS[:3]])
def test_manifest_matches_a_plain_tree(spark, rows):
    documents = spark.createDataFrame([(*r, 7, "x", "y") for r in rows], SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in merkle.manifest_check(documents).collect()), key=str)
    assert got == expected(rows)


@pytest.mark.parametrize("fanout", [3, 5, 20])
def test_other_fanouts(spark, fanout):
    documents = spark.createDataFrame([(*r, 7, "x", "y") for r in ROWS], SCHEMA)
    rows = merkle.manifest(documents, fanout=fanout).withColumn("folded", merkle.folded("leaf", "path")).collect()
    assert {r.root for r in rows} == {r.folded for r in rows} == {expected(ROWS, fanout)[0][3]}
    assert len(rows) == len(ROWS)


def test_empty_table(spark):
    assert merkle.manifest_check(spark.createDataFrame([], SCHEMA)).count() == 0
