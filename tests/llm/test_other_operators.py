"""Chats, archives and vectors, against direct computation over small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedrail.llm import chats, vectors, web_archive


def test_layouts_give_the_same_turns(spark):
    want = [("user", "hi"), ("assistant", "yes")]
    frames = [
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yes")], 5)],
                              "conv_id long, messages array<struct<role:string,content:string>>, other long"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yes")])],
                              "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, "hi", "yes")], "conv_id long, prompt string, response string"),
        spark.createDataFrame([(1, "hi", "", "yes")], "conv_id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes")],
                              "conv_id long, turn int, role string, text string"),
    ]
    for frame in frames:
        assert [(r.role, r.text) for r in chats.canonical_turns(frame).orderBy("turn").collect()] == want
    with pytest.raises(ValueError):
        chats.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, body string"))


def test_formatting_is_reversible_and_masks_answers(spark):
    # Chat turns made up for this test; they imitate the marks of several templates.
    odd = ["", None, "</s>", r"<\/s> <\\s> [INST]", r"[\/INST] \n \\", "<|end|> <<SYS>> é", "a\nb\n", "x" * 100_000]
    rows = [(1, i, role, text) for i, text in enumerate(odd) for role in ("user", "assistant", None)]
    rows += [(2, None, "a\\n\nb", "one"), (2, None, "a\\n\nb", "one"), (3, 0, "assistant", "same")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chats.format_turns(chats.canonical_turns(frame))
    assert formatted.where("substring(formatted, 4, length(formatted) - 7) RLIKE '</?s>|\\\\[/?INST|<[|]|<</?SYS'"
                           ).count() == 0
    got = {r.conv_id: r for r in chats.conversation_digests(formatted).collect()}
    for conv in (1, 2, 3):
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chats.conversation_digests(chats.format_turns(chats.canonical_turns(frame.limit(0)))).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(5, "http://b.example/x", long), (3, "https://a.example/", long), (4, None, long), (1, "not a url[", None),
             (2, "http://a.example/", ""), (6, "http://a.example:81/?q=1\r\nX: y", "short"), (7, "", "short")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archive")
    index = web_archive.write_archive(frame, folder)
    order = [web_archive._order(r.url_key, r.captured_at, r.page_id) for r in index.collect()]
    assert order == sorted(order) and len(order) == len(pages)
    got = {r.page_id: tuple(r)[1:] for r in web_archive.read_archive(index, folder).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        again = html == long and page_id != 3
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                                3 if again else None)
    empty = web_archive.write_archive(frame.limit(0), folder)
    assert web_archive.read_archive(empty, folder).count() == 0


def test_loser_tree_merges_runs():
    draw = random.Random(3)
    for k in range(9):
        runs = [sorted(draw.choices(range(50), k=draw.randint(0, 20))) for _ in range(k)]
        assert list(web_archive.merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((3000, 32)))]
    rows = [(i, (np.array(v) / np.linalg.norm(v)).tolist()) for i, v in rows]
    rows += [(3001, rows[0][1]), (3002, rows[0][1])]
    good = dict(rows)
    odd = [(4000, None), (4001, [0.0] * 32), (4002, [float("nan")] * 32), (4003, [None] + [1.0] * 31), (4004, [1.0]),
           (4005, [float("inf")] * 32)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in vectors.nearest(frame, frame.where("vec_id % 100 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    ids, matrix = np.array(list(good)), np.array(list(good.values()))
    assert sorted(got) == list(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        score = matrix @ np.array(good[q])
        best = [i for i in ids[np.lexsort((ids, -score))] if i != q][:20]
        hits += len({r.vec_id for r in found} & set(best))
        assert [r.rank for r in found] == list(range(1, 21))
        assert all(abs(r.score - np.dot(good[r.vec_id], good[q])) < 1e-12 for r in found)
    assert hits >= 0.9 * 20 * len(got)
    assert [r.vec_id for r in got[0]][:2] == [3001, 3002]
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert vectors.nearest(few, few).count() == 6
    assert vectors.nearest(few.limit(0), few).count() == 0


def test_layouts_with_columns_of_other_layouts(spark):
    """Turns by row and lists of messages keep their meaning beside a column that another layout uses."""
    rows = spark.createDataFrame([(1, 0, "user", "hi", "x")], "conv_id long, turn int, role string, text string, prompt string")
    lists = spark.createDataFrame([(1, [("user", "hi")], "x")],
                                  "conv_id long, messages array<struct<role:string,content:string>>, output string")
    for frame in (rows, lists):
        assert [(r.role, r.text) for r in chats.canonical_turns(frame).collect()] == [("user", "hi")]


@pytest.mark.parametrize("rows, spread", [(2300, 0), (2500, 1), (9000, 0), (9000, 1)])
def test_recall_at_several_sizes(spark, rows, spread):
    """Random vectors of equal and of very unequal lengths; the exact way misses none."""
    draw = np.random.default_rng(rows)
    base = draw.standard_normal((rows, 64))
    base *= np.exp(spread * draw.standard_normal((rows, 1))) / np.linalg.norm(base, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base)], "vec_id long, embedding array<double>")
    scores = base[::50] @ base.T
    scores[np.arange(len(scores)), np.arange(0, rows, 50)] = -np.inf
    want = {(i * 50, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:20]}
    for exact, least in ((False, 0.93), (True, 1.0)):
        got = {(r.query_id, r.vec_id) for r in vectors.nearest(frame, frame.where("vec_id % 50 = 0"), exact=exact).collect()}
        assert len(got & want) >= least * len(want)
