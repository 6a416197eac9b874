"""Audit of how the wording of each source differs from other sources and from its language as a whole.

The terms that enough documents of a language use are its vocabulary, numbered
in order of their bytes. The most common ones of all languages form a minimal
acyclic transducer, which goes to every task: texts stream through it and come
out as counts of term numbers. Terms beyond the transducer's bound are counted
by a join instead, with the same result. Divergence is computed in whole
numbers, so it doesn't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.llm.rows import placed, stored
from feedrail.llm.transducer import Transducer
from feedrail.llm.words import Words, mix, words_of
from feedrail.sources.tables import read_table

#: Terms are runs of letters; every character outside ASCII counts as one.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: A term belongs to the vocabulary from this many documents of its language.
LEAST_DOCS = 3
#: Most terms of the transducer, and most bytes of one of its terms.
HEAD_TERMS, HEAD_BYTES = 1 << 19, 64
#: Terms that are reported for each source.
TOP_TERMS = 200
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _texts(words: Words, at: np.ndarray) -> pa.Array:
    """Some of the words as text, in lower case as far as ASCII goes."""
    length = words.end[at] - words.start[at]
    ends = np.cumsum(length)
    data = _LOWER[words.data[np.arange(ends[-1] if len(at) else 0) + np.repeat(words.start[at] - ends + length, length)]]
    return pa.LargeStringArray.from_buffers(
        len(at), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _row_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(words.rows.start, words.rows.stop), np.diff(words.first))


def _once(words: Words, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of each different word of each group, the position of each word's own among them, and their counts."""
    return np.unique(mix(words.hash ^ mix(group.astype(np.uint64) + np.uint64(1))), return_index=True,
                     return_inverse=True, return_counts=True)[1:]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for words in words_of(batch.column("text"), NOT_LETTERS):
            row = _row_of(words)
            first = np.sort(_once(words, row)[0])
            own = Words(words.rows, words.data, words.start[first], words.end[first], words.hash[first], words.first)
            code = lang.indices.to_numpy()[row[first]]
            at, _, docs = _once(own, code)
            yield pa.record_batch([lang.dictionary.take(pa.array(code[at])), _texts(own, at), pa.array(docs)],
                                  ["lang", "term", "docs"])


def vocabulary(documents: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Stored table of the terms in at least ``least_docs`` rows of their language.

    ``documents``: ``lang`` and ``text``, not NULL. Returns ``lang``, ``term``, ``docs``, ``place`` (the term's number
    in its language, from 0, in order of UTF-8 bytes) and ``members`` (the language's terms).
    """
    counts = documents.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    return stored(placed(stored(kept, "terms"), ["lang"], ["term"]), "vocabulary")


def _key(lang: str, term: str = "") -> bytes:
    """No term has a NUL, so the last one in a key ends the language."""
    return lang.encode() + b"\0" + term.encode()


def _head(terms: DataFrame, most: int) -> tuple[Transducer, np.ndarray, bool]:
    """The transducer of the most common terms, the place of each of its words in the vocabulary, and whether it has all."""
    short = terms.where(F.octet_length("term") <= HEAD_BYTES)
    order = Window.orderBy(F.desc("docs")).rowsBetween(Window.unboundedPreceding, 0)
    # One row for each different number of documents.
    least = short.groupBy("docs").count().withColumn("sum", F.sum("count").over(order)).where(
        F.col("sum") <= most).agg(F.min("docs")).first()[0]
    rows = short.where(F.col("docs") >= least).select("lang", "term", "place").toArrow() if least else None
    found = sorted((_key(lang, term), place) for lang, term, place in zip(*(
        c.to_pylist() for c in rows.columns))) if rows else []
    return Transducer([w for w, _ in found]), np.array([p for _, p in found], np.int64), len(found) == terms.count()


def _recount(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, places, whole = sent.value
        for batch in batches:
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            langs = [_key(x) for x in lang.dictionary.to_pylist()]
            end = np.cumsum([len(x) for x in langs])
            begin = head.run(np.frombuffer(b"".join(langs), np.uint8), end - [len(x) for x in langs], end)
            lang_of, source_of = lang.indices.to_numpy(), source.indices.to_numpy()
            group_of = lang_of.astype(np.int64) * len(source.dictionary) + source_of

            def rows(group: np.ndarray, place: pa.Array, term: pa.Array, n: np.ndarray) -> pa.RecordBatch:
                code = np.divmod(group, len(source.dictionary))
                return pa.record_batch([lang.dictionary.take(pa.array(code[0])), source.dictionary.take(pa.array(code[1])),
                                        place, term, pa.array(n.astype(np.int64))], ["lang", "source", "place", "term", "n"])

            known, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for words in words_of(batch.column("text"), NOT_LETTERS):
                row = _row_of(words)
                at, own, _ = _once(words, lang_of[row])
                code = lang_of[row[at]]
                number = head.ordinals(*head.run(_LOWER[words.data], words.start[at], words.end[at],
                                                 begin[0][code], begin[1][code]))
                pair, n = np.unique(group_of[row] * len(at) + own, return_counts=True)
                group, own = np.divmod(pair, max(1, len(at)))
                hit = number[own] >= 0
                known.append(group[hit] * len(places) + number[own[hit]])
                counts.append(n[hit])
                if whole:  # then other words are no terms
                    continue
                rest = at[own[~hit]]
                yield rows(group[~hit], pa.nulls(len(rest), pa.int64()), _texts(words, rest), n[~hit])
            pair, own = np.unique(np.concatenate(known), return_inverse=True)
            group, number = np.divmod(pair, max(1, len(places)))
            yield rows(group, pa.array(places[number]), pa.nulls(len(pair), pa.string()),
                       np.bincount(own, np.concatenate(counts), len(pair)))

    return run


def term_counts(documents: DataFrame, terms: DataFrame, head_terms: int = HEAD_TERMS) -> DataFrame:
    """Stored table of how often each source uses each term of the vocabulary: ``lang``, ``source``, ``place``, ``n``.

    ``documents``: ``lang``, ``source`` and ``text``, not NULL. ``head_terms`` bounds what is sent to each task.
    """
    sent = documents.sparkSession.sparkContext.broadcast(_head(terms, head_terms))
    found = documents.select("lang", "source", "text").mapInArrow(
        _recount(sent), "lang string, source string, place long, term string, n long").groupBy(
        "lang", "source", "place", "term").agg(F.sum("n").alias("n"))
    found = stored(found, "recount")
    rest = found.where("place IS NULL").drop("place").join(terms.select("lang", "term", "place"), ["lang", "term"])
    columns = ["lang", "source", "place", "n"]
    return stored(found.where("place IS NOT NULL").select(columns).unionByName(rest.select(columns)), "counts")


def _share(n: str, total: str, terms: str) -> str:
    """SQL: smoothed share of a term in billionths."""
    return f"1 + (1000000000BD * ({n} + 1)) div CAST({total} + {terms} AS DECIMAL(20, 0))"


def _gap(p: str, q: str) -> str:
    """SQL: squared difference of two shares over the second one."""
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def source_divergence(documents: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS,
                      head_terms: int = HEAD_TERMS) -> DataFrame:
    """Compare each source's use of its language's vocabulary with other sources and with the whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` an item is another source
    of the language and the value their divergence; in part ``term`` it is a term that the source uses more than
    the language does, with its share of the divergence, up to rank ``top_terms``. Ties go by the items' bytes. NULL in
    ``text``, ``lang`` or ``source`` counts as empty. Sources without terms take part; a source alone in its language
    has no pairs. Other columns are ignored, and repeated rows count each.
    """
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = vocabulary(rows, least_docs)
    counts = term_counts(rows, terms, head_terms)

    # One row for each source of each language; ``zero`` is the share of a term that it doesn't use.
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = stored(sources.fillna(0, ["total", "used", "terms"]).withColumn(
        "zero", F.expr(f"CASE WHEN terms > 0 THEN {_share('0', 'total', 'terms')} ELSE 1 END")), "sources")
    shares = stored(counts.join(sources, ["lang", "source"]).selectExpr(
        "lang", "source", "place", "zero", "n", "terms", f"{_share('n', 'total', 'terms')} AS p"), "shares")

    # Unused terms all have one share, so only terms that both sources use are compared one by one.
    pair = "a.lang = b.lang AND a.source <> b.source"
    neither = sources.alias("a").join(sources.alias("b"), F.expr(pair)).selectExpr(
        "a.lang", "a.source", "b.source AS item", f"(a.terms - a.used - b.used) * ({_gap('a.zero', 'b.zero')}) AS value")
    spread = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    one = spread.alias("a").join(sources.alias("b"), F.expr(pair)).selectExpr("a.lang", f"""inline(array(
        struct(a.source AS source, b.source AS item, a.n * ({_gap('a.p', 'b.zero')}) AS value),
        struct(b.source AS source, a.source AS item, a.n * ({_gap('b.zero', 'a.p')}) AS value)))""")
    both = shares.alias("a").join(shares.alias("b"), F.expr(f"a.place = b.place AND {pair}")).selectExpr(
        "a.lang", "a.source", "b.source AS item", f"{_gap('a.p', 'b.p')} - {_gap('a.p', 'b.zero')}"
        f" - {_gap('a.zero', 'b.p')} + {_gap('a.zero', 'b.zero')} AS value")
    pairs = neither.unionByName(one).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    group = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))

    whole = counts.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"))
    lang_totals = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    top = shares.join(whole, ["lang", "place"]).join(lang_totals, "lang").withColumn(
        "q", F.expr(_share("lang_n", "lang_total", "terms"))).where("p > q").withColumn("value", F.expr(_gap("p", "q")))
    top = top.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "place"))).where(
        F.col("rank") <= top_terms).join(terms.select("lang", "place", F.col("term").alias("item")), ["lang", "place"])

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(
        top.withColumn("part", F.lit("term")).select(columns))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    return source_divergence(read_table(spark, root, "documents"))
