"""Secret scans over every version of every document, each distinct content scanned once.

A ledger table lists which content (by SHA-256) was scanned with which version
of which rule, and what was found. A scan reads only the contents that lack a
pair, appends to the ledger, and joins the findings back to all places that
hold the content. Changing a rule changes its version, so only that rule runs again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.session import scratch_path
from feedrail.sources.tables import read_table

LEDGER = "blob string, rule string, version string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has ``least`` characters.

    ``hints``: lower-case strings of which any text with a match has one.
    """

    name: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.pattern, self.least, self.group, self.any_case)).encode()).hexdigest()[:16]

    def find(self, text: str) -> list[dict[str, int]]:
        """Spans of leftmost, non-overlapping matches in code points; the end is exclusive."""
        if self.hints:
            folded = text.lower()
            if not any(h in folded for h in self.hints):
                return []
        flags = re.ASCII | (re.IGNORECASE if self.any_case else 0)
        return [{"start": m.start(), "end": m.end()} for m in re.finditer(self.pattern, text, flags)
                if len(m[self.group]) >= self.least]


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2,
         True, ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    # Runs are maximal, so asking for the length in the pattern finds the same ones faster.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)


def _scanner(rules: tuple[Rule, ...]):
    by_name = {r.name: r for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("blob", pa.string()), ("rule", pa.string()), ("version", pa.string()),
                            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            rows = [{"blob": blob, "rule": name, "version": by_name[name].version, "spans": by_name[name].find(text)}
                    for blob, text, names in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "rules")))
                    for name in names]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return scan


def scan_versions(versions: DataFrame, ledger_path: str, id_column: str = "doc_id", text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks and return the findings of every version.

    Returns ``id_column``, ``blob`` (SHA-256 of the text) and ``findings``, an
    array of ``start``, ``kind`` (position in ``rules``), ``end``, ``rule`` in
    order of start and kind. NULL texts count as empty. Rows with a repeated or
    NULL id keep their own findings. Other columns are ignored. The ledger
    folder is created when missing; a run that stops before its append has
    recorded nothing, and the next one scans the same contents again.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    wanted = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules))

    # Ids and digests only: texts move once, for the contents that are to be scanned.
    places = texts.select("id", "blob")
    seen = spark.read.schema(LEDGER).parquet(ledger_path).select("blob", "rule", "version")
    missing = (places.groupBy("blob").agg(F.min("id").alias("id"))
               .select("blob", "id", F.inline(wanted)).join(seen, ["blob", "rule", "version"], "left_anti")
               .groupBy("blob", "id").agg(F.collect_set("rule").alias("rules")))
    missing = missing.select(F.col("blob").alias("lacking"), F.col("id").alias("carrier"), "rules")
    carriers = texts.join(missing, (F.col("blob") == F.col("lacking")) & F.col("id").eqNullSafe(F.col("carrier")))
    carriers = carriers.select("blob", "text", "rules")
    carriers.mapInArrow(_scanner(rules), LEDGER).write.mode("append").parquet(ledger_path)

    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    current = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version string")
    found = (spark.read.schema(LEDGER).parquet(ledger_path).where("size(spans) > 0")
             .join(F.broadcast(current), ["rule", "version"], "left_semi")
             .dropDuplicates(["blob", "rule"]).select("blob", "rule", F.inline("spans"))
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                 "start", order[F.col("rule")].alias("kind"), "end", "rule"))).alias("findings")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,rule:string>>")
    return places.join(found, "blob", "left").select(F.col("id").alias(id_column), "blob",
                                                     F.coalesce("findings", none).alias("findings"))


def redact(text, findings, mark: str = "[SECRET]"):
    """Column: ``text`` with each finding replaced by ``mark``; overlapping findings give one mark."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, x):
        gap = F.when(x["start"] >= state["at"],
                     F.concat(F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.concat(state["done"], F.coalesce(gap, F.lit(""))).alias("done"),
                        F.greatest(state["at"], x["end"]).alias("at"))

    return F.aggregate(findings, begin, step, lambda s: F.concat(
        s["done"], F.substring(text, s["at"] + 1, F.length(text))))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in each document, from a fresh ledger."""
    found = scan_versions(read_table(spark, root, "documents"), scratch_path(spark, "ledger"))
    spans = F.concat_ws(",", F.transform("findings", lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])))
    counts = (F.expr(f"CAST(size(filter(findings, x -> x.rule = '{r.name}')) AS BIGINT) AS n_{r.name}") for r in RULES)
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
