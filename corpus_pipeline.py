"""From raw documents to token ids: reject toxic texts, keep one of each group of near copies, drop texts
that hold benchmark passages, redact secrets, and encode what is left.

Each stage works on all that the one before it kept, read back from Parquet.
Documents without a doc_id or with a repeated one are documents like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.llm import byte_pairs, leaks, near_duplicates, secrets, toxicity
from feedrail.llm.rows import ROW, numbered, row_key
from feedrail.session import scratch_path
from feedrail.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """The same rows with a prefix on each column, so that no name meets one that a stage uses inside."""
    return docs.toDF(*(f"own_{c}" for c in docs.columns))


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their former names."""
    return rows.select(*(F.col(f"own_{c}").alias(c) for c in docs.columns))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't call toxic. It learns from the labelled documents.

    NULL and empty texts are scored like others, by the model's intercept. All columns stay as they are.
    """
    model = toxicity.train_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return _back(toxicity.with_score(_apart(docs), model, "own_text").where("toxicity < 0.5"), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Texts without words all stay, as do all columns."""
    rows = numbered(_apart(docs)).withColumn("row_key", row_key("own_doc_id"))
    found = near_duplicates.near_copies(rows.select(F.col("row_key").alias("id"), F.col("own_text").alias("text")))
    kept = found.where("id = component").select(F.col("id").alias("row_key"))
    return _back(rows.join(kept, "row_key", "left_semi"), docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. NULL and empty texts hold none. All columns stay."""
    rows = numbered(_apart(docs))
    found = leaks.benchmark_leaks(rows.select(F.col(ROW).alias("doc_id"), F.col("own_text").alias("text")),
                                  read_table(spark, sf_dir, "benchmark"))
    return _back(rows.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; where there was one, ``n_chars`` is counted again.

    NULL and empty texts stay as they are, and so do all other columns.
    """
    rows = numbered(_apart(docs))
    found = secrets.scan_versions(rows, scratch_path(spark, "ledger"), ROW, "own_text").where(
        "size(findings) > 0").select(ROW, "findings")
    text = secrets.redact(F.col("own_text"), F.col("findings"))
    hit = F.col("findings").isNotNull()
    return _back(rows.join(found, ROW, "left").withColumn(
        "own_text", F.when(hit, text).otherwise(F.col("own_text"))).withColumn(
        "own_n_chars", F.when(hit, F.length("own_text").cast("long")).otherwise(F.col("own_n_chars"))), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ``doc_id`` and token ``ids``. NULL and empty texts have none; other columns end here."""
    return byte_pairs.encode(docs, byte_pairs.ranks_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_copy),
    ("benchmark_leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
