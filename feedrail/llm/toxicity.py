"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal training gives each coordinate its own learning rate and sets
most weights to zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedrail.llm.words import NOT_ALPHANUMERIC, Words, mix, run_hashes, words_of
from feedrail.sources.tables import read_table

#: Features are hashed to this many bits; a model has 2**20 weights at most.
HASH_BITS = 20
#: Expected number of labelled rows to fit on; more labels than this are thinned by a hash of their ids.
FIT_ROWS = 20_000
#: Inflected words also count by their first bytes, in these lengths.
STEMS = (4, 5, 6, 7, 8)
#: Features count from this many texts of the sample.
LEAST_TEXTS = 3
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 5.0, 1.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a chunk of texts, and the row of each: words, pairs, and pairs that skip a word."""
    h = words.hash
    row = np.repeat(np.arange(len(words.rows)), np.diff(words.first))
    found, rows = [h], [row]
    for size in STEMS:
        long = words.end - words.start > size
        found.append(run_hashes(words.data, words.start[long], words.start[long] + size))
        rows.append(row[long])
    for gap, turn in ((1, np.uint64(3)), (2, np.uint64(5))):
        same = row[gap:] == row[:-gap]
        found.append(mix(h[:-gap] * turn + h[gap:])[same])
        rows.append(row[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64), np.concatenate(rows)


def _present(index: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once for each row, in order of rows."""
    both = np.unique((row << HASH_BITS) | index)
    return both & ((1 << HASH_BITS) - 1), both >> HASH_BITS


def fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """FTRL-proximal over rows of distinct feature indexes. Returns the weights and the intercept."""
    z, n = np.zeros(1 + (1 << HASH_BITS)), np.zeros(1 + (1 << HASH_BITS))  # the last is the intercept
    l1 = np.full(len(z), L1)
    l1[-1] = 0

    def weights(at):
        far = np.abs(z[at]) > l1[at]
        return np.where(far, (np.sign(z[at]) * l1[at] - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            at = np.append(row, len(z) - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(slice(None))
    return w[:-1], float(w[-1])


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each feature occurs."""
    texts = np.zeros(1 << HASH_BITS, np.int64)
    for batch in batches:
        for words in words_of(batch.column("text"), NOT_ALPHANUMERIC):
            texts += np.bincount(_present(*features(words))[0], minlength=len(texts))
    at = np.flatnonzero(texts)
    yield pa.record_batch([pa.array(at), pa.array(texts[at])], ["feature", "texts"])


def _common_features(common):
    """Each text's features that are common in the sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), NOT_ALPHANUMERIC):
                index, row = features(words)
                index, row = _present(index[common.value[index]], row[common.value[index]])
                own = batch.slice(words.rows.start, len(words.rows))
                first = np.searchsorted(row, np.arange(len(words.rows) + 1)).astype(np.int32)
                yield pa.record_batch([own.column("order"), own.column("label"), pa.ListArray.from_arrays(
                    pa.array(first), pa.array(index.astype(np.int32)))], ["order", "label", "features"])

    return run


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        labels.append(batch.column("label").to_numpy(zero_copy_only=False))
        own = batch.column("features")
        # Copies, so that no batch stays in memory.
        rows += np.split(own.flatten().to_numpy().copy(), np.cumsum(own.value_lengths().to_numpy())[:-1])
    if rows:
        w, intercept = fit(rows, np.concatenate(labels))
        at = np.flatnonzero(w)
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(w[at], intercept))],
                              ["feature", "weight"])


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
          id_column: str = "doc_id", fit_rows: int = FIT_ROWS) -> dict[int, float]:
    """Non-zero weights by feature; -1 is the intercept.

    Rows without a label are left out; NULL texts count as empty. The sample is
    bounded by ``fit_rows`` in expectation and depends on ids alone, and one
    task fits on it in a fixed order, so a second run gives the same model. That
    task gets no texts, only the numbers of their common features.
    No labelled rows give an empty model, which scores 0.5.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col(label_column).isNotNull())
    share = min(1.0, fit_rows / max(1, known.count()))
    order = F.xxhash64(id_column, F.lit("fit order"))
    sample = known.select(order.alias("order"), F.col(text_column).alias("text"),
                          F.col(label_column).cast("double").alias("label"))
    sample = sample.where(F.pmod("order", F.lit(1_000_000)) < int(share * 1_000_000))
    # A feature of one or two texts tells nothing about others.
    texts = sample.select("text").mapInArrow(_count_texts, "feature long, texts long").groupBy("feature").agg(
        F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).select("feature").toArrow()
    common = np.zeros(1 << HASH_BITS, bool)
    common[texts.column("feature").to_numpy()] = True
    rows = sample.mapInArrow(_common_features(spark.sparkContext.broadcast(common)),
                             "order long, label double, features array<int>")
    fitted = rows.repartition(1).sortWithinPartitions("order", "label", "features").mapInArrow(
        _fit_rows, "feature long, weight double").collect()
    return {r.feature: r.weight for r in fitted}


def with_score(documents: DataFrame, model: dict[int, float], text_column: str = "text",
               score_column: str = "toxicity") -> DataFrame:
    """``documents`` with a last column ``score_column`` (0 to 1), in place of any former one of that name.

    Only the text counts; a NULL text counts as empty.
    """
    weights = np.zeros(1 << HASH_BITS)
    own = {k: v for k, v in model.items() if k >= 0}
    weights[list(own)] = list(own.values())
    intercept = model.get(-1, 0.0)
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(text_column), NOT_ALPHANUMERIC):
                index, row = features(words)
                hit = sent.value[index] != 0
                index, row = _present(index[hit], row[hit])
                total = intercept + np.bincount(row, sent.value[index], len(words.rows))
                own = batch.slice(words.rows.start, len(words.rows))
                yield own.append_column(score_column, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30)))))

    plain = documents.drop(score_column)
    return plain.mapInArrow(run, StructType([*plain.schema.fields, StructField(score_column, DoubleType())]))


def held_out(id_column: str = "doc_id"):
    """Column: whether a row is in the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def train_on(documents: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Train on the labelled documents outside the held-out fifth."""
    own = labels.where(~held_out()).select("doc_id", "toxic")
    return train(documents.select("doc_id", "text").join(own, "doc_id"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    model = train_on(documents, read_table(spark, root, "labels"))
    return with_score(documents.select("doc_id", "text"), model, score_column="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
