"""Near-duplicate documents by MinHash: one permutation, optimal densification, star-shaped candidates.

Documents with the same shingle set form one class, and only the class's
smallest id goes on. One hash of each shingle fills all signature bins; an
empty bin borrows from a bin that a fixed random sequence names, the same
sequence for every document. Bands of bins put classes into buckets. Each
bucket compares its members only with its best connected member, the hub, on
full sets. Two members that the hubs did not join can still be similar: then
they share a rare shingle that the hub lacks, or one is shorter than the hub.
Only such pairs are compared further, so no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.llm.rows import KEY, id_of, numbered, row_key
from feedrail.llm.words import SPACES, mix, words_of
from feedrail.operators.graph import connected_components
from feedrail.session import scratch_path
from feedrail.sources.tables import read_table

SHINGLE_WORDS = 5
#: 32 bands of 4 bins: a pair at similarity 0.75 shares no bucket in about 5 of a million cases.
BANDS, BAND_BINS = 32, 4
BINS = BANDS * BAND_BINS
#: Similarity threshold as a fraction, so that confirming uses whole numbers only.
LEAST = (75, 100)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a sorted array of distinct shingle hashes (one at least)."""
    width = np.uint64(64 - int(BINS - 1).bit_length())
    edges = np.arange(BINS, dtype=np.uint64) << width
    at = np.searchsorted(shingles, edges)
    full = np.append(at[1:], len(shingles)) > at
    values = shingles[np.minimum(at, len(shingles) - 1)]
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        tries = np.arange(attempt, attempt + 64, dtype=np.uint64)
        donors = mix(empty.astype(np.uint64)[:, None] * np.uint64(1 << 32) + tries + np.uint64(1)) % np.uint64(BINS)
        hit = full[donors]
        found = hit.any(axis=1)
        values[empty[found]] = values[donors[found, hit[found].argmax(axis=1)]]
        empty, attempt = empty[~found], attempt + 64
    return values


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1), SPACES):
            shingles, first = words.shingles(SHINGLE_WORDS)
            sizes, keys, buckets = [], [], []
            for i in range(len(words.rows)):
                own = np.unique(shingles[first[i]: first[i + 1]])
                sizes.append(len(own))
                if not len(own):
                    keys.append(None)
                    buckets.append([])
                    continue
                keys.append(np.array([own.sum(), mix(own + np.uint64(1)).sum(), len(own)], np.uint64).tobytes())
                bands = signature(own).reshape(BANDS, BAND_BINS)
                turned = bands * np.array([3, 5, 7, 11], np.uint64)
                buckets.append(mix(turned.sum(axis=1) + mix(np.arange(1, BANDS + 1, dtype=np.uint64)))
                               .view(np.int64))
            ids = batch.column(0).slice(words.rows.start, len(words.rows))
            yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(buckets, pa.list_(pa.int64()))], ["id", "n", "set_key", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1), SPACES):
            shingles, first = words.shingles(SHINGLE_WORDS)
            own = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            ids = batch.column(0).slice(words.rows.start, len(words.rows))
            yield pa.record_batch([ids, pa.array(own, pa.list_(pa.int64()))], ["id", "shingles"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with the sizes of their full shingle sets and of what they have in common."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("common")))


def _may_link(common, a, b):
    """Whether sets of sizes ``a`` and ``b`` with this many common shingles meet the threshold."""
    return (LEAST[0] + LEAST[1]) * common >= LEAST[0] * (a + b)


def _left_apart(tested: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of members of one hub, in different components, that may still be similar.

    What two members have in common is at most what the less similar one has
    in common with the hub, and shingles that the hub lacks.
    """
    members = tested.join(labels.select(F.col("node").alias("b"), "component"), "b", "left").select(
        F.col("a").alias("hub"), F.col("b").alias("id"), F.col("n_b").alias("n"), "n_a", "common",
        F.coalesce("component", "b").alias("component"))
    mixed = members.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = _stored(members.join(mixed, "hub", "left_semi"), "members")

    # Without other shingles in common, the partner must be so much shorter that only its sizes are looked up.
    most = F.floor(((LEAST[0] + LEAST[1]) * F.col("common") - LEAST[0] * F.col("n")) / LEAST[0]).cast("int")
    least = F.ceil(F.col("n") * LEAST[0] / LEAST[1]).cast("int")
    outside = members.where(~_may_link(F.col("common"), F.col("n"), F.col("n_a"))).where(most >= least)
    wanted = outside.select("hub", F.col("id").alias("a"), F.col("component").alias("of_a"), F.col("n").alias("n_asked"),
                            F.explode(F.sequence(least, most)).alias("n"))
    shorter = members.join(wanted, ["hub", "n"]).where("component <> of_a").where(
        _may_link(F.col("common"), F.col("n"), F.col("n_asked")))

    # Otherwise they share one of the rarest of these shingles: a quarter of a set can't be missing from both.
    both = (members.join(sets.select("id", F.col("shingles").alias("own")), "id")
            .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub")), "hub"))
    extra = both.select("hub", "id", "n", "common", "component",
                        F.explode(F.array_except("own", "of_hub")).alias("shingle"))
    spread = extra.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = extra.join(spread, ["hub", "shingle"])
    rarest = Window.partitionBy("hub", "id").orderBy("holders", "shingle")
    total = Window.partitionBy("hub", "id")
    private = F.col("n") - F.col("common") - F.count(F.lit(1)).over(total)
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * LEAST[0] / LEAST[1]) - F.col("common"))
    prefix = _stored(held.withColumn("place", F.row_number().over(rarest) + private)
                     .where(F.col("place") <= F.col("n") - F.col("common") - needed + 1)
                     .select("hub", "shingle", "id", "component"), "rare-shingles")
    other = prefix.select("hub", "shingle", F.col("id").alias("b"), F.col("component").alias("of_b"))
    sharing = prefix.join(other, ["hub", "shingle"]).where("component < of_b").select(F.col("id").alias("a"), "b")
    return (shorter.select("a", F.col("id").alias("b")).union(sharing)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (the document is that one). NULL and
    empty texts, and texts of separators only, have no shingles and stay
    alone; texts under five words count as one shingle. Ids must be whole
    numbers. Each row is a document of its own, also with a NULL or repeated
    id: one row of a group is kept, one without an id only if none has one.
    Other columns are ignored.
    """
    rows = numbered(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    return near_copies(rows.select(row_key("id").alias("id"), "text")).select(
        id_of("id").alias(id_column), "n_shingles", id_of("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def near_copies(texts: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (smallest id of the group) of texts with unique row keys as ``id``."""
    signed = _stored(texts.mapInArrow(_signatures, f"id {KEY}, n long, set_key binary, buckets array<long>"),
                     "signatures")
    classes = signed.where("n > 0").groupBy("set_key").agg(F.min("id").alias("class_id"))
    members = signed.select("id", "n", "set_key").join(classes, "set_key", "left")
    heads = signed.join(classes.select(F.col("class_id").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
    entries = heads.select("id", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = _stored(entries.join(sizes, "bucket"), "buckets")

    # The member that meets most others stands nearest to the middle of its group.
    popular = shared.groupBy("id").agg(F.sum("size").alias("met"))
    hubs = (shared.join(popular, "id").groupBy("bucket")
            .agg(F.max(F.struct("met", (-F.col("id")).alias("least"))).alias("hub"))
            .select("bucket", (-F.col("hub.least")).alias("a")))
    star = shared.join(hubs, "bucket").where(F.col("id") != F.col("a")).select("a", F.col("id").alias("b")).distinct()
    sets = _stored(texts.join(shared.select("id").distinct(), "id", "left_semi")
                   .mapInArrow(_sets, f"id {KEY}, shingles array<long>"), "shingles")
    similar = _may_link(F.col("common"), F.col("n_a"), F.col("n_b"))
    tested = _stored(_compared(star, sets), "compared")
    links = tested.where(similar).select("a", "b")
    labels = connected_components(links, "a", "b")
    more = _stored(_compared(_left_apart(tested, labels, sets), sets).where(similar).select("a", "b"), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more), "a", "b")
    return (members.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "class_id", "id").alias("component")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read_table(spark, root, "documents"))
