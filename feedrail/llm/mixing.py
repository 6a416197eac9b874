"""Mix sources to target shares of words by entropy balancing.

Each document starts with a rate of 1. Of all rates that give every source its
target number of words, those with the least relative entropy to 1 are
exponential in the document's size: ``min(most, exp(tilt * size))``, with one
tilt for each source. They keep as many different documents as possible: a
source that must shrink gives up long documents first, and one that must grow
repeats them first. The tilts solve a convex problem, by Newton's method over
counts of documents by source and size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.llm.rows import placed, stored
from feedrail.sources.tables import read_table

#: Words of the mix, as a share of all words, and how often one document may be taken.
BUDGET, MOST = 1.5, 2
#: Relative weights of sources, repeated in their order.
WEIGHTS = (3, 1, 2)
#: Rates are whole numbers of these parts, so that sums don't depend on the order of rows.
PARTS = 1_000_000_000
#: Newton's method ends when each source is this close to its target; rounding corrects the rest.
CLOSE = 1e-4
#: So often is what is left of the gap to a source's target closed by changing the copies of one size of documents.
CORRECTIONS = 6


def count_words(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++", "x")
    return F.length(F.regexp_replace(marked, r"[\x20\x09-\x0D]++", "")).cast("long")


def share_out(sources: DataFrame, budget: float = BUDGET, most: int = MOST) -> DataFrame:
    """Adds ``target``, each source's words in the mix, to one row for each source with its ``words`` and ``weight``.

    Sources share ``budget`` times all words by weight. None gets more than ``most`` times its own words; what is
    over goes to the others by weight.
    """
    whole = Window.partitionBy()
    earlier = Window.orderBy(F.col("words") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    # In this order the full sources come first. The words for a weight of 1 are largest at the first one that isn't full.
    left = budget * F.sum("words").over(whole) - most * F.coalesce(F.sum("words").over(earlier), F.lit(0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rows = sources.withColumn("level", left / weights)
    return rows.withColumn("target", F.least(
        (most * F.col("words")).cast("double"), F.max("level").over(whole) * F.col("weight"))).drop("level")


def _rate(tilt: str, most: int) -> Column:
    """Parts of a document's rate."""
    return F.round(F.exp(F.least(F.col(tilt) * F.col("size"), F.log(F.lit(float(most))))) * PARTS).cast("decimal(38,0)")


def solve(cells: DataFrame, targets: DataFrame, most: int = MOST) -> DataFrame:
    """The ``tilt`` of each source whose rates meet its ``target``.

    ``cells``: ``source_key``, ``size`` and ``docs``, the number of such documents. ``targets``: ``source_key``,
    ``words`` and ``target``, at most ``most`` times the words. Sources without words have tilt 0.
    """
    # With size 1 at least, these tilts give too few and too many words; steps that leave them are halved.
    state = stored(targets.where("words > 0 AND target > 0").select(
        "source_key", "target", F.lit(0.0).alias("tilt"), F.least(F.log(F.col("target") / F.col("words")), F.lit(0.0)).alias(
            "low"), F.log(F.lit(float(most))).alias("high"), F.lit(False).alias("done")), "tilts")
    words = F.col("docs").cast("decimal(38,0)") * F.col("size") * F.col("rate")
    free = F.col("tilt") * F.col("size") < F.log(F.lit(float(most)))
    while not state.where("NOT done").isEmpty():
        sums = cells.where("size > 0").join(state.where("NOT done"), "source_key").withColumn("rate", _rate("tilt", most))
        sums = sums.groupBy("source_key").agg(
            (F.sum(words).cast("double") / PARTS).alias("total"),
            (F.sum(F.when(free, words * F.col("size"))).cast("double") / PARTS).alias("slope"))
        over = F.col("total") > F.col("target")
        # A step on the logarithm of the total, which is closer to a straight line.
        step = F.col("tilt") + F.log(F.col("target") / F.col("total")) * F.col("total") / F.col("slope")
        near = F.abs(F.col("total") - F.col("target")) <= CLOSE * F.col("target")
        state = state.join(sums, "source_key", "left").withColumns({
            "low": F.when(~over, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(over, F.col("tilt")).otherwise(F.col("high")), "next": step}).withColumn(
            "middle", (F.col("low") + F.col("high")) / 2)
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        narrow = F.col("high") - F.col("low") <= 1e-15
        state = stored(state.select(
            "source_key", "target",
            F.when(F.col("done") | near, F.col("tilt")).when(inside, F.col("next")).otherwise(F.col("middle")).alias("tilt"),
            "low", "high", (F.col("done") | near | narrow).alias("done")), "tilts")
    return state.select("source_key", "tilt")


def copies(cells: DataFrame, tilts: DataFrame, targets: DataFrame, most: int = MOST) -> DataFrame:
    """Adds ``copies``, the copies of all documents of a cell together, to ``cells``.

    Sums of rates from the largest size down are rounded, so no run of sizes is more than half a copy off.
    What a source's words still lack or exceed is then made up with documents of about that size, a few times over.
    One task handles the different sizes of one source: with n of them, the source has n * n / 2 words at least.
    """
    source = Window.partitionBy("source_key")
    rows = cells.join(tilts, "source_key", "left").join(targets.select("source_key", "target"), "source_key")
    rate = F.when(F.col("tilt").isNull(), F.lit(PARTS).cast("decimal(38,0)")).otherwise(_rate("tilt", most))
    rows = rows.withColumn("rates", rate * F.col("docs")).withColumn(
        "sum", F.sum("rates").over(source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)))
    whole = "CAST(({} + {}) div {} AS BIGINT)"
    rows = rows.withColumn("copies", F.expr(whole.format("sum", PARTS // 2, PARTS)) -
                           F.expr(whole.format("(sum - rates)", PARTS // 2, PARTS)))
    for _ in range(CORRECTIONS):
        rows = rows.withColumn("lack", F.round(F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)))
        room = F.when(F.col("lack") > 0, most * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
        gap = F.abs("lack")
        fits = (F.col("size") > 0) & (F.col("size") < 2 * gap) & (room > 0)
        nearest = F.min(F.when(fits, F.struct(F.abs(F.col("size") - gap), "size"))).over(source)
        chosen = F.col("size") == nearest["size"]
        change = F.least(room, F.greatest(F.floor(gap / F.col("size")), F.lit(1))) * F.signum("lack").cast("long")
        rows = rows.withColumn("copies", F.col("copies") + F.when(chosen, change).otherwise(0))
    return rows.select(*cells.columns, F.col("copies").cast("long").alias("copies"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most: int = MOST,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``id_column``, ``size`` (words), ``source_size``, ``target`` (words of its source in the mix) and
    ``copies``, from 0 to ``most``. Sources by code point, NULL last, have ``weights`` in turn. A NULL or empty text
    has size 0. Documents of one size and source are chosen by a hash of id and text, so a second run takes the same;
    rows with a NULL or repeated id are documents like any other. Other columns are ignored.
    """
    source = F.col(source_column).cast("string")
    # Keys sort NULL last, as no UTF-8 text is above the largest code point.
    sized = stored(documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.concat(F.lit("a"), source), F.lit("b")).alias("source_key"),
        count_words(text_column).alias("size"), F.xxhash64(id_column, text_column).alias("draw")), "sizes")
    cells = stored(sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("docs")), "cells")
    sources = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("words"))
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    targets = stored(share_out(sources, budget, most), "targets")
    cells = stored(copies(cells, solve(cells, targets, most), targets, most), "copies")

    # The copies of a cell go round its documents; the first ones get one more.
    rows = placed(sized, ["source_key", "size"], ["draw", "id"]).join(cells, ["source_key", "size"])
    own = F.expr("copies div docs") + F.when(F.col("place") < F.col("copies") % F.col("docs"), 1).otherwise(0)
    return rows.withColumn("copies", own).join(targets, "source_key").select(
        F.col("id").alias(id_column), "size", F.col("words").alias("source_size"), "target", "copies")


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
