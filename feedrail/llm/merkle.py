"""Merkle manifest of a table: one digest for the whole, and for each row a short proof that it belongs to it.

Rows are leaves of one tree for each group, in order of their ids, and the
groups' roots are leaves of one more tree. A parent's children are spread into
the columns of their slots; joining the columns and hashing them gives the
parent, and joining all but a row's own column gives its siblings. One row of
slots holds several levels of a tree, so few shuffles are needed, and each one
moves a small fraction of the rows of the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.llm.rows import placed, stored
from feedrail.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Slots of one row are at most this many; they hold as many levels as fit.
SLOTS = 16
#: What a row lies beside in each level's run, from the leaf to the root.
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column | str) -> Column:
    """SHA-256 of the joined parts in lower-case hex; NULL parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*fields: Column | str) -> Column:
    """Digest of a row's fields. Each is written as its length in bytes, a colon and its text, or as ``-`` if NULL."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def folded(own: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, F.col(own) if isinstance(own, str) else own,
                       lambda done, run: digest(run["left"], done, run["right"]))


def siblings(path: Column | str) -> Column:
    """All siblings along a path in one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


def _digests(level: int, start: int, end: int) -> str:
    """SQL: the digests of some slots of a level, joined."""
    return f"concat_ws('', {', '.join(f'd{level}_{i}' for i in range(start, end))})" if start < end else "''"


def _spread(nodes: DataFrame, fanout: int, levels: int, below: int) -> DataFrame:
    """Rows of ``fanout ** levels`` slots, with the digests of all levels over them.

    ``nodes``: ``tree``, ``leaves`` (of the tree), ``place`` and ``node``, a struct with ``digest``.
    ``below``: levels of the tree under these nodes. Column ``d{level}_{i}`` is the i-th digest of a level.
    """
    slots = fanout ** levels
    rows = nodes.groupBy("tree", "leaves", F.expr(f"place div {slots}").alias("place")).agg(
        *(F.expr(f"first(CASE WHEN place % {slots} = {i} THEN node END, true) AS node_{i}") for i in range(slots)))
    rows = rows.selectExpr("*", *(f"node_{i}.digest AS d0_{i}" for i in range(slots)))
    for level in range(levels):
        # A tree ends at the level that has a single node.
        rows = rows.selectExpr("*", *(
            f"CASE WHEN d{level}_{i} IS NOT NULL AND leaves > {fanout ** (below + level)}L"
            f" THEN sha2({_digests(level, i, i + fanout)}, 256) ELSE d{level}_{i} END AS d{level + 1}_{i // fanout}"
            for i in range(0, fanout ** (levels - level), fanout)))
    return rows


def _path(slot: int, fanout: int, levels: int, below: int) -> str:
    """SQL: a slot's part of the path; in each run, what stands left and right of the slot's own column."""
    runs = []
    for level in range(levels):
        at = slot // fanout ** level
        run = at - at % fanout
        runs.append(f"CASE WHEN leaves > {fanout ** (below + level)}L THEN named_struct("
                    f"'left', {_digests(level, run, at)}, 'right', {_digests(level, at + 1, run + fanout)}) END")
    return f"array_compact(array({', '.join(runs)}))"


def with_paths(nodes: DataFrame, fanout: int = 2) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``nodes`` and return the nodes with their paths, and the trees' roots.

    ``nodes``: ``tree`` (not NULL), ``leaves``, ``place`` from 0 and ``node``, a struct with ``digest``. Returns
    rows of ``tree``, ``node``, ``root`` and ``path``, and rows of ``tree`` and ``root``. No nodes give no rows.
    """
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    most = nodes.agg(F.max("leaves")).first()[0] or 1
    steps, below = [], 0
    while below == 0 or fanout ** below < most:
        rows = stored(_spread(nodes, fanout, levels, below), "tree")
        steps.append((rows, below))
        nodes = rows.select("tree", "leaves", "place", F.struct(F.col(f"d{levels}_0").alias("digest")).alias("node"))
        below += levels
    roots = nodes.select("tree", F.col("node.digest").alias("root"))
    found = nodes.select("tree", "place", F.col("node.digest").alias("root"), F.array().cast(PATH).alias("path"))
    for rows, below in reversed(steps):
        slots = fanout ** levels
        under = ", ".join(
            f"CASE WHEN node_{i} IS NOT NULL THEN named_struct('place', place * {slots} + {i}, 'node', node_{i},"
            f" 'path', concat({_path(i, fanout, levels, below)}, path)) END" for i in range(slots))
        found = rows.join(found, ["tree", "place"]).selectExpr("tree", "root", f"inline(array_compact(array({under})))")
    return found.select("tree", "node", "root", "path"), roots


def manifest(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang",
             fields: tuple[str, ...] = FIELDS, keep: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """Each row's leaf digest, its group's root, the root of all, and its path to that root.

    Returns ``id``, ``leaf``, ``subroot``, ``root`` and ``path``, and the columns that ``keep`` makes of the row.
    Leaves ascend by id in their group, rows with one id by digest; a NULL id comes first, and NULL is a group
    like any other. Groups are in bytewise order, NULL first. Only ``fields`` count; other columns are ignored.
    An empty table gives no rows.
    """
    keep = keep or {}
    group = F.col(group_column).cast("string")
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("."), group), F.lit("")).alias("tree"), F.col(id_column).alias("id"),
        leaf(*fields).alias("digest"), F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in keep.items())).alias("kept")),
        "leaves")
    own = placed(leaves, ["tree"], ["id", "digest"]).select(
        "tree", F.col("members").alias("leaves"), "place", F.struct("digest", "id", "kept").alias("node"))
    found, subroots = with_paths(own, fanout)
    tops = placed(subroots.select(F.lit("").alias("all"), "tree", "root"), ["all"], ["tree"]).select(
        F.col("all").alias("tree"), F.col("members").alias("leaves"), "place",
        F.struct(F.col("root").alias("digest"), F.col("tree").alias("group")).alias("node"))
    top, _ = with_paths(tops, fanout)
    top = stored(top.select(F.col("node.group").alias("tree"), F.col("root").alias("top"), F.col("path").alias("rest")))
    return found.join(top, "tree").select(
        "node.id", F.col("node.digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("path", "rest").alias("path"), *(F.col(f"node.kept.{n}").alias(n) for n in keep))


def manifest_check(documents: DataFrame) -> DataFrame:
    """The manifest of documents, checked against a copy in which some rows have changed.

    The copy adds 1 to ``n_chars`` where 7 divides the CRC-32 of the id. ``verified`` tells whether a row of the
    copy still leads to the root; a NULL ``n_chars`` doesn't change, and rows without an id stay as they are.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    copy = [F.col("n_chars") + changed.cast("long") if f == "n_chars" else f for f in FIELDS]
    found = manifest(documents, keep={"copied": leaf(*copy)})
    return found.withColumn("folded_root", folded("copied", "path")).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings("path"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def manifest_check_job(spark: SparkSession, root: str) -> DataFrame:
    return manifest_check(read_table(spark, root, "documents"))
