"""Reading a CSV file store: listing, header-only reads and scans.

Paths stay in DataFrames all the way, so a store of millions of files never
passes through the driver. Directories are listed level by level, each level
spread over all tasks. Headers and data lines are read by the tasks that hold
the files' paths; data lines are numbered as they are read, in bounded pieces.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from itertools import islice, zip_longest
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrail.session import scratch_path
from feedrail.sources.manifest import BOM, CSV_SUFFIX, STORE_PREFIX

#: Data lines that a task holds at once.
LINES = 10_000
#: Cells of any length are read.
_LONGEST_CELL = 2**31 - 1


def _local_path(uri: str) -> str:
    return unquote(urlparse(uri).path) if uri.startswith("file:") else uri


def join_path(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel


def _filesystem(uri: str):
    """A pyarrow file system and the path inside it (local, HDFS, S3, ...)."""
    import pyarrow.fs as pafs

    if "://" in uri and not uri.startswith("file:"):
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), _local_path(uri)


def _spread(paths: DataFrame) -> DataFrame:
    """The same rows dealt over all cores, however few bytes they have; many rows go to more tasks."""
    cores = paths.sparkSession.sparkContext.defaultParallelism
    return paths.repartition(max(cores, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _list_level(store_root: str) -> Callable:
    """Lists the entries of each directory of a batch, without those below them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = _filesystem(store_root)
        base = base.rstrip("/") + "/"
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = fs.get_file_info(pafs.FileSelector(base + folder, allow_not_found=True))
                found = [x for x in found if x.type == pafs.FileType.Directory or x.path.endswith(CSV_SUFFIX)]
                yield pa.record_batch([pa.array([x.path[len(base):] for x in found], pa.string()),
                                       pa.array([x.type == pafs.FileType.Directory for x in found], pa.bool_())],
                                      ["rel_path", "folder"])

    return run


def list_files(spark: SparkSession, store_root: str, feed: str, ranked: bool = True) -> DataFrame:
    """Every ``.csv`` file (case-sensitive suffix) below the feed's root, at any depth.

    ``rel_path`` is relative to the store root; ``ord`` is the 1-based rank of
    ``rel_path`` in binary order, left out unless ``ranked``. Zero-byte and
    header-only files are listed; a missing root gives no rows, any other
    failure is raised. Each level of directories is listed by all tasks and
    stored, so a deep tree below a single directory is spread as well.
    """
    schema = "rel_path string, folder boolean"
    level = spark.createDataFrame([(f"{STORE_PREFIX}{feed}", True)], schema)
    found = spark.createDataFrame([], schema)
    while not (folders := level.where("folder").select("rel_path")).isEmpty():
        path = scratch_path(spark, "listing")
        _spread(folders).mapInArrow(_list_level(store_root), schema).write.parquet(path)
        level = spark.read.parquet(path)
        found = found.unionByName(level.where("NOT folder"))
    listed = found.select(F.lit(feed).alias("feed"), "rel_path", F.substring_index("rel_path", "/", -1).alias("file_name"))
    return with_global_rank(listed, "rel_path", "ord") if ranked else listed


def with_global_rank(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the 1-based rank of ``col`` in binary order across the whole frame.

    A range-partitioned sort followed by ``zipWithIndex`` (which counts each
    partition's rows, then numbers them from the preceding partitions'
    totals), so no single task ever holds all rows.
    """
    ordered = df.orderBy(col)
    schema = T.StructType(ordered.schema.fields + [T.StructField(out, T.LongType(), False)])
    ranked = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1] + 1))
    return ordered.sparkSession.createDataFrame(ranked, schema)


_HEADER_SCHEMA = pa.schema([("rel_path", pa.string()), ("columns", pa.list_(pa.string())), ("error", pa.string())])


def _read_header(fs, path: str) -> tuple[list[str] | None, str | None]:
    try:
        with fs.open_input_stream(path) as lines:
            head = b""
            while b"\n" not in head and (more := lines.read(1 << 16)):
                head += more
    except OSError as e:
        return None, f"unreadable: {e.__class__.__name__}"
    if not head:
        return None, "empty file"
    text = head.split(b"\n", 1)[0].decode("utf-8", errors="replace").removeprefix(BOM).removesuffix("\r")
    return next(csv.reader([text]), [""]), None


def read_headers(files: DataFrame, store_root: str) -> DataFrame:
    """Header names of each file in ``files`` (``rel_path``), read on the executors.

    Only the first line of each file is read. Names may stand in double quotes,
    which don't belong to them. A zero-byte file gives a NULL ``columns`` and
    ``error = 'empty file'``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_LONGEST_CELL)
        fs, base = _filesystem(store_root)
        for batch in batches:
            paths = batch.column(0).to_pylist()
            found = [_read_header(fs, join_path(base, p)) for p in paths]
            yield pa.record_batch([paths, [c for c, _ in found], [e for _, e in found]], schema=_HEADER_SCHEMA)

    return _spread(files.select("rel_path")).mapInArrow(run, "rel_path string, columns array<string>, error string")


def _read_lines(fs, path: str, wanted: list[int | None]) -> Iterator[tuple[int, list[list[str | None]]]]:
    """Pieces of a file: the number of the first data line, and the cells of each wanted field."""
    with fs.open_input_stream(path) as data:
        # Line ends inside quotes are kept as they are.
        records = filter(None, csv.reader(io.TextIOWrapper(data, "utf-8", "replace", newline="")))
        next(records, None)
        at = 1
        while piece := list(islice(records, LINES)):
            cells = list(zip_longest(*piece, fillvalue=""))
            yield at, [[None] * len(piece) if i is None else cells[i] if i < len(cells) else [""] * len(piece)
                       for i in wanted]
            at += len(piece)


def scan_csv(spark: SparkSession, store_root: str, files: DataFrame, declared: list[str],
             bind: str = "name") -> DataFrame:
    """Data lines of ``files`` (``rel_path``, ``columns``) as text, bound by header name.

    ``bind="position"`` instead takes the i-th field as the i-th declared
    column whatever the header says, as a positional bulk load does.

    Returns ``rel_path``, ``line_no`` (1-based data line) and one text column
    per ``declared`` name (NULL only when the file lacks that column). Of
    names that a header repeats, the first counts; missing cells at the end of
    a line are empty and further ones are ignored, as are blank lines. Files with NULL
    ``columns`` have no lines. Each file is read by one task, in pieces.
    """
    schema = pa.schema([("rel_path", pa.string()), ("line_no", pa.int32()), *((f"c{i}", pa.string()) for i in range(len(declared)))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_LONGEST_CELL)
        fs, base = _filesystem(store_root)
        for batch in batches:
            for path, columns in zip(*(c.to_pylist() for c in batch.columns)):
                names = declared[:len(columns)] if bind == "position" else columns
                wanted = [names.index(c) if c in names else None for c in declared]
                for at, cells in _read_lines(fs, join_path(base, path), wanted):
                    n = len(cells[0]) if cells else 0
                    yield pa.record_batch([[path] * n, range(at, at + n), *cells], schema=schema)

    paths = _spread(files.where(F.col("columns").isNotNull()).select("rel_path", "columns"))
    out = T.StructType([T.StructField("rel_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
                        *(T.StructField(c, T.StringType()) for c in declared)])
    return paths.mapInArrow(run, out)
