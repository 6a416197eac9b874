"""WARC archives of web pages, with an index of captures in order of URL and time.

Writing tasks append gzip records to their own files and emit sorted runs of
index entries. An external merge puts the runs together: entries are dealt out
by ranges of the sort key, and each range merges its runs with a loser tree.
Reading follows the index, so only files of completed tasks are read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.session import scratch_path
from feedrail.sources.tables import read_table

#: Shorter payloads are always stored, as a reference would save nothing.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 1 << 30
RUN_ENTRIES = 50_000
INDEX = ("url_key string, captured_at string, page_id long, run string, file string, offset long, length long")
KEY = ["url_key", "captured_at", "page_id"]


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels from the top, then path and query; pages of one site stand together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _header(line: str, fields: dict[str, object]) -> bytes:
    # Line ends inside a value would start a new header field.
    clean = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items())
    return f"{line}\r\n{clean}\r\n".encode()


def record(page_id, url: str | None, date: str, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit of an equal payload stored elsewhere."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Target-URI": url or "", "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return _header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse(data: bytes) -> dict[str, object]:
    """What one record says of its page. A stored payload is measured and hashed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page_id = warc["WARC-Record-ID"][10:-1]
    out = {"page_id": None if page_id == "None" else int(page_id), "record_type": warc["WARC-Type"]}
    if warc["WARC-Type"] == "revisit":
        return out | {"payload_bytes": int(_fields(http)["Content-Length"]), "refers_to":
                      int(warc["WARC-Refers-To"][10:-1]), "payload_digest": warc["WARC-Payload-Digest"][7:]}
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
                  "refers_to": None}


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, name, entries = None, "", []

        def sorted_run() -> pa.RecordBatch:
            own = sorted(entries, key=lambda e: _order(e["url_key"], e["captured_at"], e["page_id"]))
            entries.clear()
            label = uuid.uuid4().hex
            return pa.RecordBatch.from_pylist([e | {"run": label} for e in own], schema=_INDEX)

        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                offset = out.tell()
                out.write(gzip.compress(record(row["page_id"], row["url"], row["captured_at"], row["payload"],
                                               row["digest"], row["refers_to"]), 1))
                entries.append({"url_key": url_key(row["url"]), "captured_at": row["captured_at"],
                                "page_id": row["page_id"], "file": name, "offset": offset,
                                "length": out.tell() - offset})
                if len(entries) == RUN_ENTRIES:
                    yield sorted_run()
        if out:
            out.close()
            yield sorted_run()

    return run


_INDEX = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                    ("run", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _order(key, date, page_id):
    return key.encode(), date, page_id is not None, page_id or 0


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted lists with a loser tree: one comparison on each level for every item taken."""
    k, at = len(runs), [0] * len(runs)
    heads = [(0, key(r[0])) if r else (1,) for r in runs]
    losers: list[int | None] = [None] * max(k, 1)

    def play(i: int) -> None:
        node = (i + k) // 2
        while node:
            rival = losers[node]
            if rival is None:  # the first to come waits for its opponent
                losers[node] = i
                return
            if heads[rival] < heads[i]:
                losers[node], i = i, rival
            node //= 2
        losers[0] = i

    for i in range(k):
        play(i)
    while k and heads[best := losers[0]] != (1,):
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = (0, key(runs[best][at[best]])) if at[best] < len(runs[best]) else (1,)
        play(best)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: list[list[dict]] = []
    last: dict[str, list[dict]] = {}

    def key(e):
        return _order(e["url_key"], e["captured_at"], e["page_id"])

    for batch in batches:
        for entry in batch.to_pylist():
            own = last.get(entry["run"])
            # A run whose parts arrive in another order simply counts as several.
            if own is None or key(entry) < key(own[-1]):
                own = last[entry["run"]] = []
                runs.append(own)
            own.append(entry)
    merged = list(merge_runs(runs, key))
    for at in range(0, len(merged), 10_000):
        yield pa.RecordBatch.from_pylist(merged[at: at + 10_000], schema=_INDEX)


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
                  date_column: str | None = None) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as WARC files into ``folder`` and return the index of captures.

    The first of equal payloads (smallest ``page_id``) is stored; others refer
    to it. Payloads under 100 bytes are always stored. NULL pages are empty,
    NULL URLs too. A repeated ``page_id`` gives a record for each row. The
    index is ordered by URL key, time and page over all partitions. ``folder``
    must be visible to all executors. Without ``date_column`` all captures
    carry ``captured_at``.
    """
    spark = pages.sparkSession
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    date = F.date_format(date_column, "yyyy-MM-dd'T'HH:mm:ss'Z'") if date_column else F.lit(None).cast("string")
    rows = pages.select("page_id", "url", F.coalesce(date, F.lit(captured_at)).alias("captured_at"),
                        F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    referred = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to")
    runs = scratch_path(spark, "capture-runs")
    (rows.join(first, "digest", "left").select("page_id", "url", "captured_at", "payload", "digest", referred)
     .mapInArrow(_writer(folder), INDEX).write.parquet(runs))
    return spark.read.schema(INDEX).parquet(runs).repartitionByRange(*KEY).mapInArrow(_merge, INDEX)


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    if source:
                        source.close()
                    name = entry["file"]
                    source = store.open_input_file(f"{base}/{name}")
                source.seek(entry["offset"])
                rows.append(parse(gzip.decompress(source.read(entry["length"]))))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if source:
            source.close()

    # Stretches of a file go to different tasks, so a file's size sets no limit. With a stated number of
    # tasks Spark doesn't merge them for the few bytes of index that each one gets.
    stretch = F.floor(F.col("offset") / (16 << 20))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "offset", "length").repartition(tasks, "file", stretch)
            .sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                             "refers_to long"))


def web_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then say for each what its record holds."""
    folder = scratch_path(spark, "archive")
    return read_archive(write_archive(read_table(spark, root, "pages"), folder), folder)
