"""Byte-level BPE encoding and decoding of whole texts.

A long piece of text is encoded as a tree: both halves are encoded, then
joined. Joining encodes a window around the seam anew and widens it until the
tokens at its borders are known to stay: a token sequence is the encoding of
its bytes exactly when each neighbouring pair is the encoding of that pair's
bytes. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrail.sources.tables import read_table

#: The split pattern that belongs to the rank files; each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 32
#: Distinct pieces whose ids a worker remembers, some 50 MB.
REMEMBERED = 1 << 18
_NEVER = 1 << 31


class _Known(dict):
    """Ids, as int32 bytes, of the pieces met so far; long ones are not kept."""

    def __init__(self, codec: BytePairs):
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.codec.piece(piece)).tobytes()
        if len(piece) <= LEAF_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairs:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.token_column = pa.array([self.tokens.get(i) for i in range(max(self.tokens, default=-1) + 1)], pa.binary())
        self.split = regex.compile(PATTERN).findall
        self.known = _Known(self)
        self.stays = lru_cache(REMEMBERED)(self._stays)

    def merge(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked neighbours, leftmost first, until none is left."""
        if len(data) > 4 * LEAF_BYTES:
            return self._merge_long(data)
        rank = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], _NEVER) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) != _NEVER:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NEVER)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
        return [self.ranks[p] for p in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same with a heap, for windows that had to grow."""
        n, ranks = len(data), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            # An entry is stale when its left part is gone or either part has grown since.
            if end[i] in (0, n) or end[end[i]] != stop:
                continue
            end[end[i]], end[i] = 0, stop
            if stop < n:
                before[stop] = i
                if (r := ranks.get(data[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(data[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i:end[i]]])
            i = end[i]
        return out

    def _stays(self, a: int, b: int) -> bool:
        return self.merge(self.tokens[a] + self.tokens[b]) == [a, b]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            seam = self.merge(self.decode(left[len(left) - i:] + right[:j]))
            left_stays = i == len(left) or self.stays(left[-i - 1], seam[0])
            right_stays = j == len(right) or self.stays(seam[-1], right[j])
            if left_stays and right_stays:
                return left[:len(left) - i] + seam + right[j:]
            i, j = i * (1 if left_stays else 2), j * (1 if right_stays else 2)

    def tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def piece(self, text: str) -> list[int]:
        """The ids of one match of the split pattern."""
        data = text.encode()
        whole = self.ranks.get(data)
        return self.tree(data) if whole is None else [whole]

    def forget(self) -> None:
        """Free the memory of remembered pieces; a worker process goes on to tasks of other kinds."""
        self.known.clear()
        self.stays.cache_clear()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_column(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The same for each list of a column at once: all tokens are laid end to end and cut where a list ends."""
        laid = self.token_column.take(ids.flatten())
        if laid.null_count:
            raise KeyError("an id is not in the table of ranks")
        if not len(laid):
            return pa.array([b""] * len(ids), pa.binary())
        _, starts, data = laid.buffers()
        last = np.concatenate([[0], np.cumsum(ids.value_lengths())]).astype(np.int64)
        cuts = np.frombuffer(starts, np.int32)[last]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), data])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _codec(name: str) -> BytePairs:
    """One codec for each worker process, from the copy of the file that Spark sent to it."""
    return BytePairs(read_ranks(SparkFiles.get(name)))


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])
        codec.forget()

    return run


def _decode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([*part.columns, codec.decode_column(part.column(1))], ["id", "ids", "decoded"])

    return run


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_column`` and ``ids``.

    NULL and empty texts have no tokens. Rows with a NULL or repeated id are
    encoded like others; other columns are left out. ``ranks_path`` names a
    file of token ranks on the driver (under a megabyte), which Spark hands to executors.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(ranks_path)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encode(os.path.basename(ranks_path)), f"id {kind}, ids array<int>").withColumnRenamed(
        "id", id_column)


def decode(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes of each row's ``ids``. No ids give no bytes; NULL ids aren't allowed."""
    encoded.sparkSession.sparkContext.addFile(ranks_path)
    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decode(os.path.basename(ranks_path)),
                           f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_column)


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes that they decode to."""
    return decode(encode(documents, ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def byte_pair_job(spark: SparkSession, root: str) -> DataFrame:
    return token_digests(read_table(spark, root, "documents"), ranks_path())
