"""Chat formatting: many record layouts to canonical turns, and turns to a training text with a loss mask.

A layout is recognised by a hash of its nested field paths, which selects a
declarative mapping (a SQL expression) to canonical turns. The template marks
each turn and escapes control strings inside texts so that they can be read
back unchanged. A conversation's formatted text is its turns' texts in order;
it stays in one row for each turn, so its length has no bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; an array's elements add ``[]``."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """Field paths of a record, and the SQL expression that gives its turns as an array of (turn, role, text)."""

    paths: tuple[str, ...]
    turns: str


def _listed(column: str, role: str, text: str) -> Layout:
    return Layout((f"{column}[].{role}", f"{column}[].{text}"),
                  f"transform({column}, (x, i) -> struct(CAST(i AS BIGINT) AS turn, x.{role} AS role, x.{text} AS text))")


def _pair(question: str, answer: str, *paths: str) -> Layout:
    return Layout((*paths, answer), f"array(struct(0L AS turn, 'user' AS role, {question} AS text), "
                                    f"struct(1L AS turn, 'assistant' AS role, {answer} AS text))")


LAYOUTS = (
    Layout(("turn", "role", "text"), "array(struct(CAST(turn AS BIGINT) AS turn, role, text))"),
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
    _pair("prompt", "response", "prompt"),
    _pair("prompt", "completion", "prompt"),
    _pair("instruction", "output", "instruction"),
    _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output", "instruction", "input"),
)
#: Names that other layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

#: Strings that this or other common templates read as marks: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>, <|...|>.
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|)"


def canonical_turns(records: DataFrame, id_column: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of every record as rows: ``conv_id``, ``turn``, ``role``, ``text``.

    The fingerprint covers the field paths that any layout knows, so other
    columns don't matter. If columns of several layouts are there, the first
    layout that is complete counts, and of those that use its columns too the
    one with most. An unknown layout raises ``ValueError``. NULL roles
    and texts become empty; a NULL array of turns gives no rows.
    """
    own = set(field_paths(records.schema))
    known = fingerprint(own & {p for layout in layouts for p in layout.paths})
    chosen = {fingerprint(layout.paths): layout for layout in layouts}.get(known)
    if chosen is None:
        complete = [layout for layout in layouts if own.issuperset(layout.paths)]
        chosen = max((x for x in complete if set(x.paths) >= set(complete[0].paths)), key=lambda x: len(x.paths), default=None)
    if chosen is None:
        raise ValueError(f"no layout has the field paths {sorted(field_paths(records.schema))}")
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return records.select(F.col(id_column).alias("conv_id"), F.inline(F.expr(chosen.turns))).select(
        "conv_id", "turn", F.coalesce(names[F.col("role")], "role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def escape(text):
    """Column: one backslash more after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text):
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_turns(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted piece for each turn: ``conv_id``, ``turn``, ``formatted``, ``loss_start``, ``loss_end``.

    The loss mask covers the escaped text of ``learned_role`` only, as a range
    of characters of the piece; it is empty for other roles. A conversation is
    its pieces in order of turn; pieces with the same turn are in order of
    role and text.
    """
    role = F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit("<s>"), escape(role), F.lit("\n"))
    body = escape(F.col("text"))
    start = F.length(head)
    return turns.select("conv_id", "turn", F.concat(head, body, F.lit("</s>")).alias("formatted"),
                        start.alias("loss_start"),
                        (start + F.when(F.col("role") == learned_role, F.length(body)).otherwise(0)).alias("loss_end"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Turns as they were before formatting, with the text under the loss mask as ``learned`` (NULL without one)."""
    inner = F.expr("substring(formatted, 4, length(formatted) - 7)")
    cut = F.instr(inner, "\n")
    role = F.regexp_replace(unescape(F.substring(inner, F.lit(1), cut - 1)), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    learned = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    return formatted.select("conv_id", "turn", F.regexp_replace(role, r"\\\\", r"\\").alias("role"),
                            unescape(F.substring(inner, cut + 1, F.length(inner))).alias("text"),
                            F.when(F.col("loss_end") > F.col("loss_start"), unescape(learned)).alias("learned"),
                            F.length("formatted").alias("chars"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose turns arrive in order; holds no text beyond a batch."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, turns, loss, counts = None, None, None, [0, 0, 0]

    def row():
        return dict(zip(names, (now[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])))

    for batch in batches:
        done = []
        for conv_id, role, text, learned, chars in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "role", "text", "learned", "chars"))):
            if now != (conv_id,):
                if now:
                    done.append(row())
                now, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            turns.update(f"{role}\n{text}\n".encode())
            loss.update((learned or "").encode())
            counts = [counts[0] + 1, counts[1] + len(learned or ""), counts[2] + chars]
        yield pa.RecordBatch.from_pylist(done, schema=_DIGEST)
    if now:
        yield pa.RecordBatch.from_pylist([row()], schema=_DIGEST)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn counts, lengths and digests of each conversation, read back from its formatted pieces."""
    turns = read_turns(formatted).withColumn("conv_id", F.col("conv_id").cast("long"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
