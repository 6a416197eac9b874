"""Column expressions for pipe-separated lists: seller lists and breadcrumbs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrail.specs import SEP, SEP_RE

N_LEVELS = 7


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count(s: Column | str) -> Column:
    """Separators plus one, counted on the original text.

    ``''`` gives 1, a trailing separator counts, NULL stays NULL.
    """
    s = _c(s)
    return (F.length(s) - F.length(F.replace(s, F.lit(SEP), F.lit(""))) + F.lit(1)).cast("int")


def strip_one_trailing_sep(s: Column | str) -> Column:
    """Remove exactly one separator from the end of the text, if present."""
    return F.regexp_replace(_c(s), SEP_RE + r"\z", "")


def seller_tokens(s: Column | str) -> Column:
    """The list's tokens: one trailing separator dropped, then split.

    Empty, spaced, repeated and non-ASCII tokens are kept as written.
    ``''`` gives ``['']``; NULL gives NULL.
    """
    return F.split(strip_one_trailing_sep(s), SEP_RE, -1)


def has_repeated_token(s: Column | str) -> Column:
    """True when the list (after dropping one trailing separator) names a token twice."""
    toks = seller_tokens(s)
    return F.size(F.array_distinct(toks)) < F.size(toks)


def breadcrumb_path(s: Column | str) -> Column:
    """Display path: every separator replaced by ``' > '``."""
    return F.replace(_c(s), F.lit(SEP), F.lit(" > "))


def first_element(s: Column | str) -> Column:
    """Text before the first separator (the whole text when there is none)."""
    return F.substring_index(_c(s), SEP, 1)


def breadcrumb_elements(s: Column | str) -> Column:
    return F.split(_c(s), SEP_RE, -1)


def breadcrumb_level_texts(s: Column | str, levels: int = N_LEVELS) -> list[Column]:
    """The first ``levels`` breadcrumb elements as text, NULL past the depth."""
    parts = breadcrumb_elements(s)
    return [F.get(parts, k) for k in range(levels)]


def breadcrumb_level_ids(s: Column | str, levels: int = N_LEVELS) -> list[Column]:
    """The first ``levels`` breadcrumb elements as BIGINT ids.

    An empty element is 0 and other text takes the lenient numeric rules of
    ``conform``; elements past the depth are NULL, deeper ones are dropped.
    """
    from feedrail.functions.conform import lenient_integer

    return [lenient_integer(t, "bigint") for t in breadcrumb_level_texts(s, levels)]
