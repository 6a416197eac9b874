"""Seller-list expansion: one row per seller token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrail.functions.lists import seller_tokens


def explode_tokens(df: DataFrame, list_col: str, token_col: str = "token", pos_col: str | None = "pos") -> DataFrame:
    """One row per token of ``list_col``, keeping empty and repeated tokens.

    Exactly one trailing separator is dropped first. A NULL list gives one
    row with position 0 and a NULL token; ``''`` gives one ``''`` token.
    Row generation is a single ``Generate`` node: no recursion, no shuffle.
    """
    toks = seller_tokens(list_col)
    if pos_col is None:
        return df.select("*", F.explode_outer(toks).alias(token_col))
    out = df.select("*", F.posexplode_outer(toks).alias(pos_col, token_col))
    return out.withColumn(pos_col, F.coalesce(F.col(pos_col), F.lit(0)).cast("int"))


def explode_distinct_sellers(df: DataFrame, list_col: str = "seller_id_mode", out_col: str = "seller_id") -> DataFrame:
    """One row per distinct seller of the row's list; a NULL list gives ``''``.

    Repeats collapse inside the row (``array_distinct``) before the explode,
    so the result is unique per input row and seller without any shuffle.
    """
    toks = F.array_distinct(seller_tokens(list_col))
    out = df.select("*", F.explode_outer(toks).alias(out_col))
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit("")))
