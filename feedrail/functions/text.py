"""Text normalisation helpers.

Unicode NFKC folding has no built-in Spark expression, so it runs as an
Arrow-batched pandas UDF. Callers aggregate by the raw text first where they
can, so Python sees few repeats.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = re.compile(r"\s+")


def normalise_text(s: str | None) -> str | None:
    """NFKC, case-folded, trimmed, inner white-space runs made one space."""
    if s is None:
        return None
    return _WS.sub(" ", unicodedata.normalize("NFKC", s).casefold()).strip()


def _normalise_batch(s: pd.Series) -> pd.Series:
    return s.map(normalise_text, na_action="ignore")


def normalised_key(c: Column | str) -> Column:
    """Vectorised ``normalise_text`` as a column expression."""
    udf = F.pandas_udf(_normalise_batch, "string")
    return udf(F.col(c) if isinstance(c, str) else c)
