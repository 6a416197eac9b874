"""Text-to-type conversion for CSV cells.

``mode="lenient"`` follows the permissive rules of a non-strict relational
load: null markers give NULL, numbers take their longest leading numeric
prefix (no prefix gives 0), fractions round half away from zero, decimals
clamp to their type's range and long text is cut to its width. Booleans read
``true/false/1/0`` in any case; bad dates give NULL rather than a zero date.

``mode="null"`` is strict: text that is not a clean value gives NULL.

Everything is a built-in Spark expression; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that mean NULL in a delimited load.
NULL_MARKERS = ("\\N", "NULL")

# Leading white space, then a signed number with optional fraction and exponent.
_NUM_PREFIX = r"^[ \t\r\n]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_NUM_FULL = r"^[ \t\r\n]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\r\n]*$"

# Numeric text is parsed at this many fraction digits before rounding to the
# target scale, so rounding happens once (22 integer digits fit; beyond that
# the value clamps through its double approximation).
_PARSE = T.DecimalType(38, 16)

_INT_RANGE = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def _is_null_marker(s: Column) -> Column:
    return s.isNull() | s.isin(*NULL_MARKERS)


def _numeric_text(s: Column, mode: str) -> Column:
    """The numeric part of the text ('' when none), or NULL in strict mode."""
    if mode == "lenient":
        return F.regexp_extract(s, _NUM_PREFIX, 1)
    return F.when(s.rlike(_NUM_FULL), F.trim(s))


def _clamped_decimal(num: Column, precision: int, scale: int) -> Column:
    """Parse numeric text to decimal(precision, scale), rounding half away from zero.

    Values beyond the type's range clamp to its bounds.
    """
    bound = Decimal(10) ** (precision - scale) - Decimal(1).scaleb(-scale)
    wide = num.try_cast(_PARSE)
    as_double = num.try_cast("double")
    rounded = F.round(wide, scale)
    return (
        F.when(as_double > float(bound), F.lit(bound).cast(T.DecimalType(precision, scale)))
        .when(as_double < -float(bound), F.lit(-bound).cast(T.DecimalType(precision, scale)))
        .when(rounded > F.lit(bound), F.lit(bound).cast(T.DecimalType(precision, scale)))
        .when(rounded < F.lit(-bound), F.lit(-bound).cast(T.DecimalType(precision, scale)))
        .otherwise(rounded.cast(T.DecimalType(precision, scale)))
    )


def lenient_integer(s: Column, dtype: str = "bigint", mode: str = "lenient") -> Column:
    lo, hi = _INT_RANGE[dtype]
    num = _numeric_text(s, mode)
    if mode == "lenient":
        num = F.when(num == "", F.lit("0")).otherwise(num)
    wide = num.try_cast(_PARSE)
    as_double = num.try_cast("double")
    rounded = F.round(wide, 0)
    out = (
        F.when(as_double >= float(hi), F.lit(hi))
        .when(as_double <= float(lo), F.lit(lo))
        .when(rounded > F.lit(hi), F.lit(hi))
        .when(rounded < F.lit(lo), F.lit(lo))
        .otherwise(rounded)
    )
    if mode != "lenient":
        out = F.when((as_double < float(hi)) & (as_double > float(lo)), rounded)
    return F.when(~_is_null_marker(s), out.cast(dtype))


def lenient_decimal(s: Column, precision: int, scale: int, mode: str = "lenient") -> Column:
    num = _numeric_text(s, mode)
    if mode == "lenient":
        num = F.when(num == "", F.lit("0")).otherwise(num)
        out = _clamped_decimal(num, precision, scale)
    else:
        out = F.round(num.try_cast(_PARSE), scale).try_cast(T.DecimalType(precision, scale))
    return F.when(~_is_null_marker(s), out)


def parse_boolean(s: Column) -> Column:
    low = F.lower(F.trim(s))
    return F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))


def parse_date(s: Column) -> Column:
    t = F.trim(s)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$")
    return F.when(ok & ~_is_null_marker(s), t.try_cast("date"))


def parse_timestamp(s: Column) -> Column:
    t = F.trim(s)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:.]+)?$")
    return F.when(ok & ~_is_null_marker(s), t.try_cast("timestamp_ntz"))


def cut_text(s: Column, width: int | None) -> Column:
    return s if width is None else F.substring(s, 1, width)


def conform(s: Column | str, dtype: str, width: int | None = None, mode: str = "lenient") -> Column:
    """Convert cell text ``s`` to the declared type ``dtype``."""
    s = F.col(s) if isinstance(s, str) else s
    dt = T._parse_datatype_string(dtype)
    if isinstance(dt, T.StringType):
        return F.when(~_is_null_marker(s), cut_text(s, width))
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return lenient_integer(s, dt.simpleString(), mode)
    if isinstance(dt, T.DecimalType):
        return lenient_decimal(s, dt.precision, dt.scale, mode)
    if isinstance(dt, T.BooleanType):
        return F.when(~_is_null_marker(s), parse_boolean(s))
    if isinstance(dt, T.DateType):
        return parse_date(s)
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(s)
    if isinstance(dt, T.DoubleType):
        return F.when(~_is_null_marker(s), _numeric_text(s, mode).try_cast("double"))
    raise ValueError(f"unsupported type {dtype}")


def as_text(v: Column, dtype: str) -> Column:
    """Render a conformed value as text: decimals with their scale, dates ISO."""
    return v.cast("string")
