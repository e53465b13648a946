"""Strict, non-raising parsers for reading text.

Each parser guards its input with a regular expression and only then casts
with a ``try_`` function, so junk becomes NULL (and the row stays) even under
ANSI mode.  Timestamps are rebuilt into a canonical ISO form with an explicit
offset before parsing, which makes the result independent of the session
time zone.

Two forms are offered.  The column functions (``parse_decimal``, ...) are
convenient for ad-hoc use.  The ``add_*`` DataFrame functions produce the
same values in staged projections: each regular expression runs once per row
and later steps read its result as a column.  (Spark does not share
sub-expressions that sit inside ``CASE WHEN`` branches, so the one-expression
form re-evaluates its regexes several times per row.)  Bulk jobs use the
staged form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space allowed.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Infinity spelled out, any case, optional sign.
_INFINITY = r"^\s*([+-]?)(?i:inf|infinity)\s*$"

# ISO-8601 date or date-time: date, optional 'T' (or space) time with optional
# seconds and fraction, optional 'Z' or numeric offset.
_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
_COMPACT_DATE = r"^[0-9]{8}$"
# Field separator for the one-pass ISO split; cannot occur in valid input.
_SEP = "\u0001"

_POS_INF = float("inf")
_NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- shared steps ---------------------------------------------------------------


def _number_from_literal(literal: Column) -> Column:
    return F.when(literal != "", literal.try_cast("double"))


def _finite(number: Column) -> Column:
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(_POS_INF)), number)


def _decimal_result(number: Column, infinity_text: Column, allow_infinite: bool) -> Column:
    """From the cast literal and the matched infinity text (``''`` when none)."""
    if not allow_infinite:
        return _finite(number)
    spelled = F.when(
        infinity_text != "",
        F.when(F.ltrim(infinity_text).startswith("-"), F.lit(_NEG_INF)).otherwise(F.lit(_POS_INF)),
    )
    overflow = F.when(F.abs(number) == F.lit(_POS_INF), number)
    return F.coalesce(_finite(number), spelled, overflow)


def _iso_canonical(parts: Column) -> Column:
    """Canonical ``yyyy-MM-ddTHH:mm:ss[.f]+HH:MM`` from [date, HH:mm, :ss.f, offset]."""
    date, hm, sec, off = parts[0], parts[1], parts[2], parts[3]
    digits = F.translate(off, ":", "")
    offset = (
        F.when((off == "") | (off == "Z"), F.lit("Z"))
        .when(F.length(digits) == 3, F.concat(digits, F.lit(":00")))
        .otherwise(F.concat(F.substring(digits, 1, 3), F.lit(":"), F.substring(digits, 4, 2)))
    )
    return F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        offset,
    )


def _iso_parts(c: Column) -> Column:
    """One regex pass: the four ISO fields, or an array of one element when no match."""
    joined = F.regexp_replace(c, _ISO, _SEP.join(["$1", "$2", "$3", "$4"]))
    return F.split(joined, _SEP)


def _compact_canonical(c: Column) -> Column:
    return F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
        F.substring(c, 7, 2), F.lit("T00:00:00Z"),
    )


# -- column functions -------------------------------------------------------------


def parse_decimal(c: Column | str, allow_infinite: bool = True) -> Column:
    """Parse a decimal literal to double.

    ``'9e2'`` gives 900.0 and ``' 12 '`` gives 12.0; ``'inf'`` / ``'infinity'``
    in any case give a signed infinity when ``allow_infinite`` (else NULL);
    anything else (``'abc'``, ``'12,5'``, ``'0x1F'``, ``'-'``, ``'5d'``,
    ``'NaN'``) gives NULL.  A literal too large for a double is treated like an
    infinity.
    """
    c = _col(c)
    number = _number_from_literal(F.regexp_extract(c, _DECIMAL, 1))
    return _decimal_result(number, F.regexp_extract(c, _INFINITY, 0), allow_infinite)


def parse_iso_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text that begins with ``yyyy-MM-dd`` to a UTC instant.

    An offset or ``Z`` is applied, no offset means UTC and a bare date is UTC
    midnight.  Impossible dates or hours (``2025-02-30``, ``T25:00``) and any
    other text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO), F.try_to_timestamp(_iso_canonical(_iso_parts(c))))


def parse_compact_date(c: Column | str) -> Column:
    """Parse 8-digit ``yyyyMMdd`` text naming a real date to 00:00 UTC."""
    c = _col(c)
    return F.when(c.rlike(_COMPACT_DATE), F.try_to_timestamp(_compact_canonical(c)))


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus ``seconds`` (a NULL duration counts as 0; NULL ``ts`` stays NULL).

    Works on epoch microseconds, so fractional seconds are kept to the
    microsecond; a result outside the timestamp range is NULL.
    """
    ts, seconds = _col(ts), _col(seconds)
    micros = F.round(F.coalesce(seconds, F.lit(0.0)) * F.lit(1_000_000.0)).try_cast("long")
    return F.timestamp_micros(F.try_add(F.unix_micros(ts), micros))


# -- staged DataFrame functions -----------------------------------------------------


def add_decimal(df: DataFrame, src: str, out: str, allow_infinite: bool = True) -> DataFrame:
    """``df`` plus column ``out`` = :func:`parse_decimal` of ``src``, one regex pass each."""
    lit, inf, num = f"_{out}_literal", f"_{out}_infinity", f"_{out}_number"
    staged = df.withColumns({
        lit: F.regexp_extract(F.col(src), _DECIMAL, 1),
        inf: F.regexp_extract(F.col(src), _INFINITY, 0) if allow_infinite else F.lit(""),
    })
    staged = staged.withColumn(num, _number_from_literal(F.col(lit)))
    staged = staged.withColumn(out, _decimal_result(F.col(num), F.col(inf), allow_infinite))
    return staged.drop(lit, inf, num)


def add_iso_instant(df: DataFrame, src: str, out: str) -> DataFrame:
    """``df`` plus column ``out`` = :func:`parse_iso_instant` of ``src``, one regex pass."""
    parts = f"_{out}_parts"
    staged = df.withColumn(parts, _iso_parts(F.col(src)))
    staged = staged.withColumn(
        out,
        F.when(
            (F.size(F.col(parts)) == 4) & ~F.col(src).contains(_SEP),
            F.try_to_timestamp(_iso_canonical(F.col(parts))),
        ),
    )
    return staged.drop(parts)


def add_compact_date(df: DataFrame, src: str, out: str) -> DataFrame:
    """``df`` plus column ``out`` = :func:`parse_compact_date` of ``src``."""
    return df.withColumn(out, parse_compact_date(src))


def add_interval_end(df: DataFrame, start: str, seconds: str, out: str) -> DataFrame:
    """``df`` plus column ``out`` = ``start`` + ``seconds`` (see :func:`add_seconds`)."""
    return df.withColumn(out, add_seconds(start, seconds))
