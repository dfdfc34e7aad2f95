"""Scalar column expressions used across the jobs.

Everything here is a composition of Spark built-in functions, so it stays
inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (spaces, tabs, no-break spaces, ...).
# Java's (?U) flag makes \s follow the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|(?U)\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends, keeping inner spaces."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_ticker(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case; an empty result becomes null."""
    t = F.upper(utrim(c))
    return F.when(t != "", t)


def clean_side(c: Column | str) -> Column:
    """Trade side trimmed and upper-cased (``' buy '`` becomes ``'BUY'``)."""
    return F.upper(utrim(c))


def decode_utf8_lenient(c: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping every invalid byte sequence.

    ``make_valid_utf8`` marks each invalid sequence with U+FFFD, which is then
    removed.  A U+FFFD that the text itself holds stays: meanwhile the
    noncharacter U+10FFFE stands for it.
    """
    own, stand_in = F.lit("\ufffd"), F.lit("\U0010fffe")
    marked = F.make_valid_utf8(F.replace(col_(c).cast("string"), own, stand_in))
    return F.replace(F.replace(marked, own, F.lit("")), stand_in, own)


def half_up_mean(amount_units: str, quantity: str, scale: int = 4) -> Column:
    """Exact quantity-weighted mean rounded half away from zero.

    ``amount_units`` names the integer sum of price x quantity in units of
    10^-scale, ``quantity`` the summed quantity (both columns in scope).
    Integral division avoids the double rounding that a decimal division
    followed by ``round`` would make.
    """
    a = f"CAST({amount_units} AS DECIMAL(38,0))"
    q = f"CAST({quantity} AS DECIMAL(38,0))"
    units = F.expr(f"(2 * abs({a}) + {q}) div (2 * {q})")
    signed = F.when(F.expr(a) < 0, -units).otherwise(units)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale).cast("decimal(38,0)")).cast(f"decimal(15,{scale})")


def round_half_up_double(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero through its exact decimal value.

    NaN, null and numbers too large for the result give null.
    """
    v = col_(c)
    return F.when(v.isNull() | F.isnan(v), F.lit(None)).otherwise(
        F.round(v.try_cast("decimal(38,18)"), scale)).try_cast(f"decimal(15,{scale})")
