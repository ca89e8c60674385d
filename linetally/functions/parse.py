"""Column expressions that turn raw CSV text into typed values.

All of them stay inside Spark's JVM (built-in functions only), so they run
in whole-stage code generation and never send rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.patterns import (
    INT32_MAX,
    INT32_MIN,
    JAVA_TRIM,
    NUMBER_LITERAL,
    STRICT_INT,
    anchored,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(value) -> Column:
    """Split a line at every comma, quotes not honoured, empty fields kept."""
    return F.split(_col(value), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(index + 1))


def is_strict_int(text) -> Column:
    """True when the text is an optional sign and digits, nothing else."""
    return _col(text).rlike(anchored(STRICT_INT))


def strict_long(text) -> Column:
    """The text as a 64-bit integer when it is a strict integer, else null."""
    t = _col(text)
    return F.when(is_strict_int(t), t.try_cast("long"))


def java_trim(text) -> Column:
    """Remove characters up to U+0020 at both ends, as Java's trim does."""
    return F.regexp_replace(_col(text), rf"\A[{JAVA_TRIM}]+|[{JAVA_TRIM}]+\z", "")


def is_number_literal(text) -> Column:
    """True when the trimmed text is a number Java's Float.parseFloat reads.

    Accepted: optional sign, digits with an optional point, optional
    exponent, optional f/F/d/D suffix; the same in hexadecimal with a binary
    exponent (``0x1.8p3`` is 12); or a signed NaN or Infinity.
    """
    return java_trim(text).rlike(anchored(NUMBER_LITERAL))


def _clamp_int32(value: Column) -> Column:
    return (
        F.when(value >= F.lit(INT32_MAX), F.lit(INT32_MAX).cast("long"))
        .when(value <= F.lit(INT32_MIN), F.lit(INT32_MIN).cast("long"))
    )


def _is_hexadecimal(literal: Column) -> Column:
    return literal.contains("x") | literal.contains("X")


def hexadecimal_value(literal: Column) -> Column:
    """The value of an accepted hexadecimal literal, as a double.

    The first 13 digits fill 52 bits; one more bit tells whether anything follows
    them, which is enough for cutting or rounding to single precision without error.
    """
    whole, fraction, exponent = (
        F.regexp_extract(literal, r"0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)", g) for g in (1, 2, 3)
    )
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    rest = F.substr(digits, F.lit(14))
    head = F.conv(F.concat(F.lit("0"), F.substr(digits, F.lit(1), F.lit(13))), 16, 10).cast("double")
    bits = head * 2 + F.when(rest.rlike("[^0]"), 1).otherwise(0)
    far = F.when(exponent.startswith("-"), F.lit(-(1 << 40))).otherwise(F.lit(1 << 40))
    power = F.coalesce(exponent.try_cast("long"), far) - 4 * F.length(fraction) + 4 * F.length(rest) - 1
    sign = F.when(literal.startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(bits == 0, F.lit(0.0)).otherwise(sign * bits * F.pow(F.lit(2.0), power.cast("double")))


def literal_value(trimmed, kind: str = "double") -> Column:
    """The trimmed literal as the nearest ``float`` or ``double`` (null if unreadable)."""
    t = _col(trimmed)
    number = F.regexp_replace(t, "[fFdD]$", "").try_cast(kind)
    return F.when(_is_hexadecimal(t), hexadecimal_value(t).cast(kind)).otherwise(number)


def single_precision_value(trimmed) -> Column:
    """The trimmed literal rounded to the nearest float, as a double (null if unreadable)."""
    return literal_value(trimmed, "float").cast("double")


def whole_from_single(trimmed, value) -> Column:
    """Cut a single-precision value toward zero into the 32-bit range; NaN gives 0.

    ``trimmed`` is the accepted literal, ``value`` its
    :func:`single_precision_value`; pass both as column references so the
    parse runs once.
    """
    t, v = _col(trimmed), _col(value)
    return F.when(t.contains("NaN"), F.lit(0).cast("long")).otherwise(_clamp_int32(v).otherwise(v.cast("long")))


def whole_amount(text) -> Column:
    """A tax amount the way the tax jobs read it.

    The literal is rounded to the nearest single-precision float, then cut
    toward zero to a 32-bit integer: NaN gives 0 and values beyond the range
    clamp to its ends.  Null when the text is not a number.
    """
    t = java_trim(text)
    return F.when(t.rlike(anchored(NUMBER_LITERAL)), whole_from_single(t, single_precision_value(t)))


def exact_cut(trimmed) -> Column:
    """The accepted literal's value cut toward zero, as a decimal; no rounding.

    Both plain and exponent forms are cut on their text: the digits before
    the point, once the exponent has moved it.  Null for NaN, Infinity and
    values of more than 38 digits.  Hexadecimal values beyond 10^15, far above
    any whole amount, are given as 10^15.
    """
    literal = _col(trimmed)
    number = F.regexp_replace(literal, "[fFdD]$", "")
    hexadecimal = F.greatest(F.least(hexadecimal_value(literal), F.lit(1e15)), F.lit(-1e15)).cast("long").cast("decimal(38,0)")
    int_digits = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    plain = F.concat(sign, F.when(int_digits == "", F.lit("0")).otherwise(int_digits)).try_cast("decimal(38,0)")
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1)
    digits = F.concat(int_digits, F.regexp_extract(number, r"\.([0-9]*)", 1))
    # where the point ends up among the digits; no accepted amount needs more than a few hundred
    point = F.length(int_digits) + F.coalesce(exponent.try_cast("long"), F.when(exponent.startswith("-"), F.lit(-1000)).otherwise(F.lit(1000)))
    near = F.greatest(F.least(point, F.lit(400)), F.lit(0)).cast("int")
    moved = F.concat(sign, F.rpad(F.substr(digits, F.lit(1), near), near, F.lit("0"))).try_cast("decimal(38,0)")
    shifted = F.when((point <= 0) | ~digits.rlike("[1-9]"), F.lit(0).cast("decimal(38,0)")).when(point <= 400, moved)
    return (
        F.when(number.rlike("NaN|Infinity"), F.lit(None).cast("decimal(38,0)"))
        .when(_is_hexadecimal(literal), hexadecimal)
        .when(number.rlike("[eE]"), shifted)
        .otherwise(plain)
    )


def whole_from_exact(trimmed, cut) -> Column:
    """Clamp an exact cut to the 32-bit range; NaN gives 0, huge values clamp by sign."""
    t, c = _col(trimmed), _col(cut)
    as_double = literal_value(t)
    return (
        F.when(t.contains("NaN"), F.lit(0).cast("long"))
        .when(c.isNull(), _clamp_int32(as_double))
        .otherwise(_clamp_int32(c).otherwise(c.cast("long")))
    )


def exact_whole_amount(text) -> Column:
    """The written decimal value cut toward zero, without single precision.

    NaN gives 0 and the result is clamped to the 32-bit signed range, like
    :func:`whole_amount`.
    """
    t = java_trim(text)
    return F.when(t.rlike(anchored(NUMBER_LITERAL)), whole_from_exact(t, exact_cut(t)))
