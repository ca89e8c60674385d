"""Rendering values and result lines as text.

``java_double_text`` writes a double the way Java prints it, but always
with the fewest digits that read back as the same double (Java 17's own
printing sometimes adds digits).  It is a column expression: it tries each
precision from 1 to 17 significant digits with ``format_string`` and keeps
the first one that parses back to the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOUBLE_DIGITS = 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shortest_scientific(x: Column) -> Column:
    """``d.ddde±XX`` text with the fewest significant digits that round-trip."""
    result = F.format_string(f"%.{MAX_DOUBLE_DIGITS - 1}e", x)
    for digits in range(MAX_DOUBLE_DIGITS - 1, 0, -1):
        candidate = F.format_string(f"%.{digits - 1}e", x)
        result = F.when(candidate.try_cast("double") == x, candidate).otherwise(result)
    return result


def java_double_text(value) -> Column:
    """Shortest round-trip text of a double in Java's layout.

    Plain notation with at least one digit after the point when
    0.001 <= |x| < 10^7 (``140.0``, ``15241.35``), otherwise one digit,
    point, digits, ``E`` and the exponent (``1.5E7``, ``1.0E-4``).  Null
    stays null; NaN and infinities print as Java prints them.
    """
    x = _col(value).cast("double")
    # Bind each intermediate once (a one-element array and ``transform``),
    # so the 17-way precision search is not copied into every use.
    return F.element_at(
        F.transform(F.array(x), lambda v: F.element_at(
            F.transform(F.array(_shortest_scientific(F.abs(v))), lambda sci: _layout(v, sci)), 1)),
        1,
    )


def _layout(x: Column, sci: Column) -> Column:
    """Java's layout for ``x`` given its shortest scientific text ``sci``."""
    ax = F.abs(x)
    lead = F.regexp_extract(sci, r"^([0-9])", 1)
    rest = F.regexp_replace(F.regexp_extract(sci, r"^[0-9]\.?([0-9]*)e", 1), "0+$", "")
    digits = F.concat(lead, rest)
    n = F.length(digits)
    exp = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    # Plain layout: the point goes after exp + 1 digits.
    int_part = F.when(exp >= 0, F.rpad(F.substring(digits, F.lit(1), exp + 1), exp + 1, "0")).otherwise(
        F.lit("0")
    )
    frac_part = F.when(
        exp >= 0,
        F.when(n > exp + 1, F.substring(digits, exp + 2, n - exp - 1)).otherwise(F.lit("0")),
    ).otherwise(F.concat(F.repeat(F.lit("0"), -exp - 1), digits))
    plain = F.concat(int_part, F.lit("."), frac_part)
    scientific = F.concat(
        lead,
        F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E"),
        exp.cast("string"),
    )
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.when(x == 0, F.lit("0.0")).when((ax >= 1e-3) & (ax < 1e7), plain).otherwise(scientific)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .otherwise(F.concat(sign, body))
    )


def tab_line(keys, value) -> Column:
    """``key<TAB>value``; a two-part key is joined by one space."""
    key_cols = [_col(k) for k in keys]
    key = key_cols[0] if len(key_cols) == 1 else F.concat_ws(" ", *key_cols)
    return F.concat(key, F.lit("\t"), _col(value).cast("string"))


def tuple_line(first, second) -> Column:
    """``(first,second)``, each part rendered as text."""
    return F.concat(F.lit("("), _col(first).cast("string"), F.lit(","), _col(second).cast("string"), F.lit(")"))
