"""Character classes, word lists and formats the jobs agree on.

Everything here is a plain value so that the Spark expressions in this
package and the DuckDB test SQL can share it.  Classes are written with
``\\x{..}`` escapes, which both Java regular expressions (Spark) and RE2
(DuckDB) accept.
"""

# White space of Python's str.split(): U+0009-000D, U+001C-001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_SPACE = (
    r"\x{9}-\x{D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Delimiters of java.util.StringTokenizer: space, tab, LF, CR, FF.
TOKENIZER_SPACE = r"\x{20}\x{9}\x{A}\x{D}\x{C}"

# Java's regex \s: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"\x{20}\x{9}\x{A}\x{B}\x{C}\x{D}"

# Strings deleted from every word by the preprocessing cleaner, one after
# another, each step acting on the result of the previous one.
ORDERED_REMOVALS = (
    "'s", "--", "-", "'", "ly", "ed", "ing", "ness",
    "(", ")", "_", ";", "?", "!", ",", ":", "#", "*", '"', "/", ".", "[", "]", "$",
)

# Alternatives deleted by the single-pass cleaner, tried in this order at
# each position of one left-to-right scan; double quotes go afterwards.
SINGLE_PASS_ALTERNATIVES = (
    "'s", "'", "ly", "ing", "ness", "ed", "--", "-",
    ",", ";", "_", "(", ")", "!", "?", ".", ":",
)

# Header line of a polling-station result file.
POLL_HEADER = (
    "district,commission,station,voters,ballots_issued,ballots_cast,"
    "list_a,list_b,list_c"
)

# Header line of a tax-return summary file.
TAX_HEADER = "statefips,state,zipcode,agi_stub,amount,n_returns,n_dependents"

# A strict integer: optional sign and digits, nothing else.
STRICT_INT = r"^[+-]?[0-9]+$"

# Java's Float.parseFloat grammar: an optional sign, then NaN, Infinity, or a
# number with an optional f/F/d/D suffix.  A number is digits with an optional
# point and exponent, or 0x, hexadecimal digits with an optional point, and a
# binary exponent after p.
NUMBER_LITERAL = (
    r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)

# Characters up to U+0020, which Java's String.trim removes at both ends.
JAVA_TRIM = r"\x{0}-\x{20}"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def single_pass_pattern(alternatives=SINGLE_PASS_ALTERNATIVES) -> str:
    """One regex alternation that deletes the given strings in one scan."""
    special = set(r"\.^$|?*+()[]{}")
    escaped = ["".join("\\" + ch if ch in special else ch for ch in alt) for alt in alternatives]
    return "|".join(escaped)


def anchored(pattern: str) -> str:
    """Anchor ``^...$`` at the very ends of the text (\\A, \\z).

    Java's ``$`` also matches before a final line terminator, so a field
    ending in CR would pass a plain ``^...$`` test.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$"):
        body = body[:-1]
    return r"\A(?:" + body + r")\z"
