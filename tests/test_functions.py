"""Column functions: parsing, cleaning, tokenizing and number printing."""

from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql import functions as F

from linetally.functions.parse import exact_whole_amount, is_number_literal, strict_long, whole_amount
from linetally.functions.render import java_double_text
from linetally.functions.text import (
    clean_ordered,
    clean_single_pass,
    cleaned_words,
    single_pass_words,
    split_keep_empty,
    tokenizer_words,
    unicode_words,
)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


CLEANING = [
    # raw word, ordered cleaner, single-pass cleaner
    ("king's", "k", "k"),
    ("singing", "s", "s"),
    ("SINGING", "singing", "singing"),
    ("Edited", "edit", "edit"),
    ('"Kindness!"', "kind", "kind"),
    ("one--two", "onetwo", "onetwo"),
    ("--", "", ""),
    ("ÉTÉ", "été", "été"),
    ("e.d", "ed", "ed"),
    ("e-d", "", "ed"),
    ("re-do", "ro", "redo"),
    ("$5.00", "500", "$500"),
    ("[a/b]#*", "ab", "[a/b]#*"),
]


def test_cleaners(spark):
    df = one_col(spark, [c[0] for c in CLEANING])
    got = {r.x: (r.o, r.s) for r in df.select("x", clean_ordered("x").alias("o"), clean_single_pass("x").alias("s")).collect()}
    for raw, ordered, single in CLEANING:
        assert got[raw] == (ordered, single), raw


def test_strict_integers(spark):
    cases = {"+7": 7, "-7": -7, "1532": 1532, " 7": None, "7.0": None, "": None, "n/a": None, "7\r": None, "12 ": None}
    df = one_col(spark, list(cases))
    got = {r.x: r.v for r in df.select("x", strict_long("x").alias("v")).collect()}
    assert got == cases


def test_whole_amounts(spark):
    cases = {
        "1600.0000": 1600, "10.9": 10, "0.9": 0, "-2.7": -2, "16777217": 16777216, "1e3": 1000,
        "0.99999999": 1, "NaN": 0, "-NaN": 0, "3e9": 2147483647, "-3e9": -2147483648,
        "Infinity": 2147483647, "-Infinity": -2147483648, " 12.5 ": 12, "2.5f": 2, "7D": 7,
        ".5": 0, "5.": 5, "n/a": None, "": None, "0x10": None, "1,200": None, "inf": None,
    }
    df = one_col(spark, list(cases))
    got = {r.x: r.v for r in df.select("x", whole_amount("x").alias("v")).collect()}
    assert got == cases


def test_exact_amounts_skip_single_precision(spark):
    cases = {"16777217": 16777217, "0.99999999": 0, "2.99999999999999999999999": 2, "1e3": 1000,
             "-2.5e0": -2, "99999999999999999999999": 2147483647, "NaN": 0}
    df = one_col(spark, list(cases))
    got = {r.x: r.v for r in df.select("x", exact_whole_amount("x").alias("v")).collect()}
    assert got == cases


def test_hexadecimal_amounts(spark):
    cases = {
        "0x1p3": (8, 8), "0x1.8p3": (12, 12), "-0X.FP4f": (-15, -15), "0x0p99": (0, 0), "0x1p-1": (0, 0), "-0x5p-1D": (-2, -2),
        "0x1000001p0": (16777216, 16777217), "0x1000003p0": (16777220, 16777219), "0x00001000001.000000000000001p0": (16777218, 16777217),
        "0x1p31": (2147483647, 2147483647), "-0x1p9999": (-2147483648, -2147483648), "0x1p-99999999999999999999": (0, 0),
        "0x1p99999999999999999999": (2147483647, 2147483647), "0x" + "0" * 30 + "7" + "0" * 20 + "p-80": (7, 7),
    }
    df = one_col(spark, list(cases))
    got = {r.x: (r.v, r.w) for r in df.select("x", whole_amount("x").alias("v"), exact_whole_amount("x").alias("w")).collect()}
    assert got == cases


def test_number_grammar(spark):
    ok = ["1", "+1.", "-.5", "1e5", "1E-5", "1.5d", "NaN", "+Infinity", "\t3\x01", "0x1p3", "-0X.8P-2f", "0xfD.p+1d"]
    bad = ["", ".", "e5", "1e", "1.5x", "nan", "inf", "0x1", "0x.p3", "0x1p", "0x1p3.0", "0xgp1", "1 2"]
    df = one_col(spark, ok + bad)
    got = {r.x: r.v for r in df.select("x", is_number_literal("x").alias("v")).collect()}
    assert all(got[v] for v in ok) and not any(got[v] for v in bad)


def test_tokenizers_and_empty_words(spark):
    lines = ["", "   ", "  a b ", "a b　c", "x\u0085y", "a\x0bb", "\tz\f"]
    df = one_col(spark, lines)
    rows = df.select(
        "x",
        split_keep_empty("x").alias("k"),
        unicode_words("x").alias("u"),
        tokenizer_words("x").alias("t"),
    ).collect()
    got = {r.x: (r.k, r.u, r.t) for r in rows}
    assert got[""] == ([""], [], [])
    assert got["   "] == ([], [], [])
    assert got["  a b "] == (["", "a", "b"], ["a", "b"], ["a", "b"])
    assert got["a b　c"] == (["a b　c"], ["a", "b", "c"], ["a b　c"])
    assert got["x\u0085y"] == (["x\u0085y"], ["x", "y"], ["x\u0085y"])
    assert got["a\x0bb"] == (["a", "b"], ["a", "b"], ["a\x0bb"])
    assert got["\tz\f"] == (["", "z"], ["z"], ["z"])


def test_line_level_cleaning_equals_word_level(spark):
    """No removal holds white space, so cleaning a line then splitting is per-word cleaning."""
    lines = ["The cat's hat.", "  re-do e-d --  $5.00", "SINGING　singing", ""]
    df = one_col(spark, lines)
    per_word = F.filter(F.transform(unicode_words("x"), lambda w: clean_ordered(w)), lambda w: w != "")
    rows = df.select(cleaned_words("x").alias("a"), per_word.alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_single_pass_words_keep_empty(spark):
    df = one_col(spark, ["", "  the cat", "--", "The end.  "])
    got = [r.w for r in df.select(single_pass_words("x").alias("w")).collect()]
    assert got == [[""], ["", "the", "cat"], [""], ["the", "end"]]


def _shortest_java(x: float) -> str:
    """Brute force: fewest digits that round-trip, in Java's layout."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign = "-" if x < 0 else ""
    ax = abs(x)
    for p in range(1, 18):
        s = f"{ax:.{p - 1}e}"
        if float(s) == ax:
            break
    mant, exp = s.split("e")
    digits = mant.replace(".", "").rstrip("0") or "0"
    e = int(exp)
    if 1e-3 <= ax < 1e7:
        if e >= 0:
            whole = digits[: e + 1].ljust(e + 1, "0")
            frac = digits[e + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-e - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e}"


def test_java_double_text(spark):
    rnd = random.Random(7)
    values = [140.0, 15241.35, 1.5e7, 1e-4, 2.82879384806159e17, 0.001, 9999999.0, 1e7, -3.25, 0.0, -0.0,
              1 / 3, 5e-324, 1.7976931348623157e308, 123456.789, 100.0, 1e21, 0.1 + 0.2]
    values += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(62)))[0] for _ in range(200)]
    values += [rnd.uniform(-1e8, 1e8) for _ in range(200)]
    df = one_col(spark, values, "double")
    rows = df.select("x", java_double_text("x").alias("t")).collect()
    for r in rows:
        assert r.t == _shortest_java(r.x), r.x


@pytest.mark.parametrize("value,text", [(None, None), (float("nan"), "NaN"), (float("inf"), "Infinity")])
def test_java_double_text_specials(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(java_double_text("x").alias("t")).first().t == text


@pytest.mark.parametrize(
    "text, whole",
    [
        ("9.9999999999999999999e-1", 0),
        ("16777216.9999999999999999999e0", 16777216),
        ("-1.29e1", -12),
        ("0.00123e5", 123),
        ("12e2", 1200),
        (".5e1", 5),
        ("0e999999999999", 0),
        ("7e-999999999999999999999", 0),
        ("1e500", 2147483647),
    ],
)
def test_exact_amounts_are_cut_on_their_text(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(exact_whole_amount(F.col("t")).alias("v")).first()
    assert row.v == whole
