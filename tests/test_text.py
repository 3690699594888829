"""Text functions: cleaning, ids from URLs, labels, records and methods."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ringside.functions.text import clean_text, id_from_url, label_to_key, recode_method, split_record, strip_label


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_text_steps(spark):
    values = [
        "  two \n  words ",
        "( a )",
        "\"'x'\"",
        None,
        "",
        "a  b　c",
        "zero​width",
        "\t\x1cend\x85",
        "O'Neil",
    ]
    want = ["two words", " a ", "x", "", "", "a b c", "zero​width", "end", "O'Neil"]
    assert one_column(spark, values, clean_text) == want


def test_clean_text_matches_python_split(spark):
    samples = ["a   b", "  x y ", "ḱ é", "(1)  (2)", "'\"q\"'"]

    def python_clean(s):
        s = " ".join(s.split())
        s = s.replace("(", "").replace(")", "")
        return s.strip('"').strip("'")

    assert one_column(spark, samples, clean_text) == [python_clean(s) for s in samples]


def test_id_from_url(spark):
    values = ["http://h/a?x=1#t", "http://h/a/b//", "///", "plain", "", None, "http://h/Case/"]
    want = ["a?x=1#t", "b", "", "plain", None, None, "Case"]
    assert one_column(spark, values, id_from_url) == want


def test_label_to_key(spark):
    values = ["Str. Acc.:", "  TD   Avg.: ", "Reach (in):", ":", " "]
    assert one_column(spark, values, label_to_key) == ["str. acc.", "td avg.", "reach in", "", ""]


def test_recode_method_only_exact_other(spark):
    values = ["Other", "other", "Other ", "KO/TKO", None, "DRAW"]
    once = one_column(spark, values, recode_method)
    assert once == ["DRAW", "other", "Other ", "KO/TKO", None, "DRAW"]
    assert one_column(spark, once, recode_method) == once


@pytest.mark.parametrize(
    "record, want",
    [
        ("Record: 6-1-0 (1 NC)", ("6", "1", "0", "1", None)),
        ("Record: 12-3-1", ("12", "3", "1", "0", None)),
        ("  Record:  2-0-0  ", ("2", "0", "0", "0", None)),
        ("Record: 6-1", (None, None, None, None, "bad record")),
        ("Record: 1-2-3-4", (None, None, None, None, "bad record")),
        (None, (None, None, None, None, "bad record")),
        ("Record: x-y-z", ("x", "y", "z", "0", None)),
    ],
)
def test_split_record(spark, record, want):
    df = spark.createDataFrame([(record,)], "r string")
    got = df.select(split_record("r").alias("s")).select("s.*").first()
    assert tuple(got) == want


def test_strip_label_is_literal_then_cleaned(spark):
    df = spark.createDataFrame(
        [("Location: Oslo Location:",), ("Location (x): here",), ("no label",), ("a.b Location:",)], "t string"
    )
    got = [r[0] for r in df.select(strip_label("t", "Location:")).collect()]
    assert got == ["Oslo", "Location x: here", "no label", "a.b"]
    dotted = spark.createDataFrame([("a.b x",)], "t string").select(strip_label("t", "a.b")).first()[0]
    assert dotted == "x"


def test_typed_values(spark):
    from ringside.functions.text import decimal_number, height_inches, leading_number, month_day_year, whole_number

    rows = [("6", "5' 11", "155 lbs.", "3.0", "47%", "Jan 08, 1990"),
            ("--", '6\' 0"', "--", "3.45", "--", "September 01, 1985"),
            (" 12 ", "5'11", "205 lbs", "x", "100%", "Sep 31, 1985"),
            (None, "tall", None, None, "4.5%", None)]
    df = spark.createDataFrame(rows, "n string, h string, w string, r string, p string, d string")
    got = df.select(
        whole_number("n"), height_inches("h"), leading_number("w", r"^(\d+) *lbs\.?$"),
        decimal_number("r"), leading_number("p", r"^(\d+)%$"), month_day_year("d"),
    ).collect()
    import datetime as dt

    assert [tuple(r) for r in got] == [
        (6, 71, 155, 3.0, 47, dt.date(1990, 1, 8)),
        (None, 72, None, 3.45, None, dt.date(1985, 9, 1)),
        (12, 71, 205, None, 100, None),
        (None, None, None, None, None, None),
    ]
