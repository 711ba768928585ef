"""Parsing of business times and dates, case folding, and statement text helpers."""

import datetime

from pyspark.sql import functions as F

from tidemark.functions.text import leading_keyword, mask_quoted, parse_date, parse_timevar, simple_lower


def test_timevar_forms(spark):
    cases = {
        "2026-01-02 03:04:05.678": (datetime.datetime(2026, 1, 2, 3, 4, 5, 678000), "space"),
        "2026-01-02-03:04:05": (datetime.datetime(2026, 1, 2, 3, 4, 5), "hyphen"),
        "2026-01-02:03:04:05.123456": (datetime.datetime(2026, 1, 2, 3, 4, 5, 123456), "colon"),
        "2026-02-30 01:00:00": (None, None),
        "2026-01-01 24:00:00": (None, None),
        "2026-01-01 00:00:60": (None, None),
        "0000-01-01 00:00:00": (None, None),
        " 2026-01-01 00:00:00": (None, None),
        "2026-01-01 00:00:00.1234567": (None, None),
        "2026-01-01 00:00:00\n": (None, None),
        "n/a": (None, None),
        "": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "timevar string")
    parsed, sep = parse_timevar("timevar")
    got = {r[0]: (r[1], r[2]) for r in df.select("timevar", parsed, sep).collect()}
    assert got == cases


def test_dates(spark):
    cases = {"2024-02-29": datetime.date(2024, 2, 29), "1900-02-29": None, "2026-02-30": None,
             "0000-00-00": None, "0000-01-01": None, "0001-01-01": datetime.date(1, 1, 1), "2026-1-01": None, "2026-01-01\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    assert {r[0]: r[1] for r in df.select("d", parse_date("d")).collect()} == cases


def test_simple_lower_case(spark):
    df = spark.createDataFrame([("İSTANBUL",), ("ΟΔΟΣ",), ("Straße",), ("STRASSE",)], "s string")
    got = [r[0] for r in df.select(simple_lower(F.col("s"))).collect()]
    assert got == ["istanbul", "οδοσ", "straße", "strasse"]


def test_mask_and_keyword(spark):
    df = spark.createDataFrame([('Table "a" and "b c" missing', "  select 1"), (None, ""), ('no quotes', "\n\tINSERT x")],
                               "e string, t string")
    got = [tuple(r) for r in df.select(mask_quoted(F.col("e")), leading_keyword(F.col("t"))).collect()]
    assert got == [('Table "?" and "?" missing', "SELECT"), (None, ""), ("no quotes", "INSERT")]


def test_a_sequence_with_a_line_break_is_rejected(spark):
    from tidemark.operators.validate import reject_reason
    df = spark.createDataFrame([("k", "I", "1" * 20), ("k", "I", "1" * 20 + "\n")], "Identificator string, op string, transact_id string")
    assert [r[0] for r in df.select(reject_reason()).collect()] == [None, "bad_sequence"]
