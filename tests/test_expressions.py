"""Column expressions: SQL-standard rounding, NULL handling, dates and privileges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import expressions as X


def test_completed_years_counts_whole_years(spark):
    rows = [
        (dt.date(2020, 2, 29), dt.date(2021, 2, 28), 0),
        (dt.date(2020, 2, 29), dt.date(2021, 3, 1), 1),
        (dt.date(2019, 7, 1), dt.date(2026, 7, 1), 7),
        (dt.date(2019, 7, 2), dt.date(2026, 7, 1), 6),
        (dt.date(2027, 7, 2), dt.date(2026, 7, 1), -1),
        (None, dt.date(2026, 7, 1), None),
    ]
    df = spark.createDataFrame(rows, "start date, stop date, want int")
    got = df.select(X.completed_years("start", "stop").alias("y"), "want").collect()
    assert [r.y for r in got] == [r.want for r in got]


def test_scaled_rounds_half_away_from_zero_in_exact_decimals(spark):
    df = spark.createDataFrame(
        [(Decimal("50000.05"),), (Decimal("-50000.05"),), (None,), (Decimal("0.45"),)], "s decimal(10,2)"
    )
    got = [r[0] for r in df.select(X.scaled("s", "1.10", 0, "decimal(10,2)")).collect()]
    assert got == [Decimal("55000.00"), Decimal("-55000.00"), None, Decimal("0.00")]


def test_format_text_prints_null_as_empty(spark):
    df = spark.createDataFrame([("a", None), (None, "b")], "x string, y string")
    got = [r[0] for r in df.select(X.format_text("%s|%s", "x", "y")).collect()]
    assert got == ["a|", "|b"]


def test_full_name_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([(" Ana", "Ruiz"), ("Bo", None)], "first_name string, last_name string")
    assert [r[0] for r in df.select(X.full_name()).collect()] == [" Ana Ruiz", None]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(X.week_start("d")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def test_privilege_list_splits_trims_and_expands_all(spark):
    df = spark.createDataFrame([("select, Insert",), ("ALL",), ("all,select",)], "p string")
    got = [sorted(r[0]) for r in df.select(X.privilege_list("p")).collect()]
    assert got == [["INSERT", "SELECT"], sorted(X.TABLE_PRIVILEGES), sorted(X.TABLE_PRIVILEGES)]


def test_hit_treats_unknown_as_false(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    assert [r[0] for r in df.select(X.hit(F.col("x") > 0)).collect()] == [True, False]


def test_to_int_rounds_instead_of_truncating(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),), (Decimal("2.49"),), (None,)], "x decimal(5,2)")
    assert [r[0] for r in df.select(X.to_int("x")).collect()] == [3, -3, 2, None]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (6, 3), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(X.int_div("a", "b")).collect()] == [3, -3, -3, 2, None]
