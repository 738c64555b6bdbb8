"""Buyers, cohorts, baskets, budgets and whole amounts against independent results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from quarry.plans import buyers, maintenance, trends
from quarry.sources.catalog import Workspace
from quarry.sources.tables import TABLE_SCHEMAS, read_table
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("name", ["customer_cohorts", "products_bought_together"])
def test_query_matches_sql(spark, small_dir, name):
    assert_same_rows(getattr(buyers, name)(spark, small_dir), getattr(buyers, name.upper() + "_SQL"), small_dir)


EXACT_BUYERS = """
WITH b AS (SELECT DISTINCT product_id, customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders JOIN order_details USING (order_id)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL),
m AS (SELECT DISTINCT product_id, month FROM b)
SELECT m.product_id, m.month, count(DISTINCT b.customer_id) FROM m JOIN b ON b.product_id = m.product_id
 AND b.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY ALL
"""


def test_buyers_from_summaries_that_grow(spark, small_dir):
    orders, lines = read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "order_details")
    ws = Workspace.fresh(spark, "t_buyers")
    buyers.store_summaries(ws)
    late = "order_date >= DATE'2025-06-15'"
    buyers.add_to_summaries(ws, buyers.summarize_buyers(orders.where(f"NOT {late}"), lines))
    files = lambda: {f for f in spark.table(ws.qualified(ws.stored(buyers.SUMMARY))).inputFiles() if "month=2025-0" not in f.replace("month=2025-05", "")}
    untouched = {f for f in files() if "month=2024" in f}
    buyers.add_to_summaries(ws, buyers.summarize_buyers(orders.where(late), lines))
    assert untouched and untouched <= files()
    got = {(r.product_id, r.month): r.approx_buyers for r in buyers.buyers_past_year_in(ws).collect()}
    exact = {(p, m): n for p, m, n in duck(small_dir).execute(EXACT_BUYERS).fetchall()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    year = {r.product_id: r.approx_buyers for r in buyers.buyers_between(ws, dt.date(2024, 2, 1), dt.date(2025, 1, 31)).collect()}
    assert all(abs(n - exact[p, dt.date(2025, 1, 1)]) <= 0.05 * n for p, n in year.items() if (p, dt.date(2025, 1, 1)) in exact)


def forecast(project, bookings, rate=50):
    """Month by month, as one would count on paper."""
    pid, budget, start, end = project
    index = lambda d: d.year * 12 + d.month - 1
    period = range(index(start), index(end) + 1) if start and end and end >= start else range(0)
    hours = {}
    for day, n in bookings:
        hours[index(day)] = hours.get(index(day), 0) + (n or 0)
    months, total, out = sorted(set(period) | set(hours)), sum(hours.values()), None
    if budget is not None:
        so_far = 0
        for m in months:
            so_far += hours.get(m, 0)
            if out is None and so_far * rate >= budget:
                out = m
        if out is None and total > 0:
            out, mean = max(hours), Fraction(total) / (max(hours) - min(hours) + 1)
            total = Fraction(total)
            while total * rate < budget:
                total += mean
                out += 1
    first = lambda m: None if m is None or m >= 120_000 else dt.date(m // 12, m % 12 + 1, 1)
    even = lambda m: None if budget is None or not period else float(budget) / rate / len(period) if m in period else 0.0
    return [(pid, first(m), hours.get(m, 0), even(m), first(out)) for m in months]


def test_budget_forecast(spark):
    draw = random.Random(4)
    day = lambda: draw.choice([None, *[dt.date(2024, draw.randint(1, 12), draw.randint(1, 28)) for _ in range(4)]])
    plans = [(p, draw.choice([None, Decimal(0), Decimal(1000), Decimal(64000), Decimal(5000)]), day(), day()) for p in range(40)]
    booked = [(draw.randrange(45), day(), draw.choice([None, Decimal(8), Decimal("-2"), Decimal(16), Decimal(32)])) for _ in range(120)]
    booked = [b for b in dict.fromkeys(booked) if b[1]]
    projects = spark.createDataFrame([(p, "x", 1, b, None, s, e, None) for p, b, s, e in plans] * 2, TABLE_SCHEMAS["projects"])
    assignments = spark.createDataFrame([(1, p, h, d, None) for p, d, h in booked] * 2, TABLE_SCHEMAS["assignments"])
    want = [row for plan in plans for row in forecast(plan, [(d, h) for p, d, h in booked if p == plan[0]])]
    key = lambda rows: sorted((p, m, float(h), None if e is None else round(e, 6), o) for p, m, h, e, o in rows)
    assert key(tuple(r) for r in trends.budget_forecast_frame(projects, assignments).collect()) == key(want)


def test_whole_amounts(spark):
    ws = Workspace.fresh(spark, "t_whole")
    values = ["50000.50", "-0.50", "0.49", None, "7.00", "50000.50"]
    ws.write("t", spark.createDataFrame([(i, v and Decimal(v), Decimal("3000000000.00")) for i, v in enumerate(values)],
                                        "id int, pay decimal(12,2), big decimal(12,2)"))
    whole = [v and Decimal(v).quantize(Decimal(1), ROUND_HALF_UP) for v in values]
    total = lambda vs: sum(Decimal(v) for v in vs if v is not None)
    assert tuple(maintenance.convert_to_whole(ws, "t", "pay").first()) == ("t", "pay", 4, 0, total(values), total(whole), True)
    assert tuple(maintenance.convert_to_whole(ws, "t", "big").first())[2:4] == (0, 6)
    assert ws.column_types("t") == {"id": "int", "pay": "int", "big": "decimal(12,2)"}
    assert [r.pay for r in ws.table("t").orderBy("id").collect()] == [None if v is None else int(v) for v in whole]
    assert maintenance.convert_to_whole(ws, "t", "pay").first().changed_rows == 0
