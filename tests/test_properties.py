"""Properties of the change operators over generated small tables.

Rows are drawn with NULLs and repeated keys; each law must hold for all.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import changes, integrity

SCHEMA = "k int, v int, t int"
row = st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(-3, 3)),
                st.integers(0, 3))
tables = st.lists(row, min_size=0, max_size=12)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SLOW
@given(tables, st.integers(-3, 3))
def test_kept_plus_deleted_is_the_input(spark, rows, bound):
    df = spark.createDataFrame(rows, SCHEMA)
    change = changes.delete(df, F.col("v") > bound)
    assert bag(change.next_state) + bag(change.affected) == bag(df)


@SLOW
@given(tables)
def test_update_touches_only_matching_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    change = changes.update(df, {"v": F.lit(9)}, F.col("k") == 1)
    untouched = [r for r in rows if r[0] != 1]
    after = Counter(tuple(r) for r in change.next_state.collect())
    assert after == Counter(untouched) + Counter((1, 9, r[2]) for r in rows if r[0] == 1)


@SLOW
@given(tables)
def test_upsert_twice_changes_nothing(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).where(F.col("k").isNotNull())
    first = changes.upsert(df.limit(0), df, "k", ["t"])
    again = changes.upsert(first.next_state, df, "k", ["t"])
    assert bag(again.next_state) == bag(first.next_state)
    assert {r.change for r in again.affected.collect()} <= {"unchanged"}


@SLOW
@given(tables)
def test_duplicates_are_exactly_the_repeated_keys(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = bag(integrity.duplicate_rows(df, ["k"]))
    counts = Counter(r[0] for r in rows if r[0] is not None)
    assert got == Counter(r for r in rows if r[0] is not None and counts[r[0]] > 1)


@SLOW
@given(st.lists(st.integers(0, 50), min_size=1, max_size=15), st.integers(1, 5))
def test_generated_keys_ignore_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    keys = changes.number_rows(df, "key", [F.col("v")], 10, partitions=parts).collect()
    assert sorted(r.key for r in keys) == list(range(11, 11 + len(values)))
    by_value = sorted(keys, key=lambda r: r.key)
    assert [r.v for r in by_value] == sorted(values)


def test_generated_keys_spread_a_tied_order_value(spark):
    # A third of the made-up batch shares one order value.
    values = [5] * 30 + list(range(60))
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    numbered = changes.number_rows(df, "key", [F.col("v")], 0, partitions=6)
    assert sorted(r.key for r in numbered.collect()) == list(range(1, 91))
    per_part = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r[1] for r in per_part) < 30
