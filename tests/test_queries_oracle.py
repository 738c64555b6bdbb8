"""Each join against its SQL statement of the same result."""

from __future__ import annotations

import pytest

from quarry.plans import joins
from tests.oracle import assert_same_rows

CASES = [
    "inner_join", "using_join", "natural_join", "multiway_join", "left_join", "right_join", "full_join",
    "left_unmatched", "right_unmatched", "reconcile_orphans", "outer_join_on_filter", "outer_join_where_filter",
    "chained_left_join", "self_join", "cross_join", "headcount_by_department", "not_in_subquery",
    "left_join_using",
]


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(joins, name)(spark, mid_dir), getattr(joins, name.upper() + "_SQL"), mid_dir)
