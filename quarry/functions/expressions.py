"""Column expressions with SQL-standard semantics.

Spark's obvious spellings differ from standard SQL in a few quiet ways; the
helpers here pin the standard meaning down once:

* predicates in DELETE/UPDATE/CHECK OPTION treat unknown (NULL) as false, so
  ``hit`` coalesces a predicate to ``False`` before it decides a row's fate;
* money arithmetic stays in exact decimals (a factor such as 1.15 must be a
  ``Decimal`` literal, not a Python float);
* rounding is half away from zero, which is what Spark's ``round`` does on
  decimals;
* ``format_text`` prints NULL as the empty string rather than ``null``;
* ``completed_years`` counts whole years the way an age is counted: a year is
  complete on the same month and day, and a 29 February start completes on
  1 March in a non-leap year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four table privileges that ALL stands for, in their usual order.
TABLE_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hit(predicate: Column) -> Column:
    """True only where the predicate is true; unknown counts as false."""
    return F.coalesce(predicate, F.lit(False))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first || ' ' || last``: NULL when either part is NULL, blanks kept."""
    return F.concat(col(first), F.lit(" "), col(last))


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def round_to(x: Column, places: int, to_type: str | None = None) -> Column:
    """Round half away from zero; optionally cast to a declared type."""
    rounded = F.round(x, places)
    return rounded.cast(to_type) if to_type else rounded


def scaled(x: str | Column, factor: str | Decimal, places: int, to_type: str) -> Column:
    """``ROUND(x * factor, places)`` in exact decimal arithmetic, as ``to_type``."""
    return F.round(col(x) * dec(factor), places).cast(to_type)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from a decimal sum and a count, NULL when the count is 0.

    Dividing the exact sum avoids rounding an intermediate average before the
    final rounding step.
    """
    return total / F.nullif(count.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))


def mean_in_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded once, half away from zero, to 2 places; NULL when the count is 0.

    A decimal division would round to more places first and could then round up again.
    """
    cents = (F.abs(total) * 100).cast("decimal(36,0)")
    n = F.nullif(count.cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    rounded = F.call_function("div", 2 * cents + n, 2 * n)
    return (F.when(total < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") * dec("0.01")).cast("decimal(22,2)")


def format_text(template: str, *args: str | Column) -> Column:
    """Fill ``%s`` slots; a NULL argument prints as the empty string."""
    return F.format_string(template, *[F.coalesce(col(a).cast("string"), F.lit("")) for a in args])


def plain_decimal_text(x: str | Column, places: int = 2) -> Column:
    """A decimal written with a fixed number of places and no grouping."""
    return col(x).cast(f"decimal(38,{places})").cast("string")


def completed_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff(
        "YEAR", col(start).cast("timestamp_ntz"), col(end).cast("timestamp_ntz")
    ).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday that starts the calendar week containing ``d``."""
    return F.date_trunc("week", col(d).cast("timestamp_ntz")).cast("date")


def privilege_list(privilege: str | Column) -> Column:
    """Array of privileges named by a comma list; ``ALL`` expands to four.

    Items are trimmed and upper-cased, so ``'select, Insert'`` names SELECT
    and INSERT.
    """
    items = F.transform(F.split(col(privilege), ","), lambda p: F.upper(F.trim(p)))
    expanded = F.transform(
        items,
        lambda p: F.when(p == "ALL", F.array(*[F.lit(x) for x in TABLE_PRIVILEGES])).otherwise(
            F.array(p)
        ),
    )
    return F.array_distinct(F.flatten(expanded))


def text_bool(value: str | Column) -> Column:
    """Map the texts 'true'/'false' to booleans (anything else gives NULL)."""
    v = col(value)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def to_int(x: str | Column) -> Column:
    """Numeric to integer as SQL casts it: rounded half away from zero, not
    truncated as Spark's cast would."""
    return F.round(col(x)).cast("int")


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division that truncates toward zero, as between two SQL
    integers (Spark's ``/`` would give a double).  Division by zero raises
    under ANSI mode, as in SQL."""
    return F.call_function("div", col(a), col(b))
