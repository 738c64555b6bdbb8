"""Who buys what and who comes back: distinct buyers from stored summaries, cohorts, products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.changes import latest_per_key
from quarry.operators.pairs import pair_tasks
from quarry.sources.catalog import Workspace
from quarry.sources.tables import read_table

SKETCH_SIZE = 14  # logarithm of the registers of a sketch: errors of less than 1 %
SUMMARY = "buyers_by_month"


# ------------------------------------------------------------ stored summaries
def summarize_buyers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One mergeable sketch of the buying customers for each product and month."""
    month = F.trunc("order_date", "month").alias("month")
    bought = (orders.select("order_id", "customer_id", month).dropna().distinct()
              .join(lines.select("order_id", "product_id").dropna().distinct(), "order_id")
              .select("product_id", "month", "customer_id").distinct())
    return bought.groupBy("product_id", "month").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))


def store_summaries(ws: Workspace) -> None:
    """An empty table of summaries, with a folder for each month."""
    ws.create(SUMMARY, "product_id bigint, buyers binary, month date", partitioned_by=["month"])


def add_to_summaries(ws: Workspace, new: DataFrame) -> None:
    """Merge new summaries into the stored ones; only the months they speak of are written again."""
    new = ws.stage(f"{SUMMARY}_new", new.select("product_id", "buyers", "month"))
    stored = ws.table(ws.stored(SUMMARY))
    merged = (stored.join(new.select("month").distinct(), "month", "left_semi").unionByName(new)
              .groupBy("product_id", "month").agg(F.hll_union_agg("buyers").alias("buyers")))
    merged = ws.stage(f"{SUMMARY}_merged", merged.select("product_id", "buyers", "month"))
    ws.overwrite_partitions(SUMMARY, merged.hint("rebalance", "month"))


def buyers_between(ws: Workspace, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct buyers of each product in the months from ``first`` to ``last``, from the summaries alone."""
    return (ws.table(SUMMARY).where(F.col("month").between(first.replace(day=1), last))
            .groupBy("product_id").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers")))


def buyers_past_year_in(ws: Workspace) -> DataFrame:
    months = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("product_id").orderBy(months).rangeBetween(-11, 0)  # a row a month, so few for each product
    return (ws.table(SUMMARY).withColumn("merged", F.hll_union_agg("buyers").over(year))
            .select("product_id", "month", F.hll_sketch_estimate("merged").cast("double").alias("approx_buyers")))


def buyers_past_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers of each product in each month and the eleven before."""
    ws = Workspace.fresh(spark, "buyers")
    store_summaries(ws)
    add_to_summaries(ws, summarize_buyers(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_details")))
    return buyers_past_year_in(ws)


# -------------------------------------------------------------------- cohorts
CUSTOMER_COHORTS_SQL = """
WITH latest AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, ingested_at DESC NULLS LAST),
o AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM latest
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND coalesce(lower(trim(status)), '') <> 'cancelled'),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM o),
n AS (SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, count(*) AS customers FROM c GROUP BY ALL)
SELECT cohort_month, months_later, customers, customers / max(CASE WHEN months_later = 0 THEN customers END) OVER (PARTITION BY cohort_month)
FROM n
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first order, the share of customers who order again in each later month."""
    orders = latest_per_key(read_table(spark, data_dir, "shop_orders"), "order_id", ["ingested_at"])
    kept = orders.where("customer_id is not null and order_date is not null and coalesce(lower(trim(status)), '') <> 'cancelled'")
    active = kept.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.join(first, "customer_id").groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("customers")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("customers") / size)


# ----------------------------------------------------------- bought together
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM c GROUP BY product_id),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS together FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.a, p.b, together, together * (SELECT count(DISTINCT order_id) FROM c)::DOUBLE / (x.orders * y.orders)
FROM p JOIN n x ON x.product_id = p.a JOIN n y ON y.product_id = p.b
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance would have it.

    Most pairs occur once or twice, so they are counted in more and smaller tasks than usual,
    after one shuffle; the joins keep only their smaller side in memory and sort nothing.
    """
    tasks = pair_tasks(spark)
    lines = read_table(spark, data_dir, "order_details")
    held = lines.where("quantity > 0 and order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    by_order = held.repartition(tasks, "order_id")
    other = by_order.select("order_id", F.col("product_id").alias("product_b")).hint("shuffle_hash")
    together = (by_order.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
                .repartition(tasks, "product_a", "product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    side = lambda s: orders.select(F.col("product_id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}")).hint("shuffle_hash")
    lift = F.col("orders_together") * F.col("all_orders").cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return (together.join(side("a"), "product_a").join(side("b"), "product_b")
            .crossJoin(held.agg(F.count_distinct("order_id").alias("all_orders")))
            .select("product_a", "product_b", "orders_together", lift.alias("lift")))
