"""Cut a corpus into shards of near-equal size without parting equal texts.

Texts are gathered by a hash into groups that are never cut; equal texts share a hash and
so a group.  The groups are put in one order and cut into successive runs, one for each
shard.  A binary search finds the smallest capacity for which filling shards greedily
needs no more than the wanted number; a group above the capacity, such as a text with very
many copies, is a run by itself.  Groups that reach an even share of the whole come first
in the order, so that they don't end a shard that is still nearly empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import let, number_rows, read_table

SHARDS = 40
ROW_OVERHEAD = 16  # bytes counted for each row besides its text
UNITS_PER_SHARD = 256  # groups; their number bounds the table that is broadcast
PIECES = 1024


def _fill(sizes: Column, capacity: Column) -> Column:
    """Greedy filling: the index of the first group of every shard after the first."""
    start = F.struct(F.lit(0).cast("long").alias("load"), F.lit(0).alias("at"),
                     F.array().cast("array<int>").alias("cuts"))

    def add(state: Column, size: Column) -> Column:
        full = (state["load"] > 0) & (state["load"] + size > capacity)
        return F.struct(F.when(full, size).otherwise(state["load"] + size).alias("load"),
                        (state["at"] + 1).alias("at"),
                        F.when(full, F.concat(state["cuts"], F.array(state["at"])))
                        .otherwise(state["cuts"]).alias("cuts"))

    return F.aggregate(sizes, start, add)["cuts"]


def minimax_cuts(sizes: Column, shards: Column) -> Column:
    """Where to cut the array ``sizes`` into at most ``shards`` runs whose largest sum is least.

    Where one size exceeds what the others need, the largest sum of the runs of several is least, too.
    """
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    bounds = F.struct(F.lit(0).cast("long").alias("low"), total.alias("high"))

    def narrow(b: Column, _: Column) -> Column:
        return let(F.expr("0L") + F.floor((b["low"] + b["high"]) / 2).cast("long"), lambda mid: let(
            F.size(_fill(sizes, mid)) < shards, lambda fits: F.struct(
                F.when(fits | (b["low"] >= b["high"]), b["low"]).otherwise(mid + 1).alias("low"),
                F.when(fits, mid).otherwise(b["high"]).alias("high"))))

    capacity = F.aggregate(F.sequence(F.lit(1), F.lit(62)), bounds, narrow)["high"]
    return let(capacity, lambda c: _fill(sizes, c))


def shard_units(units: DataFrame, shards: int) -> DataFrame:
    """Give each ``unit`` with its ``size`` a ``shard`` from 0 to ``shards - 1``."""
    total = units.agg(F.sum("size").alias("total"))
    whole_shares = F.floor(F.col("size") * shards / F.col("total"))
    ordered = (units.crossJoin(F.broadcast(total))
               .agg(F.sort_array(F.collect_list(F.struct((-whole_shares).alias("rank"), "unit", "size"))).alias("units")))
    return (ordered.select("units", minimax_cuts(F.col("units")["size"], F.lit(shards)).alias("cuts"))
            .select("cuts", F.posexplode("units").alias("at", "x"))
            .select("x.unit", F.size(F.filter("cuts", lambda c: c <= F.col("at"))).alias("shard")))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shards: int = SHARDS) -> DataFrame:
    """``id``, ``size``, ``crc``, ``shard`` and ``slot`` (a gapless place in the shard) of every row.

    A NULL text counts as empty.  Rows without an id, repeated rows and ids are all
    placed.  No rows give no rows; shards stay empty if there are fewer texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"),
                       (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("crc"),
                       F.pmod(F.xxhash64(text), F.lit(UNITS_PER_SHARD * shards)).alias("unit"))
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"))
    placed = (rows.join(F.broadcast(shard_units(units, shards)), "unit")
              .withColumn("piece", F.pmod(F.xxhash64("id", "crc"), F.lit(PIECES))))
    return (number_rows(placed, ["shard"], "piece", ["id", "crc"], "slot")
            .select("id", "size", "crc", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards have near-equal bytes."""
    return (assign_shards(read_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"),
                    F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
