"""Interleave sources so that each keeps to its target share all the way through.

Every source's rows are cut into blocks, and each slot of the mix takes one block.  A source
with ``turns`` of the ``period`` slots gets a release time and a deadline for each turn: turn
``j`` may not come before slot ``j * period / turns`` and has to be done by slot
``(j + 1) * period / turns``.  Each slot takes the released turn with the earliest deadline.
As all turns together fill the period, every deadline is met, so after any number of slots
no source is a whole block ahead of or behind its share.

Sources with equal turns have the same times, so the scheduler compares one entry for each
number of turns, however many sources there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import number_rows, read_table, saved

PERIOD = 2**14  # turns to share out
TURNS_PER_SOURCE = 16  # at least, on average
SLOTS_AT_ONCE = 128
STRETCH = 400  # slots whose rows are numbered together
BLOCK_ROWS = 32
FLATTEN = 0.7
PIECES = 1024


def flattened_turns(docs: DataFrame, source: str = "source", flatten: float = FLATTEN,
                    period: int = PERIOD) -> DataFrame:
    """Target weights that lift small sources: shares in proportion to ``rows ** flatten``.

    The turns add up to about ``period``, or to more if there are so many sources that the
    smallest would not get a few of them.  What rounding down leaves over goes to the sources
    that lost most by it.
    """
    whole = Window.partitionBy()
    weight = F.pow(F.count("*").cast("double"), F.lit(flatten))
    exact = (docs.groupBy(F.coalesce(F.col(source), F.lit("")).alias("source")).agg(weight.alias("weight"))
             .withColumn("slots", F.greatest(F.lit(period), TURNS_PER_SOURCE * F.count("*").over(whole)))
             .withColumn("exact", F.col("weight") / F.sum("weight").over(whole) * F.col("slots")))
    left = F.col("slots") - F.sum(F.floor("exact")).over(whole)
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("exact") - F.floor("exact")), "source"))
    return exact.select("source", F.greatest(F.lit(1), F.floor("exact") + (rank <= left).cast("int")).cast("int").alias("turns"))


def turn_order(turns: DataFrame) -> DataFrame:
    """The slots of one period: ``source``, its ``turn`` from 0, ``slot`` and ``period``, the sum of all turns."""
    peers = Window.partitionBy("turns").orderBy("source")
    places = turns.select("source", "turns", (F.row_number().over(peers) - 1).alias("place"))
    alike = turns.groupBy(F.col("turns").cast("long").alias("turns")).agg(F.count("*").alias("sources"))
    row = alike.agg(F.sort_array(F.collect_list(F.struct("turns", "sources"))).alias("kinds"),
                    F.sum(F.col("turns") * F.col("sources")).alias("period")).where("period > 0")
    # ``done[i]`` counts the blocks that sources of kind i have got; they take turns among themselves.
    chosen = """array_min(transform(kinds, (k, i) -> if(done[i] div k.sources * period div k.turns <= t,
        struct(((done[i] div k.sources + 1) * period + k.turns - 1) div k.turns AS deadline, i AS i), null))).i"""
    one_slot = f"""transform(array({chosen.replace("done[", "at.done[")}), c -> struct(
        transform(at.done, (d, i) -> if(i = c, d + 1, d)) AS done,
        concat(at.picked, array(struct(c AS kind, at.done[c] AS number))) AS picked))[0]"""
    nothing = "cast(array() AS array<struct<kind: int, number: bigint>>)"
    some_slots = f"""aggregate(sequence(s, least(s + {SLOTS_AT_ONCE}, period) - 1), struct(all.done AS done, {nothing} AS picked), (at, t) -> {one_slot})"""
    picked = row.select("kinds", "period", F.expr(f"""aggregate(sequence(0L, period - 1, {SLOTS_AT_ONCE}L),
        struct(transform(kinds, k -> 0L) AS done, cast(array() AS array<array<struct<kind: int, number: bigint>>>) AS picked),
        (all, s) -> transform(array({some_slots}), x -> struct(x.done AS done, concat(all.picked, array(x.picked)) AS picked))[0],
        all -> flatten(all.picked))""").alias("picked"))
    slots = (picked.select("kinds", "period", F.posexplode("picked").alias("slot", "pick"))
             .select(F.expr("kinds[pick.kind]").alias("kind"), "period", F.col("slot").cast("long").alias("slot"), "pick.number")
             .select(F.col("kind.turns").alias("turns"), F.expr("number % kind.sources").alias("place"),
                     F.expr("number div kind.sources").alias("turn"), "slot", "period"))
    return slots.join(places, ["turns", "place"]).select("source", "turn", "slot", "period")


def place(docs: DataFrame, turns: DataFrame, source: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every row its ``slot`` in the mix and its ``number`` in its source; ``row`` holds the input row."""
    rows = (docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(source), F.lit("")).alias("source"),
                        F.xxhash64(*docs.columns).alias("key"))
            .withColumn("piece", F.pmod("key", F.lit(PIECES))))
    return (number_rows(rows, ["source"], "piece", ["key"], "number").join(turns, "source")
            .withColumn("block", F.expr(f"number div {block_rows}")).withColumn("turn", F.expr("block % turns"))
            .join(saved(turn_order(turns)), ["source", "turn"])
            .withColumn("slot", F.expr("block div turns * period + slot")))


def interleave(docs: DataFrame, turns: DataFrame, source: str = "source",
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Place all rows of ``docs`` in one order that follows the target shares.

    ``turns`` has a ``source`` and its ``turns`` in a period for every source.  Returns
    ``row`` (the input row as a struct), ``share``, ``block`` (of the source), ``slot`` and
    ``position`` (gapless from 0).  Every row is placed once.  When a source has ended,
    its slots are left out and the others keep their shares among themselves.  A NULL
    source is the source ''.  Within a source rows are shuffled by a hash.
    """
    placed = place(docs, turns, source, block_rows).withColumn("stretch", F.expr(f"slot div {STRETCH}"))
    return (number_rows(placed, [], "stretch", ["slot", "number"], "position")
            .select("row", (F.col("turns") / F.col("period")).alias("share"), "block", "slot", "position"))


def sort_into_mix(docs: DataFrame, turns: DataFrame, source: str = "source", position: str | None = None) -> DataFrame:
    """``docs`` sorted by place in the mix, so that files written from it follow one another in that order.

    Reading the files back may change the order.  A column named ``position``, if wanted,
    keeps it: it rises along the mix, with gaps.
    """
    kept = [(F.col("slot") * BLOCK_ROWS + F.col("number") % BLOCK_ROWS).alias(position)] if position else []
    return place(docs, turns, source).orderBy("slot", "number").select("row.*", *kept)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a training mix that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return (interleave(docs, flattened_turns(docs))
            .select("row.doc_id", "row.source", "share", "block", "slot", "position"))
