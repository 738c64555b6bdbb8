"""From raw documents to a training set: filter, remove copies, mix sources, tokenize.

Each stage takes all documents that the one before it kept and returns them with the
same columns.  The last one adds the token ids and the position in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, exact_dedup, mixing, near_copies, quality
from quarry.llm.common import read_table, saved, watch_saved


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order in which every source keeps to its target share."""
    return mixing.sort_into_mix(docs, saved(mixing.flattened_turns(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``; the text is what they decode to.

    Spark does not read files in the order in which they were written, so the documents are
    put into the order of the mix again, and ``mix_position`` keeps it for later readers.
    """
    ranks = byte_pairs.tokenizer_ranks()
    mixed = mixing.sort_into_mix(docs, saved(mixing.flattened_turns(docs)), position="mix_position")
    encoded = mixed.withColumn("token_ids", byte_pairs.encode_text(spark, F.col("text"), ranks))
    return encoded.withColumn("text", byte_pairs.decode_ids(spark, F.col("token_ids"), ranks).cast("string"))


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte pairs", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``.

    What a stage wrote on its way, and the input it read, are deleted once its result is stored.
    """
    docs = read_table(spark, data_dir, "documents")
    with watch_saved(spark) as tables:
        for _, stage in STAGES[:-1]:
            docs = saved(stage(spark, docs, data_dir))
            tables.drop_earlier()
    return STAGES[-1][1](spark, docs, data_dir)
