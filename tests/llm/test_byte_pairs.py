from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import byte_pairs

RANKS = byte_pairs.tokenizer_ranks()
SMALL = byte_pairs.Codec(RANKS, leaf_chars=5)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'st re  \n\t.,12é漢\u00a0\u2003!😀Z"), max_size=200))
def test_tree_equals_encoding_at_once(text):
    assert SMALL.encode(text).tolist() == SMALL.bpe.encode_ordinary(text)
    assert SMALL.decode(SMALL.encode(text)) == text.encode()


@pytest.mark.parametrize("text", ["x" * 20_000, " " * 9_999 + "end", "漢字" * 5_000, "it's " * 4_000, "a\n\n\n" * 3_000])
def test_long_texts(text):
    whole = byte_pairs.codec(RANKS)
    assert np.array_equal(whole.encode(text), whole.bpe.encode_ordinary(text))


def test_columns_round_trip(spark):
    docs = spark.createDataFrame([(1, "Some text, it's fine."), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    ids = docs.select("text", byte_pairs.encode_text(spark, F.col("text"), RANKS).alias("ids"))
    out = ids.withColumn("back", byte_pairs.decode_ids(spark, F.col("ids"), RANKS)).collect()
    assert [bytes(r.back).decode() for r in out] == [r.text or "" for r in out]
    assert ids.limit(0).count() == 0
