"""Quality rules: how far a document's characters and common words are from its language's.

Each document gets two histograms: characters by class (small or caseless letters, capitals,
digits, white space, punctuation, symbols), and the share of each very common word of
its language.  The reference of a language is the sum over all its documents that pass
the basic rules.  Where these are fewer than ``MIN_REFERENCE_DOCS``, a few poor texts could
set it, so characters are compared with the sum over all languages instead; common words,
which differ by language, are then not judged.  The Jensen-Shannon distance (base 2, from 0 to 1) to the reference
finds shouting, symbol noise, word lists and texts in another language.  Short texts
have uneven histograms, so each distance counts only from a minimum length on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import let, read_table, saved

#: Very common words, by language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on with he as be at by this from",
    "fr": "de la le et les des en un du une que est pour qui dans par plus au sur pas",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
CHAR_CLASSES = (r"\p{Ll}\p{Lo}\p{Lm}\p{M}", r"\p{Lu}", r"\p{Nd}", r"\s", r"\p{P}&&[^#*%&]")  # the last class is the rest
MIN_WORDS = 50  # basic rule
MAX_REPEATED_PERCENT = 50  # basic rule: words in repeated three-word windows
FEW = 24  # repeated windows that are looked up one by one
MIN_REFERENCE_DOCS = 30
MIN_CHARS_FOR_CLASSES = 300
MIN_WORDS_FOR_COMMON = 100
MAX_CLASS_DISTANCE = 0.28
MAX_COMMON_DISTANCE = 0.29


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a three-word window that occurs at least twice."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def look_up(keys: Column, repeated: Column) -> Column:
        return F.filter(F.transform(keys, lambda k, i: F.when(F.array_contains(repeated, k), i)), lambda i: i.isNotNull())

    def sort_all(keys: Column) -> Column:
        same = lambda ranked: F.filter(ranked, lambda x, i: (
            F.get(ranked, i - 1)["key"].eqNullSafe(x["key"]) | F.get(ranked, i + 1)["key"].eqNullSafe(x["key"])))
        return F.sort_array(let(F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at")))), same)["at"])

    def covered(places: Column) -> Column:
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(places, none, lambda s, at: F.struct(
            (at + 3).alias("end"), (s["n"] + at + 3 - F.greatest(at, s["end"])).alias("n")))["n"]

    def count(keys: Column) -> Column:
        repeated = let(F.sort_array(keys), lambda x: F.array_distinct(F.filter(x, lambda k, i: F.get(x, i - 1).eqNullSafe(k))))
        # Most texts repeat few windows, which are quickly looked up; the others are sorted with their places.
        return let(repeated, lambda r: F.when(F.size(r) == 0, 0).when(F.size(r) <= FEW, covered(look_up(keys, r)))
                   .otherwise(covered(sort_all(keys))))

    return let(windows, count)


def _counts(text: Column, language: Column) -> Column:
    """Everything the rules need from one text, its words split once."""
    common = F.lit(None).cast("array<string>")
    for name, words in COMMON_WORDS.items():
        common = F.when(language == name, F.array(*map(F.lit, words.split()))).otherwise(common)
    without = lambda kind: F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))
    classes = F.array(*(without(c).cast("double") for c in CHAR_CLASSES))
    repeats = lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    with_words = lambda lines: F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def from_words(words: Column) -> Column:
        found = lambda known: F.filter(F.transform(words, F.lower), lambda w: F.array_contains(known, w))
        per_word = let(common, lambda known: let(found(known), lambda f: F.transform(
            known, lambda c: F.size(F.filter(f, lambda w: w == c)).cast("double"))))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        repeated_words(words).cast("long").alias("n_repeat_words"),
                        per_word.alias("common"))

    return F.struct(
        F.length(text).cast("long").alias("n_chars"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(F.split(text, "\n"), lambda x: F.when(repeats(x) == 0, 0).otherwise(let(with_words(x), repeats)))
        .cast("long").alias("n_dup_lines"),
        let(classes, lambda c: F.concat(c, F.array(F.length(text) - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))
        .alias("classes"),
        let(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), from_words).alias("w"))


def _shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x),
               lambda total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of equal length, each summing to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _sum_arrays(column: str, length: int) -> Column:
    return F.array(*(F.sum(F.get(column, F.lit(i))) for i in range(length)))


def measure(docs: DataFrame, text_col: str, lang_col: str, keep: dict[str, Column]) -> DataFrame:
    """The columns in ``keep``, each row's counts and histograms, and whether it fails the basic rules."""
    text, language = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(lang_col), F.lit(""))
    return (docs.select(*(c.alias(k) for k, c in keep.items()), language.alias("lang"), _counts(text, language).alias("c"))
            .select(*keep, "lang", "c.*").select("*", "w.*").drop("w")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("common", F.concat("common", F.array(
                F.col("n_words") - F.aggregate("common", F.lit(0.0), lambda a, x: a + x)))))


def language_references(measured: DataFrame) -> DataFrame:
    """Histograms to compare each language with, from the rows that pass the basic rules."""
    n_classes, n_common = len(CHAR_CLASSES) + 1, max(len(x.split()) for x in COMMON_WORDS.values()) + 1
    own = saved(measured.where("not base_failed").groupBy("lang")
                .agg(F.count("*").alias("n"), _sum_arrays("classes", n_classes).alias("own_classes"),
                     _sum_arrays("common", n_common).alias("own_common")))
    every = own.agg(_sum_arrays("own_classes", n_classes).alias("every_class"))  # one row
    enough = F.col("n") >= MIN_REFERENCE_DOCS
    return own.crossJoin(F.broadcast(every)).select(
        "lang", F.when(enough, F.col("own_classes")).otherwise(F.col("every_class")).alias("all_classes"),
        F.when(enough, F.col("own_common")).alias("all_common"))


def decide(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Add both distances and ``kept``."""
    return (measured.join(references, "lang", "left")
            .withColumn("class_distance", jensen_shannon(_shares(F.col("classes")), _shares(F.col("all_classes"))))
            .withColumn("common_distance", jensen_shannon(_shares(F.col("common")), _shares(F.col("all_common"))))
            .withColumn("kept", ~F.col("base_failed")
                        & ((F.col("n_chars") < MIN_CHARS_FOR_CLASSES)
                           | (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE))
                        & ((F.col("n_words") < MIN_WORDS_FOR_COMMON)
                           | (F.coalesce("common_distance", F.lit(0.0)) <= MAX_COMMON_DISTANCE)))
            .drop("lang", "classes", "common", "all_classes", "all_common"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every row: ``id``, ..., ``base_failed``, ``kept``.

    A NULL text has no words and fails.  Languages without a list of common words, NULL
    among them, are judged by character classes only.  Repeated rows are each judged; no
    rows give no rows.
    """
    rows = saved(measure(docs, text_col, lang_col, {"id": F.col(id_col)}))
    return decide(rows, language_references(rows))


def drop_poor(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.

    Rows are kept beside their histograms until the references are known: each text is
    measured once and no row is shuffled.
    """
    rows = saved(measure(docs, text_col, lang_col, {"row": F.struct(*docs.columns)}))
    return decide(rows, language_references(rows)).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return (judge(read_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "class_distance", "common_distance"))
