"""Find names that share most of their words, without comparing all pairs.

Two names are similar if the words they share are at least ``SHARED`` thirds of
the words in either.  Such names must share one of their rarest words: with all
words in one order, rarest first, a name of n words need only be looked up under
its first ``n // 3 + 1``.  Names of too different lengths cannot be similar and
are dropped before their words are compared.  Names with the same words are
compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Similar from 2 / 3 on, that share included.
SHARED, OF = 2, 3


def name_words(name) -> Column:
    """The distinct lower-cased runs of letters and digits of a name, without anything in square brackets."""
    plain = F.regexp_replace(name, r"\[[^\]]*\]", " ")
    return F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))


def _word_sets(names: DataFrame, column: str) -> DataFrame:
    """``names`` with ``words``, sorted by text so that equal sets are equal; names without words are dropped."""
    return names.withColumn("words", F.sort_array(name_words(column))).where(F.size("words") > 0)


def _rarest_first(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """``words, ranked``: each set with its words from the rarest to the most common."""
    words = sets.select("words", F.explode("words").alias("word")).join(counts, "word")
    ranked = words.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("names", "word"))).alias("ranked"))
    return ranked.select("words", F.col("ranked.word").alias("ranked"))


def similar_names(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """All pairs of rows whose names are similar, with ``similarity``; columns of both sides are kept.

    The sides must not share column names.  NULL names and names without words
    are similar to nothing.
    """
    left, right = _word_sets(left, left_name), _word_sets(right, right_name)
    left_sets, right_sets = left.select("words").distinct(), right.select("words").distinct()
    counts = right_sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    # Words that no name on the right has still count for a set's length, but nothing is found under them.
    all_words = left_sets.select(F.explode("words").alias("word")).distinct().join(counts, "word", "left").select("word", F.coalesce("names", F.lit(0)).alias("names"))

    def looked_up(sets: DataFrame, counted: DataFrame, side: str) -> DataFrame:
        ranked = _rarest_first(sets, counted).withColumn("first", F.slice("ranked", 1, F.floor(F.size("ranked") / OF).cast("int") + 1))
        return ranked.select(F.col("words").alias(f"{side}_words"), F.col("first").alias(f"{side}_first"), F.explode("first").alias("word"))

    a, b = looked_up(left_sets, all_words, "l"), looked_up(right_sets, counts, "r")
    n, m = F.size("l_words"), F.size("r_words")
    shared = F.size(F.array_intersect("l_words", "r_words"))
    pairs = (
        a.join(b, "word").where((OF * F.least(n, m) >= SHARED * F.greatest(n, m))
                                # Of several words that both are looked up under, the first one counts.
                                & (F.get(F.array_intersect("l_first", "r_first"), F.lit(0)) == F.col("word")))
        .select("l_words", "r_words", shared.alias("shared"), (n + m - shared).alias("either"))
        .where(OF * F.col("shared") >= SHARED * F.col("either"))
        .select("l_words", "r_words", (F.col("shared") / F.col("either")).alias("similarity"))
    )
    return (
        left.withColumnRenamed("words", "l_words").join(pairs, "l_words")
        .join(right.withColumnRenamed("words", "r_words"), "r_words").drop("l_words", "r_words")
    )
