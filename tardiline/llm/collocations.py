"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.llm.frequent_phrases import PhraseCounts, count_frequent_phrases
from tardiline.operators.joins import get_shuffle_partitions

_PHRASE_KEYS = ["lang", "phrase"]
_SCORE_SCALE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` rows of `score_phrases` per `lang`, with their `rank` and the language's word count `n`.

    Score ties are broken by higher count, then by phrase in byte order. Null, empty and very long texts, duplicate
    rows and extra columns are handled as in `count_frequent_phrases`. Languages with no frequent phrases are omitted,
    and empty input produces empty output.
    """
    counts = count_frequent_phrases(documents, min_count, max_words)
    scored = score_phrases(counts, nested_percent)
    # Take the top N per salt bucket first, so that no single task sorts an entire language.
    salted = scored.withColumn(
        "lot", F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(scored)))
    )
    top_phrases = _top_n_per_group(
        _top_n_per_group(salted, ["lang", "lot"], top), ["lang"], top
    )
    return top_phrases.join(counts.totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: PhraseCounts, nested_percent: int = 80) -> DataFrame:
    """Return each frequent multi-word `phrase` with its count `a` and its lowest-scoring split point `cut`.

    A split yields two parts with counts `l` and `r`, and its `score` is their Dice coefficient in integer millionths.
    Ties go to the earliest split. A phrase is dropped if a longer frequent phrase containing it accounts for at least
    `nested_percent` of its occurrences.
    """
    words = F.col("words")
    candidates = counts.phrases.filter("n_words > 1").select(
        *_PHRASE_KEYS, F.col("count").alias("a"), F.split("phrase", " ").alias("words")
    )
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    parts = {
        "l": F.slice(words, 1, F.col("cut")),
        "r": F.slice(words, F.col("cut") + 1, F.size(words)),
    }
    # Every part of a frequent phrase is also frequent. Both join sides are shuffled, so Spark can split skewed keys.
    for side, part in parts.items():
        part_counts = counts.phrases.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(side)
        )
        splits = splits.withColumn("part", F.array_join(part, " ")).join(
            part_counts, ["lang", "part"]
        )
    score = F.call_function(
        "div",
        2 * _SCORE_SCALE * _widen_count("a"),
        _widen_count("l") + _widen_count("r"),
    ).alias("score")
    min_scores = splits.groupBy(*_PHRASE_KEYS, "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    is_standalone = 100 * _widen_count("longer") < nested_percent * _widen_count("a")
    return (
        min_scores.join(_find_nested_phrases(candidates), _PHRASE_KEYS, "left")
        .filter(F.isnull("longer") | is_standalone)
        .select(*_PHRASE_KEYS, "a", "weakest.*")
    )


def _find_nested_phrases(candidates: DataFrame) -> DataFrame:
    """Return each multi-word subphrase with `longer`, the maximum count of any longer candidate containing it."""
    n_words, length = F.size("words"), F.col("length")
    return (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy(
            "lang",
            F.array_join(F.slice("words", F.col("first"), length), " ").alias("phrase"),
        )
        .agg(F.max("a").alias("longer"))
    )


def _top_n_per_group(scored: DataFrame, keys: list[str], top: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(window).cast("bigint")).filter(
        F.col("rank") <= top
    )


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal so that multiplication does not overflow."""
    return F.col(name).cast("decimal(20, 0)")
