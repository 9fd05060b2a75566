"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.frequent_phrases import PhraseCounts, count_phrases
from dispense_recon.llm.tasks import settle
from dispense_recon.operators.joins import lookup_join
from dispense_recon.operators.ordered import with_row_numbers

# The decimal products are exact for counts below 10**16; larger counts raise an error.
_SCORE_SQL = "(1000000 * CAST(a AS DECIMAL(16)) * a) DIV (CAST(l AS DECIMAL(16)) * r)"
_SUBPHRASES_SQL = """
    flatten(transform(
        sequence(2, size(words) - 1),
        width -> transform(sequence(1, size(words) - width + 1), at -> slice(words, at, width))
    ))
"""


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds that control which phrases are reported.

    Attributes:
        longest: Maximum phrase length in words.
        least_count: Minimum occurrences within a language for a phrase to be a candidate.
        nested_percent: Drop a candidate if a longer phrase containing it accounts for at least
            this percentage of its occurrences.
        top: Number of phrases to report per language, or `None` for all.
    """

    longest: int = 3
    least_count: int = 10
    nested_percent: int = 50
    top: int | None = 2000


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Find collocations in rows of `lang` and `text`. See `rank_collocations` for the output.

    See `count_phrases` for the handling of nulls, long texts, duplicate rows and other columns.
    Returns no rows if the input is empty or has no frequent phrases.
    """
    return rank_collocations(
        count_phrases(docs, config.longest, config.least_count), config
    )


def rank_collocations(
    counts: PhraseCounts, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per `lang`, with `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count and `n` is the language's total word count. Each two-way split, with
    left and right counts `l` and `r`, scores `floor(1000000 * a * a / (l * r))`. The lowest-scoring
    split is used, with ties going to the first. Phrases are ranked by descending score, then
    descending `a`, then byte order.
    """
    phrases_df = counts.phrases.withColumn("phrase", F.array_join("words", " "))
    nested_counts_df = (
        phrases_df.where("size(words) > 2")
        .selectExpr("lang", f"explode({_SUBPHRASES_SQL}) AS inside", "count")
        .groupBy("lang", F.array_join("inside", " ").alias("phrase"))
        .agg(F.max("count").alias("nested"))
    )
    non_nested_df = (
        _select_min_score_splits(phrases_df)
        .join(nested_counts_df.hint("merge"), ["lang", "phrase"], "left")
        .where(f"nested IS NULL OR 100 * nested < {config.nested_percent} * a")
        .selectExpr("* EXCEPT (nested)", "-score AS by_score", "-a AS by_count")
    )
    sort_columns = ["by_score", "by_count", "phrase"]
    ranked_df = with_row_numbers(
        settle(non_nested_df, "collocations"), ["lang"], sort_columns, "rank"
    )
    if config.top is not None:
        ranked_df = ranked_df.where(F.col("rank") <= config.top)
    return lookup_join(ranked_df, counts.totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _select_min_score_splits(phrases_df: DataFrame) -> DataFrame:
    """Return each candidate phrase with its lowest-scoring split.

    Both parts are at least as frequent as the phrase itself, so their counts are always available.
    """
    splits_df = phrases_df.where("size(words) > 1").selectExpr(
        "lang", "phrase", "count AS a", "size(words) AS width"
    )
    splits_df = splits_df.selectExpr("*", "explode(sequence(1, width - 1)) AS cut")
    for count_column, index_sql in (("l", "cut"), ("r", "cut - width")):
        parts_df = phrases_df.selectExpr(
            "lang", "phrase AS part", f"count AS {count_column}"
        ).hint("merge")
        splits_df = splits_df.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_sql})")
        )
        splits_df = lookup_join(splits_df, parts_df, ["lang", "part"])
    min_split = F.min(F.struct(F.expr(_SCORE_SQL).alias("score"), "cut", "l", "r"))
    candidates_df = splits_df.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), min_split.alias("weakest")
    )
    return candidates_df.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )
