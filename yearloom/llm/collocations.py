"""Ranking phrases by how much more often they occur than their parts would by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from yearloom.llm.phrase_counts import PhraseCounts
from yearloom.session import get_partition_count

SCORE_SCALE = 1000

_SHARDS_PER_LANGUAGE = 64


def score_collocations(counts: PhraseCounts, *, nested_percent: int = 100) -> DataFrame:
    """Score the phrases of two or more words. Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase and ``n`` all words of its language. Cutting it in two gives parts with the counts ``l``
    and ``r``, and the score 1000 a n / (l r), rounded down in exact arithmetic. The cut with the lowest score counts,
    and of equal ones the first. A phrase is left out if a longer counted one holds it and has ``nested_percent`` of
    its count or more, as it is then only a fragment of that.
    """
    phrases = counts.phrases
    candidates = phrases.filter("n_words > 1").withColumnRenamed("occurrences", "a")

    # Of all phrases that hold another, one that is a single word longer is the most frequent.
    inside = explode(
        array(_first_words("n_words - 1"), _first_words("1 - n_words"))
    ).alias("phrase")
    longer = (
        candidates.select("lang", inside, "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    fragment = _to_decimal("longer") * 100 >= _to_decimal("a") * nested_percent
    whole = candidates.join(longer, ["lang", "phrase"], "left").filter(
        ~fragment.eqNullSafe(True)
    )

    cuts = whole.withColumn("k", explode(expr("sequence(1, n_words - 1)")))
    for name, words in (("l", "k"), ("r", "k - n_words")):
        parts = phrases.selectExpr("lang", "phrase AS part", f"occurrences AS {name}")
        cuts = cuts.withColumn("part", _first_words(words)).join(
            parts, ["lang", "part"]
        )
    score = call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * SCORE_SCALE,
        _to_decimal("l") * _to_decimal("r"),
    )
    return (
        cuts.join(counts.languages.withColumnRenamed("occurrences", "n"), "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Each language's first ``top`` phrases, with their ``rank`` from 1: by score, then count, then UTF-8 bytes.

    A language is ranked in shards, whose winners meet in ever fewer shards, so no task sorts all its phrases.
    """

    def winners(rows: DataFrame, *shard: Column) -> DataFrame:
        best_first = Window.partitionBy("lang", *shard).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return rows.withColumn("rank", row_number().over(best_first)).filter(
            col("rank") <= top
        )

    rows, shards = scored, get_partition_count(scored.sparkSession)
    while shards > 1:
        rows, shards = winners(rows, pmod(xxhash64("phrase"), lit(shards))), -(
            -shards // _SHARDS_PER_LANGUAGE
        )
    return winners(rows).select(
        "lang", col("rank").cast("long"), *scored.drop("lang").columns
    )


def _first_words(count: str) -> Column:
    """So many words from the start of the phrase, or from its end for a negative count."""
    return expr(f"substring_index(phrase, ' ', {count})")


def _to_decimal(column: str) -> Column:
    return col(column).cast("decimal(19, 0)")
