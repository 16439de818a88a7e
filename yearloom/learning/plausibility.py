"""Anomaly scores that measure how far a series deviates from the typical shape of its variable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, percentile_approx

from yearloom.operators.partitioning import prepare_lookup
from yearloom.operators.series import collect_series
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table
from yearloom.vocabulary import SERIES_KEY

# Shape features of a series, as aggregates over each point's ``value``, the values ``before`` and ``after`` it,
# and the maximum absolute value, ``peak``. Each feature detects a common data quality issue. All except the level
# are relative to the series itself, so regions of different sizes are comparable.
SHAPE_FEATURES = {
    # Order of magnitude: detects a wrong unit.
    "level": "log10(max(peak))",
    # Deviation of a point beyond both neighbours: detects a misplaced decimal point or a zero placeholder.
    "spike": """max(try_divide(
        (abs(value - before) + abs(after - value) - abs(after - before)) / 2,
        greatest(abs(before), abs(value), abs(after), peak / 100)))""",
    # Largest change within a decade: detects the same issues in the first or last year.
    "jump": "max(abs(value - before) / peak / greatest(years_since / 10, 1D))",
    # Change in magnitude from start to end: detects a series reported under the wrong variable.
    "trend": "IF(sum(years_since) >= 50, sum(abs(value) - abs(before)) / max(peak), NULL)",
    # Fraction of non-zero values that are negative: detects a flipped sign.
    "sign": "try_divide(count_if(value < 0), count_if(value != 0))",
}

# The z-score of a normal distribution's 80th percentile, and a floor for the estimated standard deviation.
_NORMAL_P80 = 0.8416
_MIN_SPREAD = 0.05

_PEER_KEYS = ["scale", "variable"]


def compute_shape_features(observations: DataFrame) -> DataFrame:
    """Compute the number of ``points`` and the shape features per series. A feature is null if the series is too short."""
    return (
        collect_series(observations, SERIES_KEY)
        .selectExpr(
            "*",
            "nullif(greatest(array_max(knots.value), -array_min(knots.value)), 0D) AS peak",
        )
        .selectExpr("*", "posexplode_outer(knots) AS (i, point)")
        .selectExpr(
            *SERIES_KEY,
            "peak",
            "point.value",
            "get(knots, i - 1).value AS before",
            "get(knots, i + 1).value AS after",
            "point.year - get(knots, i - 1).year AS years_since",
        )
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("points"),
            *[expr(formula).alias(name) for name, formula in SHAPE_FEATURES.items()],
        )
    )


def score_anomalies(features: DataFrame) -> DataFrame:
    """Return each series' anomaly ``score``, the feature responsible (``reason``) and its ``rank`` within its variable.

    Each feature's typical range is estimated per scale and variable from percentiles, which are robust even if an
    entire model with up to 20% of the series has the same issue. The score is the largest robust z-score: a feature's
    distance from its median, in standard deviations estimated on that side of the median.
    """
    peer_stats = features.groupBy(_PEER_KEYS).agg(
        count("*").alias("peers"),
        *[
            percentile_approx(name, [0.2, 0.5, 0.8], 1000).alias(f"usual_{name}")
            for name in SHAPE_FEATURES
        ],
    )
    z_scores_sql = ", ".join(
        f"struct(coalesce({_robust_z_score_sql(name)}, 0D) AS score, '{name}' AS reason)"
        for name in SHAPE_FEATURES
    )
    scored = (
        features.join(stage(peer_stats), _PEER_KEYS)
        .selectExpr("*", f"greatest({z_scores_sql}) AS worst")
        .selectExpr(
            *SERIES_KEY,
            "points",
            "peers",
            "round(worst.score, 2) AS score",
            "IF(score > 0, worst.reason, NULL) AS reason",
        )
    )
    # Derive ranks from counts of the rounded scores, so no window partition has to hold all series of a variable.
    rank_window = Window.partitionBy("variable").orderBy(desc("score"))
    ranks = (
        scored.groupBy("variable", "score")
        .count()
        .select(
            "variable",
            "score",
            (F.sum("count").over(rank_window) - col("count") + 1).alias("rank"),
        )
    )
    return scored.join(prepare_lookup(ranks), ["variable", "score"]).select(
        *scored.columns, "rank"
    )


def _robust_z_score_sql(feature: str) -> str:
    p20, median, p80 = (f"usual_{feature}[{i}]" for i in range(3))
    stddev = (
        f"IF({feature} > {median}, {p80} - {median}, {median} - {p20}) / {_NORMAL_P80}"
    )
    return f"abs({feature} - {median}) / greatest({stddev}, {_MIN_SPREAD}D)"


def implausible_series_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the typical shapes of each variable and rank its series by anomaly score for review."""
    return score_anomalies(
        stage(compute_shape_features(read_table(spark, data_dir, "observations")))
    )
