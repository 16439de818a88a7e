"""Definitions shared by the reports and the pipeline: corpus table loading, holdout folds and the target mixture."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from yearloom.llm.mixing import MixtureLevel
from yearloom.sources.tables import locate_table, read_parquet

# Curated sources by domain. All other sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, locate_table(spark, data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, using a CRC32 of its id so that any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def target_mixture() -> list[MixtureLevel]:
    """Return the mixture hierarchy: domain, language, then source. Sources are weighted equally regardless of size."""
    domain = coalesce(
        *(
            when(col("source").isin(*sources), name)
            for name, sources in DOMAIN_SOURCES.items()
        ),
        lit("web")
    )
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(col("source")),
    ]
