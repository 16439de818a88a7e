"""Document quality classifier: a factorisation machine over word, structure and metadata features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, coalesce, col, lit, size

from yearloom.llm.batches import to_list_array, get_list_offsets, iter_text_chunks
from yearloom.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from yearloom.llm.frames import seeded_sample, sanitize_text
from yearloom.llm.quality_features import N_STATISTICS, FeatureSpace
from yearloom.sources.scratch import staged

# L2 penalties, later divided by the row count. The many hashed features need a higher one to avoid overfitting.
_STATISTIC_PENALTY, _HASHED_PENALTY = 2.0, 20.0
_MIN_SCALE = 0.05
_MAX_Z_SCORE = 5.0


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine and its feature space. Statistics are standardised using ``centre`` and ``spread``."""

    space: FeatureSpace
    centre: np.ndarray
    spread: np.ndarray
    machine: FactorisationMachine

    def scores(self, texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
        return self.machine.probabilities(
            _standardise_features(
                self.space.rows(texts, metadata), self.centre, self.spread
            )
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    feature_space: FeatureSpace = FeatureSpace(),
    *,
    max_rows: int = 20_000,
    max_entries: int = 8_000_000,
    rank: int = 4,
    steps: int = 500,
    learning_rate: float = 0.03,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a binary classifier on a seeded sample of the labelled documents.

    To bound the data collected to the driver, the sample is capped at ``max_rows`` ids and, in the same sampling order,
    ``max_entries`` non-zero features. Labels other than 0 and 1, null ids and ids with conflicting labels are ignored;
    duplicate labels count once. With no labels, the model scores every document 0.5.
    """
    label = col(label_column).cast("double")
    valid_labels_df = (
        labels.select(col(id_column).alias("id"), label.alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample_df = seeded_sample(valid_labels_df, max_rows, seed)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            offsets, features, values = feature_space.rows(
                chunk["text"], chunk["metadata"]
            )
            feature_columns = {
                "features": to_list_array(offsets, features),
                "values": to_list_array(offsets, values),
            }
            yield pa.record_batch(
                {"draw": chunk["draw"], "label": chunk["label"], **feature_columns}
            )

    inputs_df = documents.select(
        id_column, sanitize_text(text_column), feature_space.metadata()
    ).toDF("id", "text", "metadata")
    schema = "draw double, label double, features array<int>, values array<float>"
    with staged(
        documents.sparkSession,
        inputs_df.join(broadcast(sample_df), "id").mapInArrow(extract_features, schema),
    ) as examples_df:
        table = (
            examples_df.filter(
                col("draw") <= _find_sample_cutoff(examples_df, max_entries)
            )
            .toArrow()
            .sort_by("draw")
        )

    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = SparseRows(
        get_list_offsets(features),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    mean = np.zeros(feature_space.size, np.float32)
    scale = np.ones(feature_space.size, np.float32)
    if len(table):
        statistics = rows.values[rows.features < N_STATISTICS].reshape(-1, N_STATISTICS)
        mean[:N_STATISTICS], scale[:N_STATISTICS] = statistics.mean(0), np.maximum(
            statistics.std(0), _MIN_SCALE
        )
    penalties = np.where(
        np.arange(feature_space.size) < N_STATISTICS,
        _STATISTIC_PENALTY,
        _HASHED_PENALTY,
    ) / max(len(table), 1)
    standardised = _standardise_features(rows, mean, scale)
    classifier = fit_factorisation_machine(
        standardised,
        table["label"].to_numpy(),
        penalties,
        rank,
        steps,
        learning_rate,
        seed,
    )
    return QualityModel(feature_space, mean, scale, classifier)


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, given the full text and the model's metadata columns.

    A null text is scored as an empty string. All rows are kept, identical rows get identical scores, and an existing
    ``score`` column is replaced. No shuffle is needed, and the size of the model sent to tasks is fixed by its feature
    space. Empty input returns no rows.
    """

    @arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [pa.record_batch({"text": texts, "metadata": metadata})]
        )
        return pa.array(
            np.concatenate(
                [model.scores(chunk["text"], chunk["metadata"]) for chunk in chunks]
            )
        )

    return documents.withColumn(
        "score", score(sanitize_text(text_column), model.space.metadata())
    )


def _find_sample_cutoff(examples_df: DataFrame, max_entries: int) -> float:
    entry_counts_df = examples_df.groupBy("draw").agg(
        F.sum(size("features")).alias("entries")
    )
    within_limit_df = entry_counts_df.withColumn(
        "fits", F.sum("entries").over(Window.orderBy("draw")) <= max_entries
    ).filter("fits")
    return within_limit_df.agg(coalesce(F.max("draw"), lit(-1.0))).first()[0]


def _standardise_features(
    rows: SparseRows, mean: np.ndarray, scale: np.ndarray
) -> SparseRows:
    z_scores = (rows.values - mean[rows.features]) / scale[rows.features]
    return rows._replace(values=np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE))
