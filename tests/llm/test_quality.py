"""Test the factorisation machine against its definition, and the quality classifier on held-out rows."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load
from yearloom.llm.factorisation import FactorisationMachine, SparseRows
from yearloom.llm.quality import fit_quality_model, score_quality
from yearloom.llm.quality_features import FeatureSpace
from yearloom.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_FEATURE_SPACE = FeatureSpace(word_buckets=256, metadata_buckets=64)


@pytest.fixture
def machine(chance):
    return FactorisationMachine(
        chance.normal(size=1), chance.normal(size=9), chance.normal(0, 0.5, (9, 3))
    )


@pytest.fixture
def rows(chance):
    return SparseRows(
        np.array([0, 4, 4, 5, 11]),
        np.array([0, 2, 5, 8, 3, 0, 1, 2, 4, 6, 7]),
        chance.normal(size=11),
    )


def test_sum_of_squares_form_matches_explicit_pairwise_interactions(machine, rows):
    logits = []
    for start, end in zip(rows.offsets, rows.offsets[1:]):
        entries = list(zip(rows.features[start:end], rows.values[start:end]))
        interactions = sum(
            machine.factors[i] @ machine.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        logits.append(
            machine.bias[0]
            + sum(machine.weights[i] * x for i, x in entries)
            + interactions
        )
    assert machine.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradients_match_finite_differences_of_log_loss(machine, rows):
    labels = np.array([1.0, 0, 0, 1])

    def log_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(rows))).mean()

    for parameter, gradient in zip(
        [machine.bias, machine.weights, machine.factors],
        machine.gradients(rows, labels),
    ):
        for index in np.ndindex(parameter.shape):
            loss_before = log_loss()
            parameter[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_features_are_independent_of_other_texts_in_batch(chance):
    def extract_features(texts):
        return SMALL_FEATURE_SPACE.rows(
            pa.array(texts, pa.string()),
            pa.array([[300]] * len(texts), pa.list_(pa.int32())),
        )

    texts = [generate_text(chance, 50), *EDGE_CASE_TEXTS[1:], "a b a b\na b a b", ""]
    batch_features = extract_features(texts)
    for i, text in enumerate(texts):
        for single, batched in zip(
            extract_features([text]), batch_features.take(np.array([i]))
        ):
            assert np.array_equal(single, batched)


def test_learns_interaction_between_word_and_metadata_features(spark, chance):
    cases = [
        (i, chance.choice(["sun", "rain"]), chance.choice(["north", "south"]))
        for i in range(3000)
    ]
    documents = create_df(spark, cases, "doc_id long, text string, site string")
    labels = {i: int((text == "sun") == (site == "north")) for i, text, site in cases}
    feature_space = FeatureSpace(categories=("site",), word_buckets=256)
    model = fit_quality_model(
        documents,
        create_df(spark, list(labels.items())[:2500], LABEL_SCHEMA),
        feature_space,
        steps=300,
    )
    scores = score_quality(documents.where("doc_id >= 2500"), model).collect()
    assert all(round(row.score) == labels[row.doc_id] for row in scores)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, chance):
    good_texts = [generate_text(chance, 40) for _ in range(30)]
    junk_texts = [generate_text(chance, 40).replace(" ", "$$$ ") for _ in range(30)]
    text_with_junk_suffix = (
        generate_text(chance, 5000)
        + " "
        + generate_text(chance, 100_000).replace(" ", "$$$ ")
    )
    documents = create_documents_df(
        spark, [*good_texts, *junk_texts, *EDGE_CASE_TEXTS, text_with_junk_suffix]
    )
    documents = add_conflicting_columns(
        documents.union(
            create_df(
                spark,
                [(None, good_texts[0]), (0, good_texts[0])],
                "doc_id long, text string",
            )
        )
    )
    labels = [(i, int(i < 30)) for i in range(60)] + [
        (0, 1),
        (60, None),
        (None, 1),
        (61, 7),
        (62, 0),
        (62, 1),
        (99, 0),
    ]
    scored = score_quality(
        documents,
        fit_quality_model(
            documents,
            create_df(spark, labels, LABEL_SCHEMA),
            SMALL_FEATURE_SPACE,
            steps=100,
        ),
    )

    assert scored.columns == documents.columns
    rows = scored.collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 73 and all(
        0 <= row.score == scores[row.text] <= 1 for row in rows
    )
    assert scores[None] == scores[""]
    assert (
        max(scores[text] for text in [*junk_texts, text_with_junk_suffix])
        < 0.5
        < min(scores[text] for text in good_texts)
    )


@pytest.mark.parametrize(
    ("labels", "bounds"), [([], {}), ([(0, 1)], {"max_entries": 5})]
)
def test_scores_default_to_one_half_without_training_data(spark, labels, bounds):
    documents = create_documents_df(spark, ["some text", None])
    model = fit_quality_model(
        documents, create_df(spark, labels, LABEL_SCHEMA), SMALL_FEATURE_SPACE, **bounds
    )
    assert [row.score for row in score_quality(documents, model).collect()] == [
        0.5,
        0.5,
    ]
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_report_has_high_per_class_recall_on_held_out_documents(spark, sample_dir):
    report = quality_scores(spark, sample_dir).toPandas()
    held_out = report[report["held_out"]].merge(load(sample_dir, "labels"))
    assert len(report) == len(load(sample_dir, "documents"))
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = load(sample_dir, "labels")
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]],
        "quality",
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    load(sample_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    original, flipped = (
        quality_scores(spark, data_dir).toPandas()
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert flipped["score"].tolist() == pytest.approx(
        original["score"].tolist(), abs=1e-6
    )
