"""Test the n-gram language model against a reference with in-memory counts and weights fitted per token."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load
from yearloom.llm.batches import sort_hashes
from yearloom.llm.ngram_scoring import score_texts
from yearloom.llm.queries import language_model_scores
from yearloom.llm.varints import pack_lists, unpack

ROWS = "doc_id long, text string, learn boolean"
START, END = "start", "end"


def tokens(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return, for each token, the n-grams of length 1 to ``order`` that end at it."""
    padded = [START] * order + tokens(text)
    return [
        [tuple(padded[end - n : end + 1]) for n in range(order)]
        for end in range(order, len(padded))
    ]


class ReferenceNgramModel:
    def __init__(self, texts: list, order: int):
        self.texts, self.order = texts, order
        self.counts = Counter(
            ngram
            for text in texts
            for token_ngrams in ngrams(text, order)
            for ngram in token_ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def events(self, text: str | None, deleted: bool = False):
        excluded = ReferenceNgramModel([text] * deleted, self.order)
        for token_ngrams in ngrams(text, self.order):
            count_pairs = [
                (
                    self.counts[g] - excluded.counts[g],
                    self.contexts[g[:-1]] - excluded.contexts[g[:-1]],
                )
                for g in token_ngrams
            ]
            nonzero_context_counts = [
                context_count for _, context_count in count_pairs if context_count
            ]
            bucket = 64 * len(nonzero_context_counts) + (
                nonzero_context_counts[-1].bit_length()
                if len(nonzero_context_counts) > 1
                else 0
            )
            yield bucket, [
                1 / (self.vocabulary + 1),
                *(
                    count / max(context_count, 1)
                    for count, context_count in count_pairs
                ),
            ]

    def held_out(self) -> dict[int, np.ndarray]:
        events = defaultdict(list)
        for text in self.texts:
            for bucket, estimates in self.events(text, deleted=True):
                events[bucket].append(estimates)
        return {bucket: np.array(estimates) for bucket, estimates in events.items()}

    def base(self, text: str | None) -> tuple[int, int, float]:
        counts = [self.counts[(token,)] for token in tokens(text)]
        total = self.contexts[()] + 0.5 * (self.vocabulary + 1)
        return (
            len(counts),
            np.count_nonzero(counts),
            sum(math.log10((count + 0.5) / total) for count in counts),
        )

    def score(self, text: str | None, weights: np.ndarray) -> float:
        return sum(
            math.log10(weights[bucket] @ estimates)
            for bucket, estimates in self.events(text)
        )


def generate_markov_text(rng, n_words: int) -> str:
    """Generate a text in which about half of the words are determined by the previous one or two."""
    word_ids = [0, 0]
    for transition in rng.integers(4, size=n_words):
        word_ids.append(
            [
                3 * word_ids[-1] % 50,
                (word_ids[-2] + 7 * word_ids[-1]) % 50,
                *rng.zipf(1.6, 2),
            ][transition]
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[2:])


@given(st.lists(st.integers(0, 300) | st.integers(0, (1 << 63) - 1)), st.data())
def test_varint_lists_round_trip_at_any_split_point(numbers, data):
    split_index = data.draw(st.integers(0, len(numbers)))
    packed = pack_lists(
        np.array([0, split_index, len(numbers)]), np.array(numbers, np.int64)
    )
    assert [unpack(encoded).tolist() for encoded in packed.to_pylist()] == [
        numbers[:split_index],
        numbers[split_index:],
    ]


@given(st.lists(st.integers(0, 20) | st.integers(0, (1 << 64) - 1)))
def test_hash_sort_is_stable_even_when_only_low_bits_differ(hashes):
    assert list(zip(*sort_hashes(np.array(hashes, np.uint64)))) == sorted(
        zip(hashes, range(len(hashes)))
    )


@pytest.mark.parametrize(
    ("order", "block_bytes", "cohort_blocks"),
    [(3, 4000, 1024), (2, 4000, 3), (4, 1 << 20, 2)],
)
def test_scores_and_weights_match_reference_model(
    spark, chance, order, block_bytes, cohort_blocks
):
    texts = [
        generate_markov_text(chance, n_words)
        for n_words in [*chance.integers(0, 90, 300), 12_000]
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *["the same"] * 100,
        generate_text(chance, 500),
        "w1 " * 3000,
    ]
    rows = [
        (i, text, [True, True, False, True, None][i % 5])
        for i, text in enumerate(texts)
    ]
    documents = add_conflicting_columns(
        create_df(spark, [*rows, (None, "no id", False), rows[0]], ROWS)
    ).coalesce(2)
    size_options = {"block_bytes": block_bytes, "cohort_blocks": cohort_blocks}
    scores, training_stats, weights = score_texts(
        documents, col("learn"), order=order, **size_options
    )

    reference = ReferenceNgramModel(
        [text for _, text, is_training in [*rows, rows[0]] if is_training], order
    )
    assert training_stats == (
        len(reference.texts),
        reference.contexts[()],
        reference.vocabulary,
    )
    scores = scores.collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        [*range(len(texts)), None, 0]
    )
    for doc_id, *metrics in scores:
        text = "no id" if doc_id is None else texts[doc_id]
        assert metrics == pytest.approx(
            [*reference.base(text), reference.score(text, weights)], rel=1e-9
        )

    fitted_log_likelihood = reference_log_likelihood = 0
    for bucket, estimates in reference.held_out().items():
        reference_weights = usable_orders = np.arange(order + 1) <= bucket // 64
        for _ in range(300):
            expected_counts = (
                estimates * reference_weights / (estimates @ reference_weights)[:, None]
            ).sum(axis=0) + usable_orders
            reference_weights = expected_counts / expected_counts.sum()
        assert (
            weights[bucket].sum() == pytest.approx(1)
            and ((weights[bucket] > 0) == usable_orders).all()
        )
        fitted_log_likelihood += np.log(estimates @ weights[bucket]).sum()
        reference_log_likelihood += np.log(estimates @ reference_weights).sum()
    assert fitted_log_likelihood == pytest.approx(reference_log_likelihood, rel=1e-3)


def test_probabilities_sum_to_one_and_held_out_texts_do_not_affect_training(spark):
    training_rows = [(-1, text, True) for text in ["", "", "", "a", "a", "a a"] * 20]
    all_texts = [
        " ".join(f"{bits:b}"[1:].replace("0", "a").replace("1", "z"))
        for bits in range(1, 1 << 12)
    ]
    held_out_rows = [(doc_id, text, False) for doc_id, text in enumerate(all_texts)]
    corpora = [
        create_df(spark, rows, ROWS).coalesce(1)
        for rows in (training_rows, training_rows + held_out_rows)
    ]
    training_only, with_held_out = (
        score_texts(corpus, col("learn")) for corpus in corpora
    )
    assert (
        training_only.weights == with_held_out.weights
    ).all() and training_only.training == with_held_out.training
    assert with_held_out.scores.where("doc_id >= 0").agg(
        F.sum(F.pow(10, "score"))
    ).first()[0] == pytest.approx(1, abs=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(
        create_documents_df(spark, ["a b", None]), lit(False), order=2
    ).scores
    assert sorted(untrained_scores.collect()) == [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0)]
    assert score_texts(
        create_documents_df(spark, []), lit(True), order=1
    ).scores.isEmpty()
    with pytest.raises(ValueError, match="order"):
        score_texts(create_documents_df(spark, []), lit(True), order=0)


def test_report_baseline_matches_reference_and_model_beats_it_on_held_out_documents(
    spark, sample_dir
):
    report = (
        language_model_scores(spark, sample_dir)
        .toPandas()
        .merge(load(sample_dir, "documents"), "outer")
    )
    assert report["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in report["doc_id"]
    ]
    reference = ReferenceNgramModel(report["text"][~report["held_out"]].tolist(), 1)
    assert (report["train_tokens"] == reference.contexts[()]).all()
    expected = np.array([reference.base(text) for text in report["text"]])
    assert report[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected, rel=1e-9
    )
    held_out = report[report["held_out"]]
    assert held_out["score"].sum() > held_out["base_score"].sum()
