"""Test phrase counts and collocation ranking against a brute-force n-gram count in Python."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, add_conflicting_columns
from yearloom.llm import phrase_counts
from yearloom.llm.batches import flatten_bytes
from yearloom.llm.collocations import score_collocations, top_collocations
from yearloom.llm.phrase_counts import PhraseCounts, count_phrases
from yearloom.llm.queries import language_collocations
from yearloom.llm.suffix_trees import SuffixTree, truncated_suffixes
from yearloom.llm.varints import unpack

TEXT_SCHEMA = "text string, lang string"


def count_ngrams(rows: list[tuple]) -> Counter:
    ngram_counts = Counter()
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [word.decode() for word in re.findall(rb"[^\x20\x09]+", segment)]
            spans = (
                (start, start + size)
                for size in range(1, 6)
                for start in range(len(words) - size + 1)
            )
            ngram_counts.update(
                ("und" if lang is None else lang, tuple(words[start:end]))
                for start, end in spans
            )
    return ngram_counts


def compute_expected_ranking(
    ngram_counts: Counter, min_count: int, nested_percent: int, top_k: int
) -> list[tuple]:
    rows = []
    for lang in {lang for lang, _ in ngram_counts}:
        counts = {
            words: count
            for (language, words), count in ngram_counts.items()
            if language == lang
        }
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(words): freq
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        scored = []
        for phrase, freq in candidates.items():
            superphrase_freqs = [
                f
                for other, f in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if not any(100 * f >= nested_percent * freq for f in superphrase_freqs):
                words = tuple(phrase.split(" "))
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    splits,
                    key=lambda split: 1000
                    * freq
                    * total_words
                    // (split[0] * split[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total_words,
                        1000 * freq * total_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(rows)


@pytest.fixture
def skewed(chance) -> list[tuple]:
    """Skewed texts in which one word and its repetitions account for over a third of all suffixes."""
    words = [
        "la",
        "La",
        "of",
        "É",
        "é",
        "😀",
        "￮",
        "x\x00y",
        "new\tyork",
        "a b c d e f",
        "end.",
        "so,\n",
        "rare",
    ]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [
        " ".join(chance.choice(words, size, p=weights / weights.sum()))
        for size in [*chance.integers(0, 40, 150), 4000]
    ]
    rows = [
        (text, ["en", "en", "de", None, "und"][i % 5])
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        ("la " * 3000, "en"),
        *[("one text with many copies of itself", "")] * 40,
        ("lonely", "fr"),
    ]


@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 1 << 40, 1 << 62]), max_size=60),
    st.integers(1, 3),
)
def test_suffix_tree_node_counts_match_ngram_counts(words, min_count):
    text = np.array([*words, 0])
    tree = SuffixTree.build(truncated_suffixes(text, np.flatnonzero(text), 4))
    for depth in range(1, 5):
        ngram_counts = Counter(
            ngram
            for ngram in zip(*(words[offset:] for offset in range(depth)))
            if 0 not in ngram
        )
        paths, totals = tree.nodes(depth, min_count)
        assert list(zip(map(tuple, paths.T), totals)) == sorted(
            item for item in ngram_counts.items() if item[1] >= min_count
        )


@pytest.mark.parametrize(
    ("group_suffixes", "broadcast_bytes", "nested_percent"),
    [(300, 0, 100), (7000, 1 << 20, 101), (1 << 20, 0, 60)],
)
def test_counts_and_ranks_are_exact_and_groups_stay_within_size_limit(
    spark, skewed, monkeypatch, group_suffixes, broadcast_bytes, nested_percent
):
    original_subtree_counts = phrase_counts._subtree_counts

    def subtree_counts_with_limit(min_count, max_words, leaves):
        records = unpack(flatten_bytes(leaves["leaves"].combine_chunks())[1]).reshape(
            -1, max_words + 1
        )
        if records[:, -1].sum() > group_suffixes:
            raise MemoryError
        return original_subtree_counts(min_count, max_words, leaves)

    monkeypatch.setattr(phrase_counts, "_subtree_counts", subtree_counts_with_limit)
    documents_df = add_conflicting_columns(
        create_df(spark, skewed, TEXT_SCHEMA)
    ).coalesce(2)
    ngram_counts = count_ngrams(skewed)
    limits = {
        "group_suffixes": group_suffixes,
        "broadcast_bytes": broadcast_bytes,
        "block_bytes": 2000,
    }
    counts = count_phrases(documents_df, min_count=6, **limits)
    assert sorted(counts.phrases.collect()) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in ngram_counts.items()
        if count >= 6
    )
    ranked_df = top_collocations(
        score_collocations(counts, nested_percent=nested_percent), 150
    )
    assert sorted(ranked_df.collect()) == compute_expected_ranking(
        ngram_counts, 6, nested_percent, 150
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 3 * 10**12 + 1
    left = 7 * 10**12 + 3
    right = 9 * 10**12 + 7
    total_words = 10**15 + 9
    rows = [("en", "x y", 2, freq), ("en", "x", 1, left), ("en", "y", 1, right)]
    counts = PhraseCounts(
        create_df(
            spark, rows, "lang string, phrase string, n_words int, occurrences long"
        ),
        create_df(spark, [("en", total_words)], "lang string, occurrences long"),
    )
    assert score_collocations(counts).collect() == [
        (
            "en",
            "x y",
            freq,
            left,
            right,
            total_words,
            1000 * freq * total_words // (left * right),
        )
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), ("...", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert top_collocations(
        score_collocations(
            count_phrases(create_df(spark, rows, TEXT_SCHEMA), min_count=1)
        ),
        5,
    ).isEmpty()
