"""Test near-duplicate groups against exact pairwise Jaccard similarity."""

import math
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    find_connected_components,
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.plans import get_query_plan, record_staged_plans
from yearloom.llm.minhash import (
    HASHES_PER_BAND,
    HASHES_PER_BATCH,
    MinHashScheme,
    shingle_sets,
)
from yearloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from yearloom.llm.queries import text_duplicate_groups


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.integers(len(words), size=n_edits):
        words[position] = f"w{rng.integers(10**9)}"
    return " ".join(words)


def test_shingle_counts_match_reference_on_edge_case_texts():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a b c d e",
        "A b c d e a B c d e",
        "É x y z w é x y z w",
        "",
    ]
    assert [len(shingle_set) for shingle_set in shingle_sets(pa.array(texts), 5)] == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("threshold", "miss"), [(0.8, 1e-6), (0.85, 1e-6), (0.7, 1e-2), (1.0, 1e-6)]
)
def test_scheme_meets_target_false_negative_rate(threshold, miss):
    scheme = MinHashScheme.design(threshold, miss)
    prune_probability = sum(
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        for n, min_matches in zip(
            range(HASHES_PER_BATCH, scheme.n_hashes + 1, HASHES_PER_BATCH),
            scheme.least_matches,
        )
        for m in range(min_matches)
    )
    assert (1 - threshold**HASHES_PER_BAND) ** scheme.bands + prune_probability <= miss


@pytest.mark.parametrize(("shared", "own", "survivors"), [(80, 10, 1000), (50, 25, 0)])
def test_signature_agreement_is_binomial_and_only_dissimilar_pairs_are_pruned(
    chance, shared, own, survivors
):
    scheme = MinHashScheme.design(0.8, 1e-6)
    similarity = shared / (shared + 2 * own)
    shingle_hashes = chance.integers(
        1 << 63, size=(1000, shared + 2 * own), dtype=np.uint64
    )
    signatures = scheme.signatures(
        [*shingle_hashes[:, own:], *shingle_hashes[:, :-own]]
    )
    agreement = (signatures[:1000] == signatures[1000:]).mean(axis=1)
    assert agreement.mean() == pytest.approx(similarity, abs=0.006)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / scheme.n_hashes, rel=0.15
    )
    pairs = np.arange(1000), np.arange(1000, 2000)
    assert (
        len(scheme.plausible(signatures, np.full(2000, shared + own), *pairs))
        == survivors
    )


@pytest.mark.parametrize("words", [3, 6])
def test_unrelated_texts_with_one_or_two_shingles_have_no_band_collisions(words):
    scheme = MinHashScheme.design(0.8, 1e-6)
    texts = pa.array(
        " ".join(f"w{position}.{doc_id}" for position in range(words))
        for doc_id in range(50_000)
    )
    signatures = scheme.signatures(shingle_sets(texts, 5))
    for band in np.hsplit(
        signatures[:, : scheme.bands * HASHES_PER_BAND], scheme.bands
    ):
        assert np.diff(np.sort(band @ 256 ** np.arange(HASHES_PER_BAND))).all()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_groups_are_exact_when_large_clusters_span_many_blocks(
    spark, chance, broadcast_bytes
):
    cluster_text, shared_prefix, chain_text, long_text = (
        generate_text(chance, n_words) for n_words in (150, 80, 100, 60_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(chance, long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    texts += [generate_text(chance, 40)] * 250 + [
        generate_text(chance, n_words, "ka lo")
        for n_words in chance.integers(1, 4, 300)
    ]
    texts += [
        apply_random_edits(chance, cluster_text, n_edits)
        for n_edits in chance.integers(1, 6, 250)
    ]
    texts += [
        f"{shared_prefix} {generate_text(chance, n_words)}"
        for n_words in chance.integers(5, 40, 150)
    ]
    texts += [
        chain_text := apply_random_edits(chance, chain_text, 2) for _ in range(40)
    ]
    borderline_words = generate_text(chance, 104).split()
    texts += [
        " ".join(borderline_words).upper(),
        " ".join(borderline_words[:84]),
        " ".join(borderline_words[21:]),
    ]
    texts = [texts[i] for i in chance.permutation(len(texts))]

    doc_shingles = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(doc_shingles)), 2)
        if (overlap := len(doc_shingles[a] & doc_shingles[b]))
        and overlap
        >= Fraction(4, 5) * (len(doc_shingles[a]) + len(doc_shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(range(len(doc_shingles)), edges)
    groups = near_duplicate_groups(
        add_conflicting_columns(create_documents_df(spark, texts)),
        block_rows=8,
        broadcast_bytes=broadcast_bytes,
    )
    assert sorted(groups.collect()) == [
        (i, len(doc_shingles[i]), component_ids[i], component_ids[i] == i, 1)
        for i in range(len(doc_shingles))
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, chance, capsys, broadcast_bytes
):
    text = generate_text(chance, 100)
    other_text = generate_text(chance, 100)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(chance, text, 1)),
        (3, None),
        (4, None),
        (None, text),
    ]
    rows += [(5, other_text), (6, other_text), (6, "the same id"), (7, "The  same\nid")]
    documents = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    )
    deduplicated = drop_near_duplicates(documents, broadcast_bytes=broadcast_bytes)
    assert deduplicated.columns == documents.columns and (
        "Broadcast" in get_physical_plan(deduplicated, capsys)
    ) == (broadcast_bytes > 0)
    assert sorted(
        deduplicated.select("doc_id", "text", "id").collect(),
        key=lambda row: row.doc_id or 0,
    ) == [
        (*row, "mine")
        for row in [(None, text), (1, text), (3, None), (4, None), (5, other_text)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_per_document_tables_are_not_broadcast(spark, chance, monkeypatch):
    plans = record_staged_plans(monkeypatch)
    text = generate_text(chance, 200)
    groups = near_duplicate_groups(
        create_documents_df(
            spark, [text, apply_random_edits(chance, text, 1), text, "other"]
        ),
        broadcast_bytes=0,
    )
    assert not any(
        f"BroadcastHashJoin [{join_key}#" in "".join([*plans, get_query_plan(groups)])
        for join_key in ("id", "digest")
    )
    assert dict(groups.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
    }
