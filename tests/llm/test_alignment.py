"""Test token alignment against a brute-force reference that runs both tokenizer libraries on whole texts."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_byte_bpe import load_reference_encoding
from tests.tables import load
from yearloom.llm.alignment import align_corpus, align_tokens
from yearloom.llm.merge_path import find_diagonal_splits, merge_token_ends
from yearloom.llm.queries import tokenizer_alignment
from yearloom.llm.tokenizer_pairs import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    TokenizerPair,
)
from yearloom.llm.tokenizing import resolve_vocabulary_path

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
END_OFFSETS_STRATEGY = st.sets(st.integers(1, 59)).map(lambda ends: [*sorted(ends), 60])


@cache
def libraries():
    byte_level = Tokenizer.from_file(resolve_vocabulary_path(A_FILE))
    byte_level.encode_special_tokens = True
    return (
        byte_level,
        load_reference_encoding("byte_bpe_50k.tiktoken"),
        SentencePieceProcessor(model_file=resolve_vocabulary_path(B_FILE)),
    )


def tokens(text: str | None) -> list[list[tuple[int, int]]]:
    """Tokenize the whole text with each tokenizer and return the id and end byte offset of every token."""
    byte_level, tiktoken_encoding, sp_model = libraries()
    a = [
        (i, tiktoken_encoding.decode_bytes([i]))
        for i in byte_level.encode(f" {text}", add_special_tokens=False).ids
    ]
    b = [(i, sp_model.id_to_piece(i)) for i in sp_model.encode(text or "")]
    b = [
        (
            i,
            (
                bytes([int(p[1:-1], 16)])
                if sp_model.is_byte(i)
                else p.replace("▁", " ").encode()
            ),
        )
        for i, p in b
    ]
    if any(b"".join(raw for _, raw in side) != f" {text}".encode() for side in (a, b)):
        return [[], []]
    return [
        list(zip((i for i, _ in side), accumulate(len(raw) for _, raw in side)))
        for side in (a, b)
    ]


def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    a, b = tokens(text)
    common_ends = {end for _, end in a} & {end for _, end in b}
    groups_by_side = ([[]], [[]])
    for side, side_groups in zip((a, b), groups_by_side):
        for token, end in side:
            side_groups[-1].append(token)
            side_groups += [[]] * (end in common_ends)
    return list(zip(*groups_by_side))[:-1]


def overlaps(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, ...]]:
    a_spans, b_spans = (
        list(enumerate(zip([0, *ends], ends))) for ends in (a_ends, b_ends)
    )
    intersections = [
        (i, j, max(a[0], b[0]), min(a[1], b[1]))
        for (i, a), (j, b) in product(a_spans, b_spans)
    ]
    common_ends = set(a_ends) & set(b_ends)
    return [
        (*span, sum(end <= span[2] for end in common_ends))
        for span in intersections
        if span[2] < span[3]
    ]


def compute_expected_summaries(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    groups_by_doc = [(doc_id, groups(text)) for doc_id, text in rows]
    links_by_doc = [
        [pair for a, b in doc_groups for pair in product(a, b)]
        for _, doc_groups in groups_by_doc
    ]
    counts = Counter(pair for doc_links in links_by_doc for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    documents = [
        (
            doc_id,
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            ),
        )
        for (doc_id, doc_groups), doc_links in zip(groups_by_doc, links_by_doc)
    ]
    return documents, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


def build_tokenizer_pair(spark, by_word: bool) -> TokenizerPair:
    a = ByteLevelTokenizer(spark, resolve_vocabulary_path(A_FILE))
    b = SentencePieceTokenizer(spark, resolve_vocabulary_path(B_FILE))
    return TokenizerPair(a, b, by_word)


def generate_random_texts(rng, num_texts: int) -> list[str]:
    fragments = [
        *"     \n\t\r\xa0　\x85'séя日7;-😀",
        "ll",
        "the",
        "tion",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choice(fragments, length))
        for length in rng.integers(1, 25, num_texts)
    ]


@given(END_OFFSETS_STRATEGY, END_OFFSETS_STRATEGY, st.integers(1, 130))
def test_merge_path_is_balanced_and_finds_all_overlaps_for_any_chunk_size(
    a_ends, b_ends, chunk_size
):
    merged = merge_token_ends(np.array(a_ends), np.array(b_ends), chunk_size)
    assert list(zip(*merged)) == [
        (a, b, group) for a, b, _, _, group in overlaps(a_ends, b_ends)
    ]
    diagonals = np.arange(0, len(a_ends) + len(b_ends) + 1, chunk_size)
    assert set(
        sum(find_diagonal_splits(np.array(a_ends), np.array(b_ends), diagonals))
        - diagonals
    ) <= {0, 1}


def test_overlaps_have_per_text_token_indices_byte_offsets_and_groups(spark, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ is lost",
        generate_text(chance, 100),
        *generate_random_texts(chance, 2000),
    ]
    aligned = align_tokens(
        create_documents_df(spark, texts).coalesce(1),
        build_tokenizer_pair(spark, True),
        piece_ends=7,
    ).collect()
    for row, text in zip(aligned, texts, strict=True):
        a, b = tokens(text)
        assert (row.a_ids, row.b_ids) == ([i for i, _ in a], [i for i, _ in b])
        assert row.overlaps == overlaps([end for _, end in a], [end for _, end in b])


@pytest.mark.parametrize(("by_word", "block_bytes"), [(True, 300), (False, 1 << 20)])
def test_counts_links_across_blocks_for_edge_case_long_and_duplicate_texts(
    spark, chance, by_word, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ is lost",
        generate_text(chance, 20_000),
        "a" * 3001,
        "ab" * 999,
        "7" * 999,
        " " * 99,
    ]
    rows = [
        *enumerate([*texts, *generate_random_texts(chance, 200), *["the same"] * 90]),
        (None, "no id"),
        (3, "x"),
        (3, "other"),
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    ).coalesce(2)
    aligned = align_corpus(
        documents_df,
        build_tokenizer_pair(spark, by_word),
        piece_ends=16,
        block_bytes=block_bytes,
    )
    expected_documents, expected_pairs = compute_expected_summaries(rows)
    assert Counter(map(tuple, aligned.documents.collect())) == Counter(
        expected_documents
    )
    assert sorted(aligned.id_pairs.collect()) == sorted(expected_pairs)


def test_texts_without_tokens_return_zero_counts_and_empty_input_returns_no_rows(spark):
    tokenizer_pair = build_tokenizer_pair(spark, True)
    aligned = align_corpus(
        create_documents_df(spark, [None, "", "▁"]).coalesce(2), tokenizer_pair
    )
    assert sorted(aligned.documents.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(3)
    ]
    assert (
        aligned.id_pairs.isEmpty()
        and align_corpus(
            create_documents_df(spark, []), tokenizer_pair
        ).documents.isEmpty()
    )


def test_alignment_report_matches_reference_tokenizers(spark, sample_dir):
    documents, _ = compute_expected_summaries(
        list(load(sample_dir, "documents")[["doc_id", "text"]].itertuples(index=False))
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in documents
    ]
    report_df = tokenizer_alignment(spark, sample_dir)
    assert report_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert sorted(report_df.collect()) == sorted(expected)
