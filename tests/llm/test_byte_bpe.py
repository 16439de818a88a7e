"""Test that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import string
from itertools import batched, pairwise
from pathlib import Path

import pytest
import regex
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load
from yearloom.llm.byte_bpe import BytePairCodec, encode_documents
from yearloom.llm.queries import byte_pair_digests
from yearloom.llm.tokenizing import resolve_vocabulary_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# The pre-tokenization regex, as published with the rank files.
PUBLISHED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def load_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, chance, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(chance, 50_000),
        "newer letters \u0870's \U00031350's and digits \U00011f50's",
    ]
    texts += [
        "a" * 20_001,
        "=" * 999 + " " * 1001,
        generate_text(chance, 400).replace(" ", ""),
    ]
    texts += [
        "".join(map(chr, chance.integers(0, upper_bound, 200)))
        for upper_bound in (0x80, 0x250, 0x500)
        for _ in range(10)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x"), (3, "another text")]
    codec = BytePairCodec.from_file(resolve_vocabulary_path(name))
    tokenizer = load_reference_encoding(name)
    documents_df = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    ).coalesce(2)
    encoded_df = encode_documents(documents_df, codec, preview_documents=10)
    assert encoded_df.withColumn("decoded", codec.decode("ids")).collect() == [
        (doc_id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_stage_folds_matches_tiktoken_with_single_map_in_arrow(spark, chance, capsys):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(chance, 5000)]),
        (None, "no id"),
        (3, "x"),
        (3, "another text"),
    ]
    name = "byte_bpe_50k.tiktoken"
    codec = BytePairCodec.from_file(resolve_vocabulary_path(name))
    tokenizer = load_reference_encoding(name)
    documents_df = create_df(spark, rows, "doc_id long, text string").coalesce(2)
    encoded_df = encode_documents(
        documents_df, codec, preview_documents=5, stage_folds=True
    )
    expected = [
        (doc_id, tokenizer.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert get_physical_plan(encoded_df, capsys).count("MapInArrow") == 1


def test_split_matches_published_pattern_on_random_texts(spark, chance):
    fragments = [*"'''   \n\t\xa0stmdSlé7½.-😀", "re", "ve", "ll"]
    texts = [
        "".join(chance.choice(fragments, length))
        for length in chance.integers(0, 30, 5000)
    ]
    words_df = create_documents_df(spark, texts).select(
        BytePairCodec(BYTE_RANKS).split(col("text"))
    )
    assert [row[0] for row in words_df.collect()] == [
        regex.findall(PUBLISHED_PATTERN, text) for text in texts
    ]


def test_split_matches_tiktoken_for_every_code_point(spark):
    """The three probe merges make the ids reveal whether a word extends into a following letter, digit or symbol."""
    probe_ranks = BYTE_RANKS | {
        bytes([byte, suffix]): 256 * n + byte
        for n, suffix in enumerate(b"a1!", 1)
        for byte in range(256)
    }
    tokenizer = tiktoken.Encoding(
        "probe",
        pat_str=PUBLISHED_PATTERN,
        mergeable_ranks=probe_ranks,
        special_tokens={},
    )
    no_split_tokenizer = tiktoken.Encoding(
        "unsplit", pat_str="(?s).+", mergeable_ranks=probe_ranks, special_tokens={}
    )
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(char + suffix for char in batch)
        for batch in batched(chars, 64)
        for suffix in "a1!"
    ]
    split_table = (
        create_documents_df(spark, texts)
        .repartition(4)
        .select("text", BytePairCodec(BYTE_RANKS).split(col("text")))
        .toArrow()
    )
    for text, words in zip(*(column.to_pylist() for column in split_table)):
        assert [
            rank for word in words for rank in no_split_tokenizer.encode_ordinary(word)
        ] == tokenizer.encode_ordinary(text)


def test_very_long_words_match_tiktoken(spark, chance):
    size_by_alphabet = {
        string.ascii_lowercase: 100_000,
        string.digits: 30_000,
        "ACGT": 30_000,
        "日本語のテキスト": 9000,
        "-=": 9000,
    }
    words = [
        "".join(chance.choice(list(alphabet), size))
        for alphabet, size in size_by_alphabet.items()
    ]
    words += [
        "-" * 13_001,
        "ab" * 7001,
        *(words[0][:size] for size in (96, 97, 120, 121, 6143, 6144, 6145)),
    ]
    name = "byte_bpe_50k.tiktoken"
    ids_col = BytePairCodec.from_file(resolve_vocabulary_path(name)).encode_word(
        col("text").cast("binary")
    )
    encoded_rows = (
        create_documents_df(spark, words).coalesce(2).select(ids_col).collect()
    )
    assert [row[0] for row in encoded_rows] == list(
        map(load_reference_encoding(name).encode_ordinary, words)
    )


def test_windows_expand_when_last_byte_changes_all_preceding_tokens(spark):
    """Each adjacent pair has a lower rank than the pair to its left, so merges proceed from the end of the word."""
    word = bytes(
        byte for step in (1, 3, 5, 7) for byte in (step * i % 256 for i in range(256))
    )
    pair_ranks = {
        bytes(pair): 256 + rank
        for rank, pair in enumerate(reversed(list(pairwise(word))))
    }
    sizes = [100, 101, 1000, 1001]
    words_df = create_df(
        spark, [(word[:size],) for size in sizes], "word binary"
    ).coalesce(1)
    assert [
        ids
        for (ids,) in words_df.select(
            BytePairCodec(BYTE_RANKS | pair_ranks).encode_word(col("word"))
        ).collect()
    ] == [
        [
            *word[: size % 2],
            *(pair_ranks[word[i : i + 2]] for i in range(size % 2, size, 2)),
        ]
        for size in sizes
    ]


def test_merges_lowest_rank_first_and_breaks_ties_from_the_left(spark):
    codec = BytePairCodec(
        BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258, b"abc": 259, b"\xff\x00": 260}
    )
    words_df = create_df(
        spark,
        zip([b"abc", b"aaabc", b"aab", b"\xff\x00\xfe", b"a", b"", None]),
        "word binary",
    )
    ids = [ids for (ids,) in words_df.select(codec.encode_word(col("word"))).collect()]
    assert ids == [[259], [257, 259], [257, 98], [260, 254], [97], [], None]


def test_rejects_invalid_vocabularies_and_unknown_ids(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="no merges lead"):
        BytePairCodec(BYTE_RANKS | {b"abc": 256}).encode_word(lit(b"abc"))
    decoded_col = BytePairCodec(BYTE_RANKS).decode("ids")
    assert create_df(spark, [[None], [[0xC3]]], "ids array<int>").select(
        decoded_col
    ).collect() == [(None,), (b"\xc3",)]
    for invalid_id in (256, -1, None):
        with pytest.raises(PySparkException, match="not in the vocabulary"):
            create_df(spark, [[[1, invalid_id]]], "ids array<int>").select(
                decoded_col
            ).collect()


def test_encoding_avoids_shuffle_and_handles_null_and_empty_input(spark, capsys):
    assert "Exchange" not in get_physical_plan(
        encode_documents(create_documents_df(spark, ["a"]), BytePairCodec(BYTE_RANKS)),
        capsys,
    )
    assert encode_documents(
        create_documents_df(spark, [None]), BytePairCodec(BYTE_RANKS)
    ).collect() == [(0, [])]
    assert encode_documents(
        create_documents_df(spark, []), BytePairCodec(BYTE_RANKS)
    ).isEmpty()


def test_digest_report_matches_tiktoken(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = load_reference_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for document in load(sample_dir, "documents").itertuples():
        ids = tokenizer.encode_ordinary(document.text)
        expected.append(
            (
                document.doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(document.text),
            )
        )
    assert sorted(byte_pair_digests(spark, sample_dir).collect()) == sorted(expected)
