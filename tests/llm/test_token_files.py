"""Tests for bit packing and for token files, compared with the reference tokenizer."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load
from yearloom.llm.bit_packing import get_bit_width, pack, unpack
from yearloom.llm.queries import packed_token_digests
from yearloom.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from yearloom.llm.tokenizing import TextEncoder, resolve_vocabulary_path


def encode_with_reference(name: str, texts: list, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(deadline=None)
@given(
    st.integers(1, 31).flatmap(
        lambda bits: st.tuples(st.just(bits), st.lists(st.integers(0, 2**bits - 1)))
    )
)
def test_packing_is_little_endian_and_round_trips(case):
    bits, ids = case
    packed = pack(np.array(ids, np.int32), bits)
    assert packed == sum(value << bits * i for i, value in enumerate(ids)).to_bytes(
        -(-bits * len(ids) // 8), "little"
    )
    assert unpack(packed, len(ids), bits).tolist() == ids


def test_bit_width_is_minimal_and_out_of_range_ids_are_rejected():
    assert [get_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    for invalid_id in (8, -1):
        with pytest.raises(ValueError, match="do not fit"):
            pack(np.array([0, invalid_id]), 3)


@pytest.mark.parametrize(
    ("name", "end_id", "by_word", "bits"),
    [("word_bpe_49k.json", 1, True, 16), ("byte_bpe_50k.json", 70_000, False, 17)],
)
def test_edge_case_documents_support_sequential_and_random_access(
    spark, chance, tmp_path, name, end_id, by_word, bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(chance, 20_000),
        *(generate_text(chance, 30) for _ in range(40)),
    ]
    rows = [
        (None, "without an id"),
        (-5, "twice"),
        (-5, "twice"),
        (-2, "a"),
        (-2, "b"),
        *enumerate(texts),
    ]
    expected = encode_with_reference(name, [text for _, text in rows], end_id)
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    documents = add_conflicting_columns(
        create_df(spark, rows[::-1], "doc_id long, text string")
    )

    token_dir = tmp_path / "two words"
    encoder = TextEncoder(spark, resolve_vocabulary_path(name), end_id, by_word)
    manifest = (
        write_token_files(documents, str(token_dir), encoder, block_ids=100)
        .orderBy("file")
        .collect()
    )
    actual = sorted(
        read_token_files(spark, str(token_dir)).collect(), key=lambda row: row.start
    )
    assert [row[:2] for row in actual] == list(
        zip([doc_id for doc_id, _ in rows], offsets)
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected

    all_ids = np.concatenate(expected)
    for entry in manifest:
        with open_token_file(str(token_dir / entry.file)) as file:
            assert (file.bits, len(file)) == (bits, entry.n_tokens)
            for start, end in np.sort(chance.integers(0, len(file) + 1, (40, 2))):
                assert np.array_equal(
                    file.ids(start, end),
                    all_ids[entry.start + start : entry.start + end],
                )
    with open_token_file(str(token_dir / manifest[-1].file)) as file:
        assert file.document(len(texts) - 1).tolist() == expected[-1]
        with pytest.raises(KeyError):
            file.document(999)
    assert sum(file.stat().st_size for file in token_dir.glob("*.bin")) < len(
        all_ids
    ) * bits / 8 + 40 * len(rows)
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(token_dir), encoder)


def test_empty_input_writes_no_files(spark, output_dir):
    encoder = TextEncoder(spark, resolve_vocabulary_path("word_bpe_49k.json"), 1)
    assert write_token_files(
        create_documents_df(spark, []), output_dir, encoder
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()


def test_multi_file_report_matches_reference_tokenizer(spark, sample_dir, output_dir):
    expected = encode_with_reference(
        "word_bpe_49k.json",
        load(sample_dir, "documents").sort_values("doc_id")["text"],
        1,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report = (
        packed_token_digests(session, sample_dir, output_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(report["ids_crc32"]) == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]
    assert (
        list(report["start"] + report["n_tokens"])
        == np.cumsum([len(ids) for ids in expected]).tolist()
    )

    files = sorted(Path(output_dir).glob("*.bin"))
    assert len(files) > 1
    # Deliberately truncate this file.
    files[0].write_bytes(files[0].read_bytes()[:-3])
    with pytest.raises(ValueError, match="not a complete token file"), open_token_file(
        str(files[0])
    ):
        pass
