"""Test the pipeline on a corpus with injected edge cases and on an empty corpus."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from yearloom.errors import DataError
from yearloom.llm.byte_bpe import BytePairCodec
from yearloom.llm.language import learn_dictionaries, write_dictionaries
from yearloom.llm.tokenizing import resolve_vocabulary_path
from yearloom.sources.scratch import stage

SYLLABLES = {"en": "ka lo mi ne su ra", "de": "dro vet bux ög zy wim"}


@pytest.fixture
def planted(chance):
    languages = ["en", "en", "de"] * 40
    rows = [
        (i, generate_text(chance, 80, SYLLABLES[lang]), lang, f"src{i % 8 // 6}", 0)
        for i, lang in enumerate(languages)
    ]
    return [
        *rows,
        rows[0],
        (200, None, "en", "src0", None),
        (201, "", None, None, 0),
        (202, "12 34 !!", "de", "src0", 8),
        (203, rows[1][1], "en", "src0", 0),
        (204, rows[2][1].upper().replace("Ö", "ö") + " drovet", "de", "src1", 0),
        # Dummy password, used only for this test.
        (
            205,
            f"{generate_text(chance, 50, SYLLABLES['de'])} password=madeup123",
            None,
            None,
            None,
        ),
        (206, generate_text(chance, 3000, SYLLABLES["en"]), "en", "src9", 0),
    ]


def test_each_stage_transforms_previous_stage_output(spark, planted):
    docs = create_df(spark, planted, DOCUMENT_SCHEMA)
    results = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = stage(stage_fn(spark, add_conflicting_columns(docs), "unused"))
        results.append(sorted(docs.collect()))
    identified, deduplicated, redacted, mixed, _ = results

    assert [row.doc_id for row in identified] == [0, *range(120), 203, 204, 205, 206]
    assert [row.doc_id for row in deduplicated] == [*range(120), 205, 206]
    assert [row.text for row in redacted] == [
        row.text.replace("madeup123", "[REDACTED]") for row in deduplicated
    ]
    assert redacted[-2].lang == "de" and all(
        row.n_chars == len(row.text) for row in redacted
    )

    assert set(mixed) < set(redacted) and len(set(mixed)) == len(mixed)
    assert {row.source for row in set(redacted) - set(mixed)} == {"src0"}
    # The budget is 80% of 12,651 words. Books have only 2,400, so web gets 45/65 of the remaining 7,721, which is
    # 5,345. Each of its three leaves may exceed its allocation by less than one document.
    assert (
        5345
        <= sum(len(row.text.split()) for row in mixed if row.source in ("src0", None))
        < 5345 + 3 * 80
    )

    decoded_col = (
        BytePairCodec.from_file(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
        .decode("ids")
        .cast("string")
    )
    assert sorted(docs.select("doc_id", decoded_col).collect()) == [
        row[:2] for row in mixed
    ]


def test_unlabelled_corpus_raises_unless_dictionaries_are_supplied(
    spark, planted, tmp_path
):
    unlabelled_df = create_df(
        spark, [(*row[:2], None, *row[3:]) for row in planted[:120]], DOCUMENT_SCHEMA
    )
    with pytest.raises(DataError, match="supply dictionaries"):
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, str(tmp_path))
    dictionaries = learn_dictionaries(create_df(spark, planted[:60], DOCUMENT_SCHEMA))
    write_dictionaries(
        spark, dictionaries, str(tmp_path / corpus_pipeline.DICTIONARY_TABLE)
    )
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, unlabelled_df, str(tmp_path)
    )
    assert sorted(identified_df.collect()) == planted[:120]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"] and encoded_df.isEmpty()
