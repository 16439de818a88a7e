"""Test language identification on synthetic languages and held-out documents."""

import zlib

import numpy as np
import pytest
import regex
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load
from yearloom.errors import DataError
from yearloom.llm.language import (
    identify_languages,
    filter_identified,
    learn_dictionaries,
)
from yearloom.llm.queries import language_predictions

# Syllables of three synthetic test languages.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "dro vet bux ög zy", "cc": "жа ни по ру се"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = np.random.default_rng(3)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    rows += [("spam spam", "aa")] * 100 + [
        (None, "dd"),
        ("", "dd"),
        ("123", "dd"),
        ("no label", None),
    ]
    return learn_dictionaries(
        add_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA)),
        dictionary_bytes=2000,
    )


def test_dictionaries_respect_size_limit_and_ignore_duplicates(dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert all(1900 < len(content) <= 2000 for content in dictionaries.values())
    assert b"spam" not in dictionaries["aa"]


def test_identification_uses_full_text_and_ignores_case_and_non_letters(
    spark, chance, dictionaries
):
    cases = [
        (generate_text(chance, 25, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    cases += [
        (text.upper().replace(" ", "!!! 42 "), lang) for text, lang in cases[::10]
    ] + cases[:2]
    cases.append(
        (
            f"{generate_text(chance, 5000, SYLLABLES['aa'])} {generate_text(chance, 100_000, SYLLABLES['bb'])}",
            "bb",
        )
    )
    rows = identify_languages(
        add_conflicting_columns(create_df(spark, cases, LABELLED_SCHEMA)), dictionaries
    ).collect()
    assert len(rows) == len(cases)
    assert all(
        row.lang_pred == row.lang
        and row.score > 0.99
        and not row.rejected
        and row.id == "mine"
        for row in rows
    )


def compressed_size(text: str, dictionary_content: bytes) -> int:
    """Return the size in bytes of a text's lowercased words, compressed with one dictionary in 1 KiB chunks."""
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=1024,
        dict_size=len(dictionary_content),
        min_match=4,
        **frame_options,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    normalised = regex.sub(
        r"[^\pL\pM ][^\pL\pM]*", " ", "".join(char.lower()[0] for char in text)
    )
    encoded = f" {normalised}{' ' * 32}".encode()
    return sum(
        len(compressor.compress(encoded[start : start + 1024]))
        for start in range(0, len(encoded), 1024)
    )


def test_predictions_margins_and_scores_match_reference(spark, chance, dictionaries):
    all_syllables = " ".join(SYLLABLES.values())
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(chance, n_words, all_syllables)
            for n_words in [*chance.integers(1, 30, 200), 3000]
        ),
    ]
    for row in identify_languages(
        create_documents_df(spark, texts), dictionaries
    ).collect():
        if not regex.search(r"\pL", row.text or ""):
            assert row[2:] == ("und", 0, 0, True)
            continue
        sizes = sorted(
            (compressed_size(row.text, content), lang)
            for lang, content in dictionaries.items()
        )
        (min_size, lang), margin = sizes[0], 1 - sizes[0][0] / sizes[1][0]
        score = 1 / sum(2.0 ** (min_size - size) for size, _ in sizes)
        assert row[2:] == (
            lang,
            pytest.approx(score),
            pytest.approx(margin),
            margin < 0.01,
        )


def test_texts_without_letters_are_undetermined_and_low_margins_are_rejected(
    spark, dictionaries
):
    predictions = identify_languages(
        create_documents_df(spark, [None, "", " 12 ?! ", "q"]), dictionaries
    ).drop("doc_id", "text")
    assert predictions.collect() == [*[("und", 0, 0, True)] * 3, ("aa", 1 / 3, 0, True)]


def test_handles_single_dictionary_no_dictionaries_and_empty_input(spark, dictionaries):
    documents = create_documents_df(spark, ["kalo mine"])
    assert identify_languages(documents, {"bb": b"a "}).first()[2:] == (
        "bb",
        1,
        1,
        False,
    )
    no_dictionaries = learn_dictionaries(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents, no_dictionaries, min_margin=0).first()[2:] == (
        "und",
        0,
        0,
        True,
    )
    assert identify_languages(create_documents_df(spark, []), dictionaries).isEmpty()


def test_filter_without_dictionaries_raises_if_any_text_has_letters(spark):
    with pytest.raises(DataError, match="no language has a dictionary"):
        filter_identified(create_documents_df(spark, [None, "kalo"]), {})
    assert filter_identified(create_documents_df(spark, [None, "12"]), {}).isEmpty()


def test_raises_on_too_many_languages(spark):
    with pytest.raises(DataError, match="3 languages"):
        learn_dictionaries(
            create_df(spark, zip("abc", "xyz"), LABELLED_SCHEMA), max_languages=2
        )


def test_report_has_high_held_out_accuracy_and_low_rejection_rate(spark, sample_dir):
    report = (
        language_predictions(spark, sample_dir)
        .toPandas()
        .merge(load(sample_dir, "documents"))
    )
    held_out = report[report["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    assert report[report["n_chars"] > 200]["rejected"].mean() < 0.005


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    documents = load(sample_dir, "documents")
    documents.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents["doc_id"]],
        "lang",
    ] = "xx"
    documents.to_parquet(tmp_path / "documents.parquet")
    reports = [
        sorted(language_predictions(spark, data_dir).collect())
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert reports[0] == reports[1]
