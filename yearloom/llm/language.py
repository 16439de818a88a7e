"""Compression-based language identification.

Each language gets a raw-content zstandard dictionary built from the words with the highest document frequency. A text
compresses best with its own language's dictionary, and the margin over the runner-up measures prediction confidence.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from yearloom.errors import DataError
from yearloom.llm.batches import lengths_to_offsets, reduce_lists, iter_text_chunks
from yearloom.llm.frames import (
    limit_batch_bytes,
    seeded_uniform,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from yearloom.sources.scratch import staged

UNDETERMINED = "und"

# Compress long texts in chunks; otherwise back-references into the text itself displace dictionary matches.
_CHUNK_BYTES = 1024
# Very short inputs are stored uncompressed regardless of the dictionary. Trailing padding forces compression.
_PADDING = b" " * 32
_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 4


def learn_dictionaries(
    documents: DataFrame,
    *,
    dictionary_bytes: int = 32 << 10,
    sample_documents: int = 2000,
    max_languages: int = 1000,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` per language, from about ``sample_documents`` documents each.

    Words are ranked by document frequency over distinct texts, so duplicates and repeated lines add no weight. The
    most frequent words go last, where match offsets are cheapest to encode. Rows with a null language or no letters
    contribute no words. To bound the result size, more than ``max_languages`` languages raise ``DataError``.
    """
    labelled = documents.select(
        col(language_column).alias("lang"), sanitize_text(text_column).alias("text")
    )
    with staged(
        documents.sparkSession,
        labelled.filter("lang IS NOT NULL").groupBy("lang").count(),
    ) as doc_counts:
        if (n_languages := doc_counts.count()) > max_languages:
            raise DataError(
                f"{n_languages} languages are more than max_languages={max_languages}"
            )
        with_sample_key = labelled.join(broadcast(doc_counts), "lang").withColumn(
            "draw", seeded_uniform(seed, "text")
        )
        words = array_distinct(
            regexp_extract_all(lower("text"), lit(r"\p{L}[\p{L}\p{M}]{0,31}"), 0)
        )
        frequency_window = Window.partitionBy("lang").orderBy(
            desc("texts"), xxhash64("word"), "word"
        )
        top_words = (
            with_sample_key.filter(col("draw") * col("count") < sample_documents)
            .select("lang", "draw", explode(words).alias("word"))
            .groupBy("lang", "word")
            .agg(count_distinct("draw").alias("texts"))
            .withColumn("end", F.sum(octet_length("word") + 1).over(frequency_window))
            .filter(col("end") <= dictionary_bytes)
        )
        content = array_join(
            sort_array(collect_list(struct("end", "word")), asc=False)["word"], " "
        )
        return {
            lang: f"{words} ".encode()
            for lang, words in sorted(top_words.groupBy("lang").agg(content).collect())
        }


def write_dictionaries(
    spark: SparkSession, dictionaries: Mapping[str, bytes], path: str
) -> None:
    """Write dictionaries to a new Parquet table for reuse on unlabelled corpora."""
    spark.createDataFrame(
        sorted(dictionaries.items()), "lang string, content binary"
    ).coalesce(1).write.parquet(path)


def read_dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {
        lang: bytes(content)
        for lang, content in spark.read.parquet(path)
        .select("lang", "content")
        .collect()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Predict each text's language from all its letters, adding ``lang_pred``, ``score``, ``margin`` and ``rejected``.

    ``margin`` is the best dictionary's relative size reduction over the runner-up, and a text is ``rejected`` when it
    is below ``min_margin``. ``score`` is the predicted language's probability, assuming each byte saved doubles the
    odds. Ties are broken by language name and have margin 0. With a single language, margin and score are 1.

    Null texts and texts without letters are labelled "und" with score and margin 0, and are rejected. The same applies
    to every text if ``dictionaries`` is empty. All rows are preserved, and existing columns with the four output names
    are overwritten. Empty input returns no rows.
    """
    limit_batch_bytes(documents.sparkSession)
    languages = sorted(dictionaries)
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(
        [dictionaries[language] for language in languages]
    )

    @arrow_udf("lang_pred string, score double, margin double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in broadcast_dicts.value]
        for texts in batches:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [
                    _predict_languages(chunk["text"], languages, compressors)
                    for chunk in chunks
                ]
            )

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and compress every text twice.
    prediction = identify.asNondeterministic()(sanitize_text(text_column))
    with_predictions = wrap_columns(documents, answer=prediction).select(
        "row", "answer.*"
    )
    is_rejected = (col("score") == 0) | (col("margin") < min_margin)
    return unwrap_columns(
        with_predictions.withColumn("rejected", is_rejected),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def filter_identified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Run ``identify_languages`` and drop the rejected rows.

    Raises ``DataError`` if ``dictionaries`` is empty and any text contains a letter, since every row would be dropped.
    """
    if (
        not dictionaries
        and not documents.filter(sanitize_text(text_column).rlike(r"\p{L}")).isEmpty()
    ):
        raise DataError(
            "no language has a dictionary: label some documents, or supply dictionaries learned elsewhere"
        )
    identified = identify_languages(
        documents, dictionaries, min_margin=min_margin, text_column=text_column
    )
    return identified.filter("NOT rejected")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH_LENGTH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_languages(
    texts: pa.Array, languages: list[str], compressors: list[zstandard.ZstdCompressor]
) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    margins = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if languages and has_letters.any():
        sizes = _compressed_sizes(texts.filter(has_letters), compressors)
        sorted_sizes = np.sort(sizes, axis=1)
        labels[has_letters] = np.array(languages, object)[sizes.argmin(axis=1)]
        scores[has_letters] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(
            axis=1
        )
        margins[has_letters] = (
            1 - sorted_sizes[:, 0] / sorted_sizes[:, 1] if len(languages) > 1 else 1
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores, margins],
        ["lang_pred", "score", "margin"],
    )


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size of each text's lowercased words under each dictionary."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
    )
    padded = [
        b" " + text + _PADDING
        for text in normalized.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for text in padded
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    sizes = np.array(
        [
            [len(compressor.compress(chunk)) for chunk in chunks]
            for compressor in compressors
        ]
    )
    return reduce_lists(
        np.add,
        lengths_to_offsets([-(-len(text) // _CHUNK_BYTES) for text in padded]),
        sizes.T,
    )
