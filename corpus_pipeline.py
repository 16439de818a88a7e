"""Convert raw documents to token ids: filter by language, deduplicate, redact credentials, mix sources and tokenize.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages process texts
without truncation, accept nulls in any column, drop columns outside ``DOCUMENT_COLUMNS`` and handle empty input.
Duplicate rows are collapsed in ``near_dedup``; the other stages keep or drop them together. Each stage first releases
the previous stage's driver resources, so driver memory stays flat regardless of how many corpora a session processes.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from yearloom.llm.byte_bpe import BytePairCodec, encode_documents
from yearloom.llm.credentials import redact_credentials
from yearloom.llm.language import (
    filter_identified,
    learn_dictionaries,
    read_dictionaries,
)
from yearloom.llm.mixing import sample_mixture, word_count
from yearloom.llm.near_duplicates import drop_near_duplicates
from yearloom.llm.recipe import read_corpus_table, target_mixture
from yearloom.llm.tokenizing import resolve_vocabulary_path
from yearloom.session import get_session, release_unused_resources
from yearloom.sources.files import Location
from yearloom.sources.scratch import IterationCheckpointer, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
DICTIONARY_TABLE = "language_dictionaries.parquet"
MIXED_LANGUAGE_THRESHOLD = 0.8


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language, and fill a null ``lang`` with the prediction.

    Uses the dictionaries saved by ``write_dictionaries`` as ``DICTIONARY_TABLE`` in the input directory if present,
    and otherwise learns them from the documents that have a ``lang``. Raises ``DataError`` if neither is available.
    """
    release_unused_resources(spark)
    dictionary_path = Location(spark, sf_dir) / DICTIONARY_TABLE
    dictionaries = (
        read_dictionaries(spark, str(dictionary_path))
        if dictionary_path.exists()
        else learn_dictionaries(docs)
    )
    identified_df = filter_identified(docs, dictionaries)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the lowest id per group."""
    release_unused_resources(spark)
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute ``n_chars``. No documents are dropped."""
    release_unused_resources(spark)
    return (
        redact_credentials(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a ``MIXED_LANGUAGE_THRESHOLD`` fraction of the words, as close to the target weights as possible.

    Documents are never repeated or truncated, so each leaf of the mixture may exceed its budget by up to one document.
    """
    release_unused_resources(spark)
    return sample_mixture(
        docs,
        target_mixture(),
        word_count("text"),
        budget_share=MIXED_LANGUAGE_THRESHOLD,
    ).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, BPE token ``ids`` and token count. A null text yields no tokens."""
    release_unused_resources(spark)
    codec = BytePairCodec.from_file(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    # Earlier stages have grown the executor heaps, leaving little memory for Python workers.
    return encode_documents(docs, codec, stage_folds=True).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage to read.

    Once a checkpoint is written, the stage's temporary tables and the previous checkpoint are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage_fn in STAGES:
        with scratch_scope():
            docs = checkpointer.stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    folders = parser.parse_args()
    run_pipeline(get_session(), folders.input).write.parquet(folders.output)
