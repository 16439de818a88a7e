"""Report queries that run each corpus operator with production settings on the tables in a data directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding, label). Reports replace long outputs with digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    mode,
    replace,
    sha2,
    size,
    to_json,
    transform,
)

from yearloom.llm.alignment import align_corpus
from yearloom.llm.byte_bpe import BytePairCodec, encode_documents
from yearloom.llm.collocations import score_collocations, top_collocations
from yearloom.llm.credentials import STRONG_PATTERNS, find_credentials
from yearloom.llm.embedding_duplicates import embedding_duplicate_groups
from yearloom.llm.hamming_search import nearest_codes, sign_code
from yearloom.llm.language import identify_languages, learn_dictionaries
from yearloom.llm.mixing import sample_mixture, word_count
from yearloom.llm.near_duplicates import near_duplicate_groups
from yearloom.llm.ngram_scoring import score_texts
from yearloom.llm.phrase_counts import count_phrases
from yearloom.llm.quality import fit_quality_model, score_quality
from yearloom.llm.quality_features import FeatureSpace
from yearloom.llm.recipe import in_fold, read_corpus_table, target_mixture
from yearloom.llm.sharding import assign_shards
from yearloom.llm.token_files import read_token_files, write_token_files
from yearloom.llm.tokenizer_pairs import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    TokenizerPair,
)
from yearloom.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from yearloom.sources.scratch import create_scratch_dir, stage


def packed_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's offset, length and checksum."""
    token_dir = output_dir or str(create_scratch_dir(spark))
    encoder = TextEncoder(
        spark, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), token_dir, encoder
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, by Hamming distance between sign bits.

    Only embeddings with the most common dimension are used. The rest are excluded as both queries and candidates.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    n_bits = (
        embeddings_df.agg(mode(array_size("embedding"), deterministic=True)).first()[0]
        or 1
    )
    codes_df = embeddings_df.select(
        col("vec_id").alias("id"), sign_code("embedding", n_bits).alias("code")
    )
    return nearest_codes(
        codes_df, codes_df.filter("id % 100 = 0"), 10, n_bits
    ).withColumnRenamed("item_id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five folds of the labels from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(
        documents_df, train_labels_df, FeatureSpace(amounts=("n_chars",))
    )
    return score_quality(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def text_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group near-duplicate documents that share at least 85% of their five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds when training the dictionaries."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    return identify_languages(
        documents_df, learn_dictionaries(documents_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through the BPE codec, and report digests of the token ids and the decoded bytes."""
    codec = BytePairCodec.from_file(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    # Serialise via JSON to avoid allocating a string per id.
    ids_string = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards with equal row counts, stratified by source.

    ``size`` includes 16 bytes of framing per record. ``law`` names the balancing criterion. ``grown_shard`` is null
    because count-based sharding requires a full reassignment when a shard is added.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records_df, 40).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, transitively group embeddings with a cosine similarity of at least 0.93."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), group_column="label"
    )


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with the target weights in at most four epochs, one row per document and epoch."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    token_counts_df = stage(
        documents_df.select(
            "doc_id", "lang", "source", word_count("text").alias("n_tokens")
        )
    )
    tokens_taken_expr = "coalesce(token_limit, n_tokens) AS tokens_taken"
    return sample_mixture(
        token_counts_df, target_mixture(), col("n_tokens"), max_epochs=4
    ).selectExpr(
        "doc_id",
        "epoch",
        "draw",
        "leaf[0] AS domain",
        "lang",
        "source",
        "n_tokens",
        tokens_taken_expr,
        "leaf_budget",
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the counts and a digest of strong credential matches, and the spans of all matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    return find_credentials(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its alignment links are."""
    tokenizers = TokenizerPair(
        ByteLevelTokenizer(spark, resolve_vocabulary_path("byte_bpe_50k.json")),
        SentencePieceTokenizer(spark, resolve_vocabulary_path("piece_bpe_32k.model")),
        by_word=True,
    )
    aligned_df = align_corpus(
        read_corpus_table(spark, data_dir, "documents"), tokenizers
    ).documents
    return aligned_df.withColumn(
        "groups_sha256", expr("IF(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, among phrases of 2 to 5 words that occur at least 100 times."""
    counts = count_phrases(
        read_corpus_table(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    return top_collocations(score_collocations(counts), 2000)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one of five folds from training."""
    is_held_out = in_fold(1, 5)
    scores_df, training, _ = score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out
    )
    return scores_df.withColumns(
        {"held_out": is_held_out, "train_tokens": lit(training.tokens).cast("long")}
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
