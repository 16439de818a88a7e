"""Score texts with an n-gram language model trained on the same corpus using deleted interpolation.

The n-gram counts are as large as the corpus, so they are never collected to the driver. Texts are batched into blocks,
and each block is joined with the training counts of its own n-grams. These double as the context counts, since every
n-gram except the last in a text is followed by exactly one token.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline

from yearloom.llm.batches import (
    CHUNK_BYTES,
    recode_by_frequency,
    lengths_to_offsets,
    get_parent_indices,
    splitmix64_mix,
    sort_hashes,
    split_words,
    hash_strings,
)
from yearloom.llm.blocks import (
    Block,
    repartition_by_heavy_key,
    build_text_blocks,
    map_blocks,
)
from yearloom.llm.deleted_interpolation import (
    MAX_ORDER,
    NgramCounts,
    count_events,
    uniform_weights,
    fit_weights,
    interpolate_probabilities,
)
from yearloom.llm.frames import sanitize_text
from yearloom.llm.tallies import (
    BLOCKS_PER_COHORT,
    aggregate_corpus_counts,
    unpack_totals,
)
from yearloom.llm.varints import pack, unpack
from yearloom.session import release_unused_resources
from yearloom.sources.scratch import staged

BASE_PSEUDO_COUNT = 0.5

# Words never contain whitespace, so the end-of-text token cannot collide with a word.
_END_TOKEN = " "
_TOKENS_PER_BATCH = 1 << 15
_BLOCK_SCHEMA = "ids array<long>, train array<boolean>, n_tokens array<long>, codes binary, hashes binary"
_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"


class TrainingStats(NamedTuple):
    """Size of the training set. ``vocabulary`` is the number of distinct tokens."""

    texts: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """Uniform probability over the vocabulary plus a single out-of-vocabulary token."""
        return 1 / (self.vocabulary + 1)


class ScoredTexts(NamedTuple):
    """Result of ``score_texts``: the ``scores``, the training set statistics and the fitted ``weights`` per bucket."""

    scores: DataFrame
    training: TrainingStats
    weights: np.ndarray


def score_texts(
    documents: DataFrame,
    train: Column,
    *,
    order: int = 3,
    block_bytes: int = CHUNK_BYTES,
    cohort_blocks: int = BLOCKS_PER_COHORT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ScoredTexts:
    """Train an n-gram model of the given ``order`` on the rows where ``train`` is true, and score every text in full.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. Each output row has
    ``id_column``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability of the text) and
    ``base_score`` (the same under a unigram baseline with add-0.5 smoothing).

    The interpolation weights are fitted leave-one-out: each training text is removed from the counts and predicted
    from the rest, so every one serves as both training and held-out data. N-grams are never pruned and are compared
    as 64-bit hashes. ``block_bytes`` and ``cohort_blocks`` only affect task size.

    A null or empty text has only the end-of-text token, and a null ``train`` is treated as false. Without training
    rows, every token is out of vocabulary and both scores are 0. Every row is scored, even if its id is null or
    duplicated. Other columns are not read, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    doc_id = col(id_column).cast("long")
    is_train = train.eqNullSafe(True)
    texts_df = documents.select(
        doc_id.alias("id"),
        is_train.alias("train"),
        sanitize_text(text_column).alias("text"),
    )
    blocks_df = build_text_blocks(texts_df, _encode_block, _BLOCK_SCHEMA, block_bytes)
    n_blocks = blocks_df.count()
    block_counts_df = repartition_by_heavy_key(blocks_df, "block", n_blocks)
    # Count the highest order first: it needs the most scratch space, and no other totals are stored yet.
    for n in range(order, 0, -1):
        totals_df, n_distinct = aggregate_corpus_counts(
            blocks_df.drop("ids"),
            n_blocks,
            partial(_count_ngrams, n),
            cohort_blocks=cohort_blocks,
        )
        block_counts_df = block_counts_df.join(
            totals_df.withColumnRenamed("totals", f"totals_{n}"), "block"
        )

    train_lengths_df = blocks_df.select(inline(arrays_zip("train", "n_tokens"))).filter(
        "train"
    )
    n_texts, n_tokens = train_lengths_df.agg(count("*"), F.sum("n_tokens")).first()
    training = TrainingStats(n_texts, n_tokens or 0, n_distinct)
    weights = _fit_interpolation_weights(block_counts_df, training, order)
    release_unused_resources(documents.sparkSession)
    scores_df = map_blocks(
        block_counts_df, partial(_score_block, training, weights), _SCORE_SCHEMA
    )
    return ScoredTexts(scores_df.withColumnRenamed("id", id_column), training, weights)


def _fit_interpolation_weights(
    block_counts_df: DataFrame, training: TrainingStats, order: int
) -> np.ndarray:
    """Aggregate held-out event counts over the corpus and fit each bucket's weights in a separate task."""

    def fit_bucket(events: pa.Table) -> pa.Table:
        events, bucket = events.sort_by("event"), events["bucket"][0].as_py()
        bucket_weights = fit_weights(
            bucket,
            events["event"].to_numpy(),
            events["tokens"].to_numpy(),
            training.uniform,
            order,
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    held_out_df = map_blocks(
        block_counts_df,
        partial(_count_held_out_events, training, order),
        "bucket long, event long, tokens long",
    )
    events_df = held_out_df.groupBy("bucket", "event").agg(
        F.sum("tokens").alias("tokens")
    )
    weights = uniform_weights(order)
    weights_df = events_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    # Stage before collecting: a collected DataFrame retains its shuffle files, while a written one does not.
    with staged(block_counts_df.sparkSession, weights_df) as staged_df:
        for bucket, bucket_weights in staged_df.collect():
            weights[bucket] = bucket_weights
    return weights


def _encode_block(chunk: pa.RecordBatch) -> Block:
    """Dictionary-encode the texts as indices into the hashes of their distinct tokens."""
    offsets, codes, vocabulary = split_words(pc.ascii_lower(chunk["text"]))
    codes, frequency_order = recode_by_frequency(np.insert(codes + 1, offsets[1:], 0))
    return {
        "ids": chunk["id"],
        "train": chunk["train"],
        "n_tokens": np.diff(offsets) + 1,
        "codes": pack(codes),
        "hashes": hash_strings(pa.concat_arrays([pa.array([_END_TOKEN]), vocabulary]))[
            frequency_order
        ].tobytes(),
    }


def _ngram_hashes(block: Block) -> Iterator[np.ndarray]:
    """Yield, for n = 1, 2, ..., the hash of the n-gram ending at each token. Texts are padded with a start marker."""
    ngram_hashes = token_hashes = np.frombuffer(block["hashes"], np.uint64)[
        unpack(block["codes"])
    ]
    text_starts = _token_offsets(block)[:-1]
    while True:
        yield ngram_hashes
        ngram_hashes = (
            splitmix64_mix(_lag_tokens(ngram_hashes, text_starts, 1)) + token_hashes
        )


def _count_ngrams(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram hashes in a block, with their counts in its training texts."""
    ngram_hashes = next(islice(_ngram_hashes(block), n - 1, None))
    keys, counts = np.unique(ngram_hashes, return_counts=True)
    non_train_keys, non_train_counts = np.unique(
        ngram_hashes[~_training_token_mask(block)], return_counts=True
    )
    counts[np.searchsorted(keys, non_train_keys)] -= non_train_counts
    return keys, counts


def _lookup_ngram_counts(
    block: Block, order: int, deleted: bool = False
) -> Iterator[np.ndarray]:
    """Yield, per order, the training count of the n-gram ending at each token, excluding its own text if ``deleted``."""
    text_indices = get_parent_indices(_token_offsets(block)).astype(np.int32)
    for n, ngram_hashes in zip(range(1, order + 1), _ngram_hashes(block)):
        sorted_hashes, sort_indices = sort_hashes(ngram_hashes)
        totals = np.repeat(
            unpack_totals(block[f"totals_{n}"]), _run_lengths(sorted_hashes)
        )
        if deleted:
            per_text_counts = _run_lengths(sorted_hashes, text_indices[sort_indices])
            totals -= np.repeat(per_text_counts, per_text_counts)
        counts = np.empty_like(totals)
        counts[sort_indices] = totals
        yield counts


def _run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.diff(np.flatnonzero(np.concatenate([[True], is_boundary, [True]])))


def _iter_count_batches(
    block: Block,
    counts: list[np.ndarray],
    n_texts: int,
    n_tokens: int | np.ndarray,
    positions: np.ndarray,
) -> Iterator[NgramCounts]:
    """Yield batches of n-gram and context counts for the tokens at ``positions``, given the training set size."""
    context_counts = [
        _lag_tokens(lower_order, _token_offsets(block)[:-1], n_texts)
        for lower_order in counts[:-1]
    ]
    context_counts.insert(0, np.broadcast_to(n_tokens, len(counts[0])))
    for batch in np.split(
        positions, range(_TOKENS_PER_BATCH, len(positions), _TOKENS_PER_BATCH)
    ):
        yield NgramCounts(
            *(
                np.stack([row[batch] for row in rows])
                for rows in (counts, context_counts)
            )
        )


def _count_held_out_events(training: TrainingStats, order: int, block: Block) -> dict:
    """Count the leave-one-out events for the tokens of a block's training texts."""
    retained_counts = list(_lookup_ngram_counts(block, order, deleted=True))
    lengths = block["n_tokens"].to_numpy()
    train_positions = np.flatnonzero(_training_token_mask(block))
    n_other_tokens = np.repeat(training.tokens - lengths, lengths)
    events = count_events(
        _iter_count_batches(
            block, retained_counts, training.texts - 1, n_other_tokens, train_positions
        ),
        order,
    )
    return dict(zip(("bucket", "event", "tokens"), events))


def _score_block(training: TrainingStats, weights: np.ndarray, block: Block) -> dict:
    counts = list(_lookup_ngram_counts(block, weights.shape[1] - 1))
    text_starts = _token_offsets(block)[:-1]
    batches = _iter_count_batches(
        block, counts, training.texts, training.tokens, np.arange(len(counts[0]))
    )
    probs = np.concatenate(
        [
            interpolate_probabilities(batch, training.uniform, weights)
            for batch in batches
        ]
    )
    base_probs = (counts[0] + BASE_PSEUDO_COUNT) / (
        training.tokens + BASE_PSEUDO_COUNT * (training.vocabulary + 1)
    )
    return {
        "id": block["ids"],
        "n_tokens": block["n_tokens"],
        "n_known": np.add.reduceat(counts[0] > 0, text_starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(base_probs), text_starts),
        "score": np.add.reduceat(np.log10(probs), text_starts),
    }


def _lag_tokens(
    values: np.ndarray, text_starts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[text_starts] = fill_value
    return lagged


def _token_offsets(block: Block) -> np.ndarray:
    return lengths_to_offsets(block["n_tokens"].to_numpy())


def _training_token_mask(block: Block) -> np.ndarray:
    return np.repeat(
        block["train"].to_numpy(zero_copy_only=False), block["n_tokens"].to_numpy()
    )
