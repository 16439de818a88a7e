"""Exact counts of all frequent phrases, using a vertically partitioned suffix tree (Mansour et al., 2011).

Suffixes that share a prefix form a subtree that can be built independently. A prefix with too many suffixes for one
task is extended word by word until each extension fits. The prefixes that fit are bin-packed into groups with a bounded
number of suffixes, and each group's subtrees are built in one task. A phrase's count is the sum of the leaf counts
below its node.

A phrase cannot be more frequent than its parts, so suffixes are truncated at rare words and rare prefixes are pruned.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import accumulate, count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
)

from yearloom.llm.batches import (
    CHUNK_BYTES,
    recode_by_frequency,
    flatten_bytes,
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    splitmix64_mix,
    split_words,
)
from yearloom.llm.blocks import (
    Block,
    to_dense_array,
    explode_entries,
    build_text_blocks,
    look_up,
    map_blocks,
    to_struct_array,
)
from yearloom.llm.frames import (
    BROADCAST_BYTES,
    seeded_uniform,
    sanitize_text,
    with_exclusive_cumsum,
)
from yearloom.llm.suffix_trees import SuffixTree, truncated_suffixes
from yearloom.llm.tallies import aggregate_corpus_counts, unpack_totals
from yearloom.llm.varints import pack, pack_lists, unpack
from yearloom.session import release_unused_resources
from yearloom.sources.scratch import stage, staging

# Phrases never span these punctuation marks or a line break.
PHRASE_DELIMITER = r"[.,;:!?\x0A-\x0D]"
UNDETERMINED_LANGUAGE = "und"
SUFFIXES_PER_GROUP = 1 << 20
MAX_PHRASE_WORDS = 31

_BLOCK_SCHEMA = "codes binary, n_words long, words array<struct<lang: string, word: string, occurrences: long>>"
_PATH_SCHEMA = "path array<long>, occurrences long"
# A group id modulo this value is the group's prefix length. The two sentinel ids have remainder 0.
_NUM_LENGTHS = MAX_PHRASE_WORDS + 1
_NEEDLESS, _TOO_LARGE = 0, _NUM_LENGTHS
_FREQUENCY_CLASSES = 64


class PhraseCounts(NamedTuple):
    """Counts for ``phrases`` (lang, phrase, n_words, occurrences) and ``languages`` (lang, total word occurrences)."""

    phrases: DataFrame
    languages: DataFrame


def count_phrases(
    documents: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    block_bytes: int = CHUNK_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
    text_column: str = "text",
    language_column: str = "lang",
) -> PhraseCounts:
    """Count, per language, every phrase of 1 to ``max_words`` words that occurs at least ``min_count`` times.

    Texts are ASCII-lowercased and split on ASCII whitespace and ``PHRASE_DELIMITER``; a phrase's words are joined with
    single spaces. Overlapping occurrences are all counted. Each task builds a tree of at most ``group_suffixes``
    suffixes, at about 300 bytes each. The frequent words and the group assignments for each prefix length are broadcast
    if they fit in ``broadcast_bytes``, and shuffle-joined otherwise. Neither limit affects the result, nor does
    ``block_bytes``.

    A null language becomes "und", a null text is treated as empty, and texts are never truncated. Duplicate rows are
    all counted. Other columns are not read, and empty input returns no rows.
    """
    if min_count < 1 or not 2 <= max_words <= MAX_PHRASE_WORDS or group_suffixes < 2:
        raise ValueError(
            f"phrases need a count of 1 or more, 2 to {MAX_PHRASE_WORDS} words, and groups of several suffixes"
        )
    lang = coalesce(
        make_valid_utf8(col(language_column).cast("string")), lit(UNDETERMINED_LANGUAGE)
    )
    texts_df = documents.select(
        lang.alias("lang"), sanitize_text(text_column).alias("text")
    )
    half = group_suffixes // 2
    with staging() as materialise:
        with staging() as materialise_temp:
            blocks_df = build_text_blocks(
                texts_df, _encode_block, _BLOCK_SCHEMA, block_bytes, materialise_temp
            )
            word_counts_df = materialise_temp(
                _sum_occurrences(explode_entries(blocks_df, "words"), ["lang", "word"])
            )
            languages_df = stage(_sum_occurrences(word_counts_df, ["lang"]))
            vocab_df, class_starts = _assign_word_ids(
                word_counts_df.filter(col("occurrences") >= min_count),
                half,
                materialise,
            )
            release_unused_resources(documents.sparkSession)
            encoded_df = materialise(
                _encode_word_ids(blocks_df, vocab_df, broadcast_bytes), large_rows=True
            )
        release_unused_resources(documents.sparkSession)

        routed_df = encoded_df.withColumn("class_starts", lit(class_starts))
        length, n_oversized, n_blocks = (
            1,
            class_starts[1] - class_starts[0],
            encoded_df.count(),
        )
        while n_oversized and length < max_words:
            length += 1
            count_prefixes, assign_groups = partial(
                _count_extended_prefixes, length
            ), partial(_bin_pack_prefixes, min_count, half, length)
            routes_df, n_oversized = aggregate_corpus_counts(
                routed_df,
                n_blocks,
                count_prefixes,
                settle=assign_groups,
                store=materialise,
            )
            can_broadcast = (
                _sum_expr(
                    routes_df,
                    "aggregate(totals, 0L, (size, part) -> size + length(part) + 16)",
                )
                <= broadcast_bytes
            )
            routes_df = routes_df.withColumnRenamed("totals", f"routes_{length}").hint(
                "broadcast" if can_broadcast else "merge"
            )
            routed_df = routed_df.join(routes_df, "block", "left")

        grouped_suffixes = map_blocks(
            routed_df,
            partial(_count_suffixes_by_group, max_words),
            "group long, leaves binary",
        ).groupBy("group")
        nodes_df = grouped_suffixes.applyInArrow(
            lambda leaves: _subtree_counts(min_count, max_words, leaves), _PATH_SCHEMA
        )
        if n_oversized or length > 2:
            oversized_df = _sum_occurrences(
                map_blocks(routed_df, _count_oversized_prefixes, _PATH_SCHEMA), ["path"]
            )
            nodes_df = nodes_df.union(
                materialise(oversized_df.filter(col("occurrences") >= min_count))
            )
            release_unused_resources(documents.sparkSession)
        unigrams_df = vocab_df.selectExpr(
            "lang", "word AS phrase", "1 AS n_words", "occurrences"
        )
        return PhraseCounts(
            stage(unigrams_df.unionByName(_decode_phrases(nodes_df, vocab_df))),
            languages_df,
        )


def _sum_occurrences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))


def _assign_word_ids(
    words: DataFrame, half: int, materialise: Callable[..., DataFrame]
) -> tuple[DataFrame, list[int]]:
    """Assign 1-based word ids (``number``) by frequency class, and return the words and the first id of each class.

    Class 0 holds the words whose count exceeds ``half``, which is half a group's capacity. In any other class c, 2**c
    words fit in one group, so a word's group can be derived from its id.
    """
    frequency_class = expr(
        f"IF(occurrences > {half}, 0, length(bin({half} DIV occurrences)))"
    )
    classified_df = materialise(
        words.withColumns(
            {"class": frequency_class, "draw": seeded_uniform(0, "lang", "word")}
        )
    )
    class_sizes = dict(classified_df.groupBy("class").count().collect())
    class_starts = list(
        accumulate(
            (
                class_sizes.get(class_id, 0)
                for class_id in range(_FREQUENCY_CLASSES - 1)
            ),
            initial=1,
        )
    )
    ranked_df = with_exclusive_cumsum(
        classified_df, "before", lit(1), ["class"], "draw", ["lang", "word"]
    )
    word_id = lit(class_starts)[col("class")] + col("before")
    return (
        materialise(ranked_df.select(*words.columns, word_id.alias("number"))),
        class_starts,
    )


def _encode_word_ids(
    blocks_df: DataFrame, vocab_df: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Encode each block's ``text`` as word ids, using 0 for delimiters and rare words."""

    def recode_blocks(
        rows: DataFrame, get_word_ids: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        def recode_block(block: Block) -> dict:
            return {
                "block": [block["block"]],
                "text": [
                    pack(np.append(0, get_word_ids(block))[unpack(block["codes"])])
                ],
            }

        return map_blocks(rows, recode_block, "block long, text binary")

    if _sum_expr(vocab_df, "octet_length(lang || word) + 16") > broadcast_bytes:
        matches_df = look_up(
            explode_entries(blocks_df, "words"),
            vocab_df.drop("occurrences").hint("merge"),
            ["lang", "word"],
            "found",
        )
        joined_df = blocks_df.drop("words").join(matches_df, "block")
        return recode_blocks(
            joined_df,
            lambda block: to_dense_array(block["found"], "number", block["n_words"]),
        )

    sorted_vocab = vocab_df.drop("occurrences").toArrow().sort_by("number")
    broadcast_vocab = blocks_df.sparkSession.sparkContext.broadcast(
        _word_language_keys(sorted_vocab).combine_chunks()
    )

    def lookup_word_ids(block: Block) -> np.ndarray:
        keys = _word_language_keys(pa.Table.from_struct_array(block["words"]))
        return pc.index_in(keys, broadcast_vocab.value).fill_null(-1).to_numpy() + 1

    return recode_blocks(blocks_df, lookup_word_ids)


def _word_language_keys(words: pa.Table) -> pa.ChunkedArray:
    return pc.binary_join_element_wise(words["word"], words["lang"], " ")


def _sum_expr(rows: DataFrame, expression: str) -> int:
    return rows.selectExpr(f"sum({expression})").first()[0] or 0


def _bin_pack_prefixes(
    min_count: int, half: int, length: int, totals: np.ndarray, number: int, ranges: int
) -> tuple[np.ndarray, int]:
    """Bin-pack one range of extended prefixes by cumulative count, starting a new group every ``half`` suffixes.

    A prefix of at most half a group's capacity therefore cannot overflow the group it starts in. Larger prefixes are
    marked ``_TOO_LARGE``. Prefixes are identified by hash; a collision only puts two prefixes in the same group, where
    they are still counted separately.
    """
    is_frequent = totals >= min_count
    is_oversized = totals > half
    offsets = lengths_to_offsets(totals * (is_frequent & ~is_oversized))[:-1]
    groups = np.where(
        is_oversized,
        _TOO_LARGE,
        (offsets // half * ranges + number) * _NUM_LENGTHS + length,
    )
    return np.where(is_frequent, groups, _NEEDLESS), np.count_nonzero(
        is_frequent & is_oversized
    )


def _decode_phrases(nodes_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    exploded_df = nodes_df.select("*", posexplode("path").alias("place", "number"))
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        exploded_df.join(vocab_df.select("number", "lang", "word"), "number")
        .groupBy("lang", "path", "occurrences")
        .agg(array_join(ordered_words, " ").alias("phrase"))
        .select("lang", "phrase", size("path").alias("n_words"), "occurrences")
    )


def _encode_block(chunk: pa.RecordBatch) -> Block:
    """Dictionary-encode texts as 1-based indices into the distinct (language, word) pairs, with 0 for a delimiter."""
    segments = pc.split_pattern_regex(pc.ascii_lower(chunk["text"]), PHRASE_DELIMITER)
    words = split_words(segments.flatten())
    langs = chunk["lang"].dictionary_encode()
    word_langs = np.repeat(
        langs.indices.to_numpy().astype(np.int64),
        np.diff(words.offsets[get_list_offsets(segments)]),
    )
    encoded_pairs = pa.array(word_langs << 32 | words.codes).dictionary_encode()
    codes, frequency_order = recode_by_frequency(encoded_pairs.indices.to_numpy())
    lang_codes, word_codes = np.divmod(
        encoded_pairs.dictionary.to_numpy()[frequency_order], 1 << 32
    )
    entries = to_struct_array(
        lang=langs.dictionary.take(lang_codes),
        word=words.distinct.take(word_codes),
        occurrences=np.bincount(codes),
    )
    return {
        "codes": pack(np.insert(codes + 1, words.offsets[1:], 0)),
        "n_words": len(entries),
        "words": entries,
    }


def _assign_suffix_groups(
    block: Block,
) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Return the block's word ids and the group id of the suffix starting at each position.

    Also return, for each prefix length of 2 or more, the start positions of suffixes whose prefix is still oversized.
    """
    text = unpack(block["text"])
    class_starts = block["class_starts"].to_numpy().astype(np.int64)
    oversized_starts = {}
    classes = np.searchsorted(class_starts[1:], text, "right")
    groups = (
        ((text - class_starts[classes]) >> classes) * _FREQUENCY_CLASSES + classes
    ) * _NUM_LENGTHS + 1
    groups[classes == 0] = _TOO_LARGE
    # Skip single-word suffixes, since unigram counts are already known.
    groups[(text == 0) | (np.roll(text, -1) == 0)] = _NEEDLESS
    for length in takewhile(lambda length: f"routes_{length}" in block, count(2)):
        starts, hashes = _extend_prefixes(text, groups, length)
        groups[groups == _TOO_LARGE] = _NEEDLESS
        if len(starts):
            groups[starts] = unpack_totals(block[f"routes_{length}"])[
                np.unique(hashes, return_inverse=True)[1]
            ]
        oversized_starts[length] = starts[groups[starts] == _TOO_LARGE]
    return text, groups, oversized_starts


def _extend_prefixes(
    text: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend oversized prefixes to ``length`` words where possible, and return their start positions and hashes."""
    starts = np.flatnonzero(groups == _TOO_LARGE)
    starts = starts[text[starts + length - 1] > 0]
    hashes = np.zeros(len(starts), np.uint64)
    for word_ids in truncated_suffixes(text, starts, length):
        hashes = splitmix64_mix(hashes + word_ids.view(np.uint64))
    return starts, hashes


def _count_extended_prefixes(
    length: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    text, groups, _ = _assign_suffix_groups(block)
    return np.unique(_extend_prefixes(text, groups, length)[1], return_counts=True)


def _count_oversized_prefixes(block: Block) -> dict:
    """Count the block's occurrences of multi-word prefixes that are too large for any group."""
    text, _, oversized_starts = _assign_suffix_groups(block)
    nodes = (
        SuffixTree.build(truncated_suffixes(text, starts, depth)).nodes(depth)
        for depth, starts in oversized_starts.items()
    )
    return _nodes_to_columns(nodes)


def _count_suffixes_by_group(max_words: int, block: Block) -> dict:
    """Serialise the block's distinct suffixes by group, each followed by its occurrence count."""
    text, groups, _ = _assign_suffix_groups(block)
    starts = np.flatnonzero((groups != _NEEDLESS) & (groups != _TOO_LARGE))
    tree = SuffixTree.build(
        np.vstack([groups[starts], truncated_suffixes(text, starts, max_words)])
    )
    group_starts = np.flatnonzero(tree.shared == 0)
    records = np.column_stack([*tree.leaves[1:], tree.totals])
    offsets = np.append(group_starts, len(records)) * (max_words + 1)
    return {
        "group": tree.leaves[0, group_starts],
        "leaves": pack_lists(offsets, records.ravel()),
    }


def _subtree_counts(min_count: int, max_words: int, leaves: pa.Table) -> pa.Table:
    """Build one group's subtrees and return their frequent multi-word nodes."""
    records = (
        unpack(flatten_bytes(leaves["leaves"].combine_chunks())[1])
        .reshape(-1, max_words + 1)
        .T.copy()
    )
    tree = SuffixTree.build(records[:-1], records[-1])
    length = leaves["group"][0].as_py() % _NUM_LENGTHS
    return pa.table(
        _nodes_to_columns(
            tree.nodes(depth, min_count)
            for depth in range(max(length, 2), max_words + 1)
        )
    )


def _nodes_to_columns(nodes: Iterable[tuple[np.ndarray, np.ndarray]]) -> dict:
    matrices, totals = zip(*nodes)
    paths = [
        to_list_array(
            np.arange(word_ids.shape[1] + 1) * len(word_ids), word_ids.T.ravel()
        )
        for word_ids in matrices
    ]
    return {"path": pa.concat_arrays(paths), "occurrences": np.concatenate(totals)}
