"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's we'll THEY'RE don't 'S  two  spaces,\ttabs\r\n\r\nand   the end  ",
    "12345 6.78 ½ ٣٤ x²",
    "Ünï é ́ İSTANBUL ΣΟΦΟΣ straße 日本語のテキスト",
    "no break wide　\u0085 \x1c\x1f  line ﻿",
    "nul \x00 inside 😀👩‍👩‍👧 \U0001d400",
    "<|endoftext|> is only text<|startoftext|>",
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "draw",
    "bin",
    "rank",
    "leaf",
    "tokens",
    "digest",
    "score",
    "spans",
    "shard",
    "words",
    "size",
]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def generate_text(
    rng: np.random.Generator, num_words: int, syllables: str = "ka lo mi ne su ra ti po"
) -> str:
    """Generate a text of random words, each made of two to four of the given syllables."""
    samples = rng.choice(syllables.split(), (num_words, 4))
    lengths = rng.integers(2, 5, num_words)
    return " ".join(
        "".join(sample[:length]) for sample, length in zip(samples, lengths)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
