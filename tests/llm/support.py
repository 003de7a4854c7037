"""Synthetic texts and DataFrames for testing the corpus operators."""

from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support.tables import create_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "a",
    "b",
    "row",
    "place",
    "label",
    "score",
    "words",
    "start",
    "ids",
    "kept",
    "count",
    "digest",
    "vector",
    "component_id",
    "redacted",
    "found",
    "position",
    "_salt",
    "odd.name",
)

# Synthetic texts covering unusual whitespace, scripts, case mappings and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  WE'LL they'RE   'quoted' a'b",
    "one  two　\n  three\x85 \x1c four​ ",
    "İSTANBUL ΟΔΟΣ Straße ǅ J̌ É ﬁn",
    "汉字 かな 한글 العربية हिन्दी ก้",
    "😀 a😀b 👩‍👩‍👧 \U0001d400\U0010ffff",
    "nul\x00byte \x7f ﻿ �",
    "12 3456 7.8,9:0; a.b,c;d:e!f?g...",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>.<|endoftext",
    "aaaaaaa bbbb ======== ...... \n\n\n\n   \n",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with very little overlap between seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices("bcdfgklmnprst", k=2)) + "".join(rng.choices("aeiou", k=4))
        for _ in range(num_words)
    ]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Create a documents DataFrame, taking IDs from the dict keys or numbering the texts from 0."""
    return create_dataframe(
        spark,
        "doc_id bigint, text string",
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("in the way") for name in CLASHING_COLUMNS})


def make_edge_case_rows(spark: SparkSession, text: str, other_text: str) -> DataFrame:
    """Create documents with a duplicate row, an ID with null and non-null text, a null ID and clashing column names."""
    rows = [(1, text), (1, text), (2, None), (2, other_text), (None, text), (3, None)]
    return with_clashing_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_library(
    tokenizer: Tokenizer, texts: Iterable[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
