"""Tests for each stage of the corpus pipeline. The insult and the credential are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablerefinery.llm import jobs
from tablerefinery.llm.segments import resolve_tokenizer_path
from tests.llm.support import (
    encode_with_library,
    packed,
    generate_words,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = " ".join(generate_words(999, 20))
CLEAN = {doc_id: " ".join(generate_words(doc_id, 80)) for doc_id in range(100, 300)}
CLEAN |= {300: None, 301: "", 302: "", 303: " ".join(generate_words(303, 100_000))}
TOXIC = {
    doc_id: " ".join(generate_words(doc_id, 80)) + " zorblak" * 3
    for doc_id in range(1, 40)
}
# Once this toxic near-duplicate is filtered out, the clean document with the higher ID must survive deduplication.
TOXIC[0] = CLEAN[100] + " zorblak" * 3
DUPLICATES = {400: CLEAN[101], 401: CLEAN[101].upper() + " more"}
CONTAMINATED = {500: f"{' '.join(generate_words(500, 80))} {BENCHMARK_ITEM}"}
SECRET = {600: "é password: hunter2x end"}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    documents = [
        *(CLEAN | TOXIC | DUPLICATES | CONTAMINATED | SECRET).items(),
        (102, CLEAN[102]),
        (None, "no id"),
    ]
    tables = {
        "documents": create_dataframe(
            spark,
            SCHEMA,
            [
                (doc_id, text, None, "web", len(text or "") or None)
                for doc_id, text in documents
            ],
        ),
        "labels": create_dataframe(
            spark,
            "doc_id bigint, toxic int",
            [
                (doc_id, int(doc_id in TOXIC))
                for doc_id in [*TOXIC, *CLEAN]
                if doc_id % 2
            ],
        ),
        "benchmark": create_dataframe(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")

    *filtered_dfs, redacted_df = (
        spark.read.parquet(f"{corpus_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    extra_ids_by_stage = [[*DUPLICATES, *CONTAMINATED, 102, None], CONTAMINATED, []]
    for df, extra_ids in zip(filtered_dfs, extra_ids_by_stage, strict=True):
        assert_same_rows(df.select("doc_id"), zip([*CLEAN, *SECRET, *extra_ids]))
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert all(df.schema == source_df.schema for df in [*filtered_dfs, redacted_df])

    texts = CLEAN | {600: "é [REDACTED] end"}
    expected = [
        (doc_id, text, len(text or "") or None) for doc_id, text in texts.items()
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)
    token_ids = encode_with_library(
        Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)), texts.values()
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids"), zip(texts, map(packed, token_ids))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert (
        collect_tuples(stage(spark, create_dataframe(spark, SCHEMA, []), corpus_dir))
        == []
    )
