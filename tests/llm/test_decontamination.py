"""Tests for positional-index phrase search, and for contamination detection against a brute-force scan."""

import re
from random import Random

import pytest

from tablerefinery.llm import jobs
from tablerefinery.llm.decontamination import ContaminationRule, detect_contamination
from tablerefinery.llm.positional_index import find_phrases, build_postings
from tablerefinery.sql_files import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, physical_plan, collect_tuples
from tests.support.tables import create_dataframe, query

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts, items, size=13):
    ngrams = {
        (item_id, words(text)[start : start + size])
        for item_id, text in items
        for start in range(max(len(words(text)) - size + 1, bool(words(text))))
    }
    for doc_id, doc_words in enumerate(map(words, texts)):
        matches = [
            (item_id, range(start, start + len(ngram)))
            for item_id, ngram in ngrams
            for start in range(len(doc_words))
            if doc_words[start] == ngram[0]
            and doc_words[start : start + len(ngram)] == ngram
        ]
        num_matched_words = len(
            {position for _, positions in matches for position in positions}
        )
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        yield doc_id, len(
            doc_words
        ), num_matched_words, item_ids, num_matched_words > 0 and 20 * num_matched_words >= len(
            doc_words
        )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = query(sample_dir, load_sql("benchmark_overlap"))
    assert_same_rows(jobs.benchmark_overlap(spark, sample_dir).drop("n_near"), expected)
    assert any(expected["contaminated"].to_pylist())


def test_handles_near_threshold_edge_case_and_long_texts(spark):
    item_words = generate_words(1, 20)
    texts = [
        item_words[:13] + generate_words(2, 247),
        item_words[:13] + generate_words(2, 248),
        item_words[:12],
        generate_words(3, 150_000) + item_words,
        item_words * 500,
    ]
    texts = [" ".join(text) for text in texts] + [
        "_".join(item_words).upper(),
        "é X É x",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:])),
        (9, "É, x"),
        (None, "汉字"),
        (4, None),
        (5, "?!"),
    ]

    actual = sorted(
        collect_tuples(
            detect_contamination(
                make_documents(spark, texts),
                create_dataframe(spark, ITEMS_SCHEMA, items * 2),
            ).drop("n_near")
        )
    )

    assert actual == list(brute_force(texts, items))
    assert [row[-1] for row in actual[:7]] == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_matches_brute_force_when_all_terms_are_frequent(spark, as_if_large):
    rng = Random(1)
    texts, items = (
        [" ".join(rng.choices("aaabc", k=rng.randint(0, max_words))) for _ in range(40)]
        for max_words in (60, 9)
    )
    result_df = detect_contamination(
        make_documents(spark, texts),
        create_dataframe(spark, ITEMS_SCHEMA, enumerate(items)),
        ContaminationRule(5),
    )
    assert_same_rows(
        result_df.drop("n_near"), brute_force(texts, list(enumerate(items)), 5)
    )


@pytest.mark.parametrize("lists", [1, 3])
def test_stored_index_supports_phrase_and_proximity_search_without_python_udfs(
    spark, tmp_path, lists
):
    documents_df = make_documents(
        spark,
        [
            "so Rare b c d",
            "rare b x c d",
            "rare c b d",
            "rare b x x c d",
            "rare b c",
            "b c d " * 9,
        ],
    )
    build_postings(documents_df).write.parquet(str(tmp_path / "index"))
    phrases_df = create_dataframe(
        spark,
        "words array<string>",
        [(["rare", "b", "c", "d"],), (["so"],), (["nowhere"],), ([],), (None,)],
    )

    matches_df = find_phrases(
        spark.read.parquet(str(tmp_path / "index")),
        documents_df,
        phrases_df,
        slop=1,
        lists=lists,
    )

    assert_same_rows(
        matches_df.drop("words"),
        [(0, 0, True), (0, 1, True), (1, 0, False), (2, 0, False)],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(matches_df)
    )
    assert "Exchange" not in physical_plan(build_postings(documents_df))


def test_handles_edge_case_rows_and_empty_input(spark):
    documents_df = make_edge_case_rows(spark, "a b", "c")
    items_df = with_clashing_columns(create_dataframe(spark, ITEMS_SCHEMA, [(1, "a")]))
    clean_rows = [(2, 1, 0, [], 0, False), (3, 0, 0, [], 0, False)]
    assert_same_rows(
        detect_contamination(documents_df, items_df),
        [(1, 2, 1, [1], 0, True), *clean_rows],
    )
    assert_same_rows(
        detect_contamination(documents_df, items_df.limit(0)),
        [(1, 2, 0, [], 0, False), *clean_rows],
    )
    assert collect_tuples(detect_contamination(documents_df.limit(0), items_df)) == []
