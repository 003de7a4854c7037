"""Tests for line- and passage-level deduplication."""

import re
import unicodedata
from collections import Counter
from random import Random

from tablerefinery.llm import jobs
from tablerefinery.llm.repeats import TextUnitConfig, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_words,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_raw_rows

BOILERPLATE_LINE = "Élan, all rights are reserved by us."


def collect_sorted_by_id(df):
    return df.toArrow().sort_by("doc_id").to_pylist()


def normalise_words(text):
    return tuple(unicodedata.normalize("NFKC", text).lower().split())


def test_keeps_first_occurrence_and_reports_code_point_offsets(spark):
    texts = {
        7: f"😀 top\n  ÉLAN,  all rights are reserved by us. \nend\nend",
        3: f"{BOILERPLATE_LINE}\nend\n{BOILERPLATE_LINE}\r\nlast",
        9: BOILERPLATE_LINE,
    }
    result_df = remove_repeats(make_documents(spark, texts)).drop(
        "has_repeated_passage"
    )
    assert sorted(collect_tuples(result_df)) == [
        (
            3,
            f"{BOILERPLATE_LINE}\nend\nlast",
            [{"start": 41, "end": 79, "first_doc_id": 3}],
            38,
            1,
        ),
        (7, "😀 top\n", [{"start": 6, "end": 54, "first_doc_id": 3}], 48, 3),
        (9, "", [{"start": 0, "end": 36, "first_doc_id": 3}], 36, 1),
    ]


def test_removes_short_duplicates_without_flagging_them_as_passages(spark):
    texts = [
        "All rights reserved.\nok",
        "new\nall  RIGHTS reserved.\n\nnew\nlast",
        "ok",
        "All rights reserved.\nok",
    ]
    assert sorted(collect_tuples(remove_repeats(make_documents(spark, texts)))) == [
        (0, texts[0], [], 0, 0, False),
        (1, "new\nlast", [{"start": 4, "end": 31, "first_doc_id": 0}], 27, 2, False),
        (2, "", [{"start": 0, "end": 2, "first_doc_id": 0}], 2, 1, False),
        (3, "", [{"start": 0, "end": 23, "first_doc_id": 0}], 23, 2, False),
    ]


def test_line_deduplication_matches_sequential_scan_on_skewed_data(spark, as_if_large):
    rng = Random(1)
    line_pool = [
        " ".join(generate_words(seed, rng.randint(1, 12))) for seed in range(150)
    ] + [BOILERPLATE_LINE] * 100
    texts = [
        "".join(f"{line}\n" for line in rng.choices(line_pool, k=rng.randint(0, 8)))
        for _ in range(200)
    ]
    line_counts, expected = Counter(), []
    for text in texts:
        unique_lines = []
        for line in text.splitlines(keepends=True):
            line_counts[line] += 1
            unique_lines += [line] if line_counts[line] == 1 else []
        expected.append("".join(unique_lines))

    actual = collect_sorted_by_id(
        remove_repeats(
            make_documents(spark, texts).repartition(5),
            TextUnitConfig(passage_words=None),
        )
    )

    assert [row["text"] for row in actual] == expected


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    texts = ["a b c\nd e f\n\nfirst", "second\n \na b\nc d e f", "a b c\nd e f\nthird"]
    actual = collect_sorted_by_id(
        remove_repeats(
            make_documents(spark, texts),
            TextUnitConfig(paragraphs=True, passage_words=None),
        )
    )
    assert [row["text"] for row in actual] == [texts[0], "second\n \n", texts[2]]


def test_removes_exact_span_of_fifty_word_passages_and_keeps_shorter_repeats(spark):
    texts = [
        " ".join(
            generate_words(1000 * copy_id + i, 20 + i)
            + generate_words(i, size)
            + generate_words(5000 * copy_id + i, 25)
        )
        for copy_id in (1, 2)
        for i, size in enumerate([50] * 100 + [31] * 20)
    ]
    actual = collect_sorted_by_id(remove_repeats(make_documents(spark, texts)))

    assert [row["has_repeated_passage"] for row in actual] == [False] * 120 + [
        True
    ] * 100 + [False] * 20
    for i, row in enumerate(actual[120:220]):
        (span,) = row["removed"]
        assert (
            texts[120 + i][span["start"] : span["end"]]
            == " ".join(generate_words(i, 50)) + " "
        )
        assert span["first_doc_id"] == i


def test_preserves_unique_text_and_detects_all_long_repeats_on_sample_data(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_raw_rows(sample_dir, "documents")
    }
    seen_passage_hashes = set()
    seen_lines = set()
    seen_text = ""
    for row in collect_sorted_by_id(jobs.texts_without_repeats(spark, sample_dir)):
        text = remaining_text = texts.pop(row["doc_id"])
        duplicate_lines = []
        for line in re.finditer(r"\S(.*\S)?", text):
            duplicate_lines += [line] if normalise_words(line[0]) in seen_lines else []
            seen_lines.add(normalise_words(line[0]))
        assert row["n_repeated_lines"] == len(duplicate_lines)
        for line in duplicate_lines:
            assert any(
                span["start"] <= line.start() and line.end() <= span["end"]
                for span in row["removed"]
            )
        for span in reversed(row["removed"]):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["end"] :]
            )
            # A duplicate line and the adjacent text in the same span may come from different sources.
            boundaries = [
                offset
                for line in duplicate_lines
                for offset in line.span()
                if text[span["start"] : offset].strip()
            ]
            prefix = " ".join(
                normalise_words(text[span["start"] : min([span["end"], *boundaries])])[
                    :6
                ]
            )
            assert prefix in seen_text or prefix in " ".join(
                normalise_words(text[: span["start"]])
            )
        assert row["text"] == remaining_text
        words = normalise_words(text)
        passage_hashes = {
            hash(words[start : start + 50]) for start in range(len(words) - 49)
        }
        assert row["has_repeated_passage"] or not passage_hashes & seen_passage_hashes
        seen_passage_hashes |= passage_hashes
        seen_text += " ".join(words) + "\n"
    assert not texts


def test_handles_edge_case_periodic_and_long_texts(spark):
    long_text = "\n".join(
        " ".join(generate_words(seed, 1 + seed % 20)) for seed in range(20_000)
    )
    actual = collect_sorted_by_id(
        remove_repeats(
            make_documents(
                spark, [long_text, long_text, "ha " * 5000, *EDGE_CASE_TEXTS]
            )
        )
    )
    deduplicated_text = "\n".join(dict.fromkeys(long_text.split("\n")))
    assert [row["text"] for row in actual] == [
        deduplicated_text,
        "",
        "ha " * 32,
        *EDGE_CASE_TEXTS,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    df = make_edge_case_rows(spark, BOILERPLATE_LINE, BOILERPLATE_LINE)
    assert_same_rows(
        remove_repeats(df).select("doc_id", "text"),
        [(1, BOILERPLATE_LINE), (2, ""), (3, None)],
    )
    assert collect_tuples(remove_repeats(df.limit(0))) == []
