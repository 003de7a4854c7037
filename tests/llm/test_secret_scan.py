"""Tests for secret detection, checked against Python regular expressions. All credentials here are synthetic."""

import re
import string
from collections import Counter
from hashlib import sha256
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablerefinery.llm import jobs
from tablerefinery.llm.secret_scan import (
    SecretRules,
    max_window_entropy,
    redact_secrets,
    secret_spans,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, physical_plan, collect_tuples
from tests.support.tables import read_raw_rows

AWS_ACCESS_KEY = "AKIA" + "Q7" * 8
HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015"
HIGH_ENTROPY_TOKEN = "kX9vT2mQ7zLp4Wc8Rn3BfY6hJd1G"
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(pattern_index for _, pattern_index, _ in spans)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def evaluate(spark, texts, column_fn):
    return [
        value
        for _, value in sorted(
            collect_tuples(
                make_documents(spark, texts).select("doc_id", column_fn(col("text")))
            )
        )
    ]


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, sample_dir):
    findings_df = jobs.secret_findings(spark, sample_dir)
    rows = read_raw_rows(sample_dir, "documents")
    assert_same_rows(
        findings_df.drop("spans"),
        [expected_row(row["doc_id"], row["text"]) for row in rows],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(findings_df))
    assert findings_df.where(
        "n_assign + n_access + n_hex = 0 AND spans != ''"
    ).isEmpty()


def test_handles_mixed_patterns_and_thousands_of_matches(spark, tmp_path):
    fragments = [
        "token",
        "Pass",
        "WORD",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "abcde",
        "x",
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
        HEX_TOKEN[:23],
        HEX_TOKEN,
        HIGH_ENTROPY_TOKEN,
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    texts += [
        "token=token = abcdefgh",
        "é😀 token: abcdef " * 20_000 + HEX_TOKEN,
        *EDGE_CASE_TEXTS,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.secret_findings(spark, str(tmp_path)).drop("spans"),
        map(expected_row, range(999), texts),
    )


def test_entropy_spans_sort_after_pattern_spans_with_same_start(spark):
    (spans,) = evaluate(
        spark, [f"😀 {HEX_TOKEN} and {HIGH_ENTROPY_TOKEN}."], secret_spans
    )
    assert [tuple(span.values()) for span in spans] == [
        ("hex", 2, 34),
        ("entropy_hex", 2, 34),
        ("entropy_base64", 39, 67),
    ]


def test_entropy_threshold_depends_on_key_alphabet(spark):
    # Synthetic keys with 3.5 to 3.8 bits of entropy per character, plus one non-random string.
    lowercase_key = "k7x2k9q7m2x5k9z3w8qt"
    mixed_case_key = "k7X2k9Q7m2X5b9z3W8rt"
    texts = [
        lowercase_key,
        lowercase_key.upper(),
        mixed_case_key,
        f"kk_{lowercase_key}",
        "k7x2" * 8,
    ]
    actual = [
        [tuple(span.values()) for span in spans]
        for spans in evaluate(spark, texts, secret_spans)
    ]
    assert actual == [
        [("entropy_lower", 0, 20)],
        [("entropy_upper", 0, 20)],
        [("entropy_mixed", 0, 20)],
        [("entropy_lower", 3, 23)],
        [],
    ]


def test_redacts_nearly_all_random_alphanumeric_keys(spark):
    # Synthetic random keys of the minimum detectable length.
    alphabets = [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    alphabets += [string.ascii_letters + string.digits]
    rng = Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=20))
        for _ in range(500)
        for alphabet in alphabets
    ]
    redacted = evaluate(spark, keys, redact_secrets)
    assert min(redacted[i::3].count("[REDACTED]") for i in range(3)) >= 480


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(count / 12 * log2(count / 12) for count in Counter(window).values())

    rng = Random(2)
    values = [
        "".join(rng.choices(string.hexdigits[: rng.randint(1, 22)], k=size))
        for size in range(1, 120)
    ]
    expected = [
        max(
            (entropy(value[start : start + 12]) for start in range(len(value) - 11)),
            default=None,
        )
        for value in values
    ]
    actual = evaluate(
        spark, values, lambda value: max_window_entropy(value, string.hexdigits, 12)
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_detects_single_high_entropy_window_and_allow_list_suppresses_only_entropy_findings(
    spark,
):
    benign_texts = [
        "3f2504e0-4f89-41d3-9a0c-b7e5e82c6301",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "QuickBrownFoxJumpsOverLazyDog",
    ]
    benign_texts += ["org/blog/2024/why-jumping-frogs-vex", string.ascii_letters]
    texts = [
        "A" * 5000 + HIGH_ENTROPY_TOKEN + "A" * 5000,
        "password=EXAMPLE",
        *benign_texts,
    ]

    def count_findings(rules):
        return evaluate(spark, texts, lambda text: F.size(secret_spans(text, rules)))

    assert count_findings(SecretRules()) == [1, 1, 0, 0, 0, 0, 0]
    assert count_findings(SecretRules(allow_list=()))[3:] == [1, 1, 1, 1]


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f"é token={HEX_TOKEN}z 😀{HIGH_ENTROPY_TOKEN}😀 {AWS_ACCESS_KEY}",
        f"{HEX_TOKEN}\n" * 3000,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        "é [REDACTED] 😀[REDACTED]😀 [REDACTED]",
        "[REDACTED]\n" * 3000,
        *EDGE_CASE_TEXTS,
    ]
    assert evaluate(spark, texts, redact_secrets) == expected


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    edge_case_df = make_edge_case_rows(spark, AWS_ACCESS_KEY, "b")
    for name, df in (("odd", edge_case_df), ("empty", edge_case_df.limit(0))):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        expected = [
            expected_row(*row) for row in collect_tuples(df.select("doc_id", "text"))
        ]
        assert_same_rows(
            jobs.secret_findings(spark, str(tmp_path / name)).drop("spans"), expected
        )
