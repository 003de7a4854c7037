"""Score text quality with gradient-boosted trees over language-independent features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from tablerefinery.functions.names import quoted
from tablerefinery.llm import arrays
from tablerefinery.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from tablerefinery.llm.corpus import prepare_texts, sample_rows


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    text_bits = arrays.MAX_CHUNK_ROWS.bit_length()
    keys, counts = arrays.unique_counts(
        text_indices.astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    key_text_indices = (keys >> (64 - text_bits)).astype(np.intp)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, key_text_indices, counts)
    totals = np.bincount(text_indices, minlength=num_texts)
    return _safe_ratio(
        totals - np.bincount(key_text_indices, minlength=num_texts), totals
    ), _safe_ratio(max_counts, totals)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named character, word and line features for a chunk of full texts. Null texts yield zeros."""
    num_texts = len(texts)
    code_points, offsets = arrays.code_points(texts)
    char_counts = np.diff(offsets)
    num_classes = len(arrays.CHARACTER_CLASSES)
    bin_indices = arrays.parent_indices(
        offsets
    ) * num_classes + arrays.character_classes(code_points)
    class_counts = (
        np.bincount(bin_indices, minlength=num_texts * num_classes)
        .reshape(num_texts, num_classes)
        .T
    )

    words = arrays.split_words(texts)
    word_counts = np.diff(words.bounds)
    word_to_text = arrays.parent_indices(words.bounds)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_hashes = arrays.hash_strings(words.distinct)[words.numbers]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            arrays.segment_sums(values[words.numbers], words.bounds), word_counts
        )

    def match_words(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.distinct, pattern).to_numpy(False)

    def compute_ngram_repetition(n: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams = arrays.ngram_hashes(word_hashes, n)
        within_text = word_to_text[: len(ngrams)] == word_to_text[n - 1 :]
        return _repetition_ratios(
            ngrams[within_text], word_to_text[: len(ngrams)][within_text], num_texts
        )

    line_offsets = arrays.line_offsets(texts, words)
    line_to_text = word_to_text[line_offsets[:-1]]
    line_counts = np.bincount(line_to_text, minlength=num_texts)
    position_in_line = np.arange(len(word_hashes)) - np.repeat(
        line_offsets[:-1], np.diff(line_offsets)
    )
    line_hashes = arrays.segment_sums(
        arrays.mix64(word_hashes + position_in_line.astype(np.uint64)), line_offsets
    )
    ends_sentence = match_words(r"""[.!?…。]["')»”]*$""")

    def mean_over_lines(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(line_to_text, values, num_texts), line_counts)

    repeated_word_share, top_word_share = compute_ngram_repetition(1)
    repeated_trigram_share, top_trigram_share = compute_ngram_repetition(3)
    repeated_line_share, top_line_share = _repetition_ratios(
        line_hashes, line_to_text, num_texts
    )
    return {
        "characters": char_counts,
        "words": word_counts,
        "lines": line_counts,
        "letter_share": _safe_ratio(
            class_counts[arrays.LOWER] + class_counts[arrays.UPPER], char_counts
        ),
        "upper_case_share": _safe_ratio(
            class_counts[arrays.UPPER],
            class_counts[arrays.LOWER] + class_counts[arrays.UPPER],
        ),
        "digit_share": _safe_ratio(class_counts[arrays.DIGIT], char_counts),
        "punctuation_share": _safe_ratio(class_counts[arrays.PUNCTUATION], char_counts),
        "symbol_share": _safe_ratio(
            class_counts[arrays.SYMBOL] + class_counts[arrays.OTHER], char_counts
        ),
        "space_share": _safe_ratio(class_counts[arrays.SPACE], char_counts),
        "mean_word_length": mean_over_words(word_lengths),
        "short_word_share": mean_over_words(word_lengths <= 3),
        "long_word_share": mean_over_words(word_lengths >= 15),
        "letterless_word_share": mean_over_words(~match_words(r"\pL")),
        "sentence_end_share": mean_over_words(ends_sentence),
        "words_per_line": _safe_ratio(word_counts, line_counts),
        "short_line_share": mean_over_lines(np.diff(line_offsets) <= 3),
        "finished_line_share": mean_over_lines(
            ends_sentence[words.numbers[line_offsets[1:] - 1]]
        ),
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
        "repeated_triple_share": repeated_trigram_share,
        "top_triple_share": top_trigram_share,
        "repeated_line_share": repeated_line_share,
        "top_line_share": top_line_share,
    }


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    chunk_stats = [
        text_statistics(chunk) for chunk in list(arrays.chunks(texts)) or [texts]
    ]
    return np.vstack([np.column_stack(list(stats.values())) for stats in chunk_stats])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradientBoostedTrees:
    """Train a binary classifier on at most `max_rows` labelled documents, with `label_column` as the target.

    Features are computed on the executors, so the texts are never collected. Labels other than 0 or 1,
    and those with a null id or no matching document, are ignored. Conflicting labels for an id resolve
    to 1. Null texts are treated as empty. With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.selectExpr(
            f"bigint({quoted(id_column)}) AS doc_id",
            f"int({quoted(label_column)}) AS label",
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics_matrix(texts)), pa.list_(pa.float64()))

    sampled_labels = broadcast(sample_rows(valid_labels, "doc_id", max_rows))
    training_df = prepare_texts(documents, id_column, text_column).join(
        sampled_labels, "doc_id"
    )
    table = (
        training_df.select("doc_id", "label", extract_features("text").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = len(text_statistics(pa.array([""])))
    features = (
        pc.list_flatten(table["row"]).to_numpy().reshape(len(table), num_features)
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), params)


def quality_score(text: Column, model: GradientBoostedTrees) -> Column:
    """Return the predicted probability of label 1, based only on the full text. Null is scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_statistics_matrix(texts)))

    return score(text.cast("string"))
