"""Score texts for toxicity using positive-unlabelled learning, which needs no non-toxic labels."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr, lit

from tablerefinery.functions.names import quoted
from tablerefinery.llm import arrays
from tablerefinery.llm.corpus import prepare_texts, sample_rows, sample_texts
from tablerefinery.llm.odd_sketch import MinHashScheme
from tablerefinery.llm.positive_unlabelled import (
    BagModel,
    Bags,
    GradientDescentParams,
    fit_bag_model,
)

NUM_FEATURES = 1 << 22
NGRAM_SIZES = (4, 5, 6)
MAX_SELECTED_FEATURES = 4096

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Feature selection thresholds: a minimum number of positive texts, and a log-likelihood ratio to rule out chance.
_MIN_POSITIVES = 2
_MIN_EVIDENCE = 3.0
_NEAR_DUPLICATE_SCHEME = MinHashScheme(shingle_words=2, bands=12, band_rows=4)

Batches = Iterable[pa.RecordBatch]


def _build_word_bags(texts: pa.Array) -> Bags:
    """Convert each text to a bag of words, and each space-padded word to hashed character n-grams."""
    words = arrays.split_words(texts, _SEPARATORS)
    code_points, offsets = arrays.code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words.distinct), " ", "")
    )
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    code_points = np.append(code_points, np.zeros(max(NGRAM_SIZES), np.uint64))
    hashes = np.zeros(len(remaining_chars), np.uint64)
    ngrams = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes + code_points[size - 1 :][: len(remaining_chars)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if size in NGRAM_SIZES:
            ngrams.append((hashes // (2**64 // NUM_FEATURES)).astype(np.int32))
    fits_in_word = remaining_chars[:, None] >= NGRAM_SIZES
    ngram_counts = sum(
        np.maximum(np.diff(offsets) - size + 1, 0) for size in NGRAM_SIZES
    )
    features = np.column_stack(ngrams)[fits_in_word]
    return Bags(
        features,
        arrays.lengths_to_offsets(ngram_counts),
        words.numbers,
        words.bounds,
        np.diff(words.bounds),
    )


def _compute_band_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_chunks(batches, "text"):
        keys = _NEAR_DUPLICATE_SCHEME.band_keys(
            _NEAR_DUPLICATE_SCHEME.samples(
                _NEAR_DUPLICATE_SCHEME.shingle_sets(batch["text"])
            )
        )
        yield batch.drop_columns("text").append_column("buckets", pa.array(list(keys)))


def _deduplicate_sample(sample: DataFrame) -> pa.Table:
    """Return the sample's `doc_id` and `label`, dropping near-duplicates of earlier texts with the same label."""
    keys = (
        sample.mapInArrow(
            _compute_band_keys, "doc_id long, label int, buckets array<long>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    buckets = pc.list_flatten(keys["buckets"]).to_numpy() + np.repeat(
        keys["label"].to_numpy(), _NEAR_DUPLICATE_SCHEME.bands
    )
    _, first_indices = np.unique(buckets, return_index=True)
    return keys.filter(
        np.bincount(first_indices // _NEAR_DUPLICATE_SCHEME.bands, minlength=len(keys))
        == _NEAR_DUPLICATE_SCHEME.bands
    ).drop("buckets")


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per chunk, both overall and among positive texts."""
    for batch in arrays.iter_batch_chunks(batches, "text"):
        bags = _build_word_bags(batch["text"])
        lengths = np.diff(bags.item_bounds)[bags.items]
        features = bags.features[
            arrays.concat_ranges(bags.item_bounds[bags.items], lengths)
        ]
        doc_feature_keys, _ = arrays.unique_counts(
            np.repeat(arrays.parent_indices(bags.bag_bounds), lengths) * NUM_FEATURES
            + features
        )
        feature_label_keys, doc_counts = arrays.unique_counts(
            2 * (doc_feature_keys % NUM_FEATURES)
            + batch["label"].to_numpy()[doc_feature_keys // NUM_FEATURES]
        )
        yield pa.record_batch(
            {
                "feature": feature_label_keys // 2,
                "positives": doc_counts * (feature_label_keys % 2),
                "holders": doc_counts,
            }
        )


def _select_features(sample: DataFrame, prior: float) -> np.ndarray:
    """Return the sorted ids of up to MAX_SELECTED_FEATURES features most strongly associated with positives.

    Near-duplicates count once; otherwise every rare word in a heavily duplicated toxic text would look toxic.
    A feature must also raise the probability of toxicity from `prior` to at least `sqrt(prior)`.
    """
    deduplicated = _deduplicate_sample(sample)
    positive_rate = deduplicated["label"].to_numpy().mean()
    unlabelled_sql = "(holders - positives)"
    odds = positive_rate / (1 - positive_rate)
    log_likelihood_ratio_sql = f"""positives * ln(positives / (holders * {positive_rate}D))
        + {unlabelled_sql} * ln(greatest({unlabelled_sql}, 1) / (holders * {1 - positive_rate}D))"""
    top_features = (
        sample.join(
            broadcast(sample.sparkSession.createDataFrame(deduplicated)),
            ["doc_id", "label"],
        )
        .mapInArrow(
            _count_document_frequencies, "feature long, positives long, holders long"
        )
        .groupBy("feature")
        .agg(expr("sum(positives) AS positives"), expr("sum(holders) AS holders"))
        .filter(
            f"positives >= greatest({_MIN_POSITIVES}, {unlabelled_sql} * {odds / sqrt(prior)}D)"
        )
        .selectExpr("feature", f"{log_likelihood_ratio_sql} AS evidence")
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(MAX_SELECTED_FEATURES)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _extract_informative_words(
    features: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each text's `size` and its `words` that contain a selected feature, as lists of indices into `features`."""
    feature_to_index = np.full(NUM_FEATURES, -1, np.int16)
    feature_to_index[features] = np.arange(len(features))
    for batch in arrays.iter_batch_chunks(batches, "text"):
        bags = _build_word_bags(batch["text"])
        indices = feature_to_index[bags.features]
        features_per_word = arrays.segment_sums(indices >= 0, bags.item_bounds)
        is_informative = features_per_word[bags.items] > 0
        words = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(features_per_word), indices[indices >= 0]
        ).take(bags.items[is_informative])
        words_by_text = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(
                arrays.segment_sums(is_informative, bags.bag_bounds)
            ),
            words,
        )
        yield batch.drop_columns("text").append_column(
            "size", bags.sizes
        ).append_column("words", words_by_text)


def _collect_training_bags(
    sample: DataFrame, features: np.ndarray
) -> tuple[Bags, np.ndarray]:
    """Return the training bags and a mask of positive texts. Only informative words are collected to the driver."""
    schema = "doc_id long, label int, size long, words array<array<short>>"
    texts = sample.mapInArrow(
        partial(_extract_informative_words, features), schema
    ).toArrow()
    texts = texts.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    words = pc.list_flatten(texts["words"])
    word_offsets, text_offsets = (
        arrays.lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        for lists in (words, texts["words"])
    )
    feature_indices = pc.list_flatten(words).to_numpy().astype(np.intp)
    bags = Bags(
        feature_indices,
        word_offsets,
        np.arange(len(words)),
        text_offsets,
        texts["size"].to_numpy(),
    )
    return bags, texts["label"].to_numpy() == 1


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed `features` and the model fitted on them."""

    features: np.ndarray
    learned: BagModel

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        model = self.learned._replace(weights=np.zeros(NUM_FEATURES, np.float32))
        model.weights[self.features] = self.learned.weights
        return np.concatenate(
            [
                [],
                *(
                    model.probabilities(_build_word_bags(chunk))
                    for chunk in arrays.chunks(texts)
                ),
            ]
        )


def estimate_class_prior(labels: DataFrame, label_column: str = "toxic") -> float:
    """Estimate the positive rate from a labelled random sample, smoothed to lie strictly between 0 and 1."""
    label_sql = f"int({quoted(label_column)})"
    toxic_count, labelled_count = labels.selectExpr(
        f"count_if({label_sql} = 1)", f"count_if({label_sql} IN (0, 1))"
    ).first()
    return (toxic_count + 0.5) / (labelled_count + 1)


def fit_toxicity_model(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_rows: int = 20_000,
    max_bytes: int = 48 * 1024 * 1024,
    params: GradientDescentParams = GradientDescentParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model using the ids in `confirmed_toxic` as positives and all documents as unlabelled examples.

    `prior` is the fraction of all documents that are toxic. The model is fitted on a sample of at most
    `max_rows` full texts and `max_bytes` bytes, with both limits split evenly between the two classes.
    Rows with a null id or text do not contribute, ids are deduplicated, and other columns are ignored.
    Without a positive example, the model scores every text 0.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    texts = prepare_texts(documents, id_column, text_column)
    positive_ids = (
        confirmed_toxic.selectExpr(f"bigint({quoted(id_column)}) AS doc_id")
        .dropna()
        .distinct()
    )
    positives = texts.join(
        broadcast(sample_rows(positive_ids, "doc_id", max_rows)), "doc_id"
    )
    examples = positives.withColumn("label", lit(1)).union(
        texts.withColumn("label", lit(0))
    )
    sample = sample_texts(examples, max_rows, max_bytes)
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(
            np.empty(0, np.intp), BagModel(np.empty(0), np.array([-np.inf, 1, 0]), 1.0)
        )
    features = _select_features(sample, prior)
    return ToxicityModel(
        features,
        fit_bag_model(
            *_collect_training_bags(sample, features), prior, len(features), params
        ),
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a full text is toxic. It depends only on the text; null is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(text.cast("string"))
