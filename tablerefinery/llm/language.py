"""Identify the language of texts using logistic regression on character n-gram TF-IDF features."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tablerefinery.functions.names import quoted
from tablerefinery.llm import arrays, ftrl
from tablerefinery.llm.corpus import sample_texts
from tablerefinery.llm.ftrl import FtrlParams, SparseRows

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_CHUNK_BYTES = 256 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 8
_SNIPPETS_PER_TEXT = 4
_SNIPPET_WORDS = 12


def _count_ngrams(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return hashed n-gram counts for each text in a chunk, and a mask of the texts that contain a letter.

    Texts are lowercased and padded with spaces. Characters other than letters and combining marks
    are treated as spaces.
    """
    code_points, offsets = arrays.code_points(pc.utf8_lower(texts))
    char_classes = arrays.character_classes(code_points)
    is_letter = (char_classes == arrays.LOWER) | (char_classes == arrays.UPPER)
    code_points = np.where(
        is_letter | (char_classes == arrays.MARK), code_points, ord(" ")
    )
    code_points = np.insert(code_points, np.repeat(offsets, 2)[1:-1], ord(" "))
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets) + 2
    )

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_SIZE):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        start_prefixes = row_prefixes[: len(hashes)]
        keys.append(
            (start_prefixes | hashes >> (32 - FEATURE_BITS))[
                start_prefixes == row_prefixes[shift:]
            ]
        )
    keys, counts = arrays.unique_counts(np.concatenate(keys))
    row_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return (
        SparseRows(keys & (NUM_FEATURES - 1), counts, row_offsets),
        arrays.segment_sums(is_letter, offsets) > 0,
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF rows with sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.columns]
    norms = np.sqrt(arrays.segment_sums(values**2, counts.bounds))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier with one row of `weights` per language and a calibrated `temperature`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict `lang` and `score` for one chunk of texts."""
        counts, has_letter = _count_ngrams(texts)
        logits = ftrl.compute_logits(_tf_idf(counts, self.idf), self.weights).astype(
            float
        )
        probs = np.exp(ftrl.log_softmax(logits / self.temperature))
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(
            predictions != UNDETERMINED, np.minimum(probs.max(axis=1), 1), 0
        )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in one partition. Index `NUM_FEATURES` holds the document count."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in arrays.iter_batch_chunks(batches, "text", _CHUNK_BYTES):
        np.add.at(doc_freqs, _count_ngrams(batch["text"])[0].columns.astype(np.intp), 1)
        doc_freqs[NUM_FEATURES] += len(batch)
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "feature long, documents long"
    )
    totals = partial_counts.groupBy("feature").sum("documents").toArrow()
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def _build_training_examples(
    texts: pa.ChunkedArray, labels: np.ndarray, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Featurize each text plus random snippets, since training on long texts alone generalizes poorly to short ones."""
    rng = np.random.default_rng(0)
    snippets = []
    for words in map(str.split, texts.to_pylist()):
        starts = rng.integers(max(len(words), 1), size=_SNIPPETS_PER_TEXT)
        stops = starts + rng.integers(
            1, _SNIPPET_WORDS, _SNIPPETS_PER_TEXT, endpoint=True
        )
        snippets += [" ".join(words[start:stop]) for start, stop in zip(starts, stops)]
    augmented_texts = pa.chunked_array([*texts.chunks, pa.array(snippets, texts.type)])
    feature_chunks = [
        _tf_idf(_count_ngrams(chunk)[0], idf)
        for chunk in arrays.chunks(augmented_texts, _CHUNK_BYTES)
    ]
    return ftrl.stack_rows(feature_chunks), np.concatenate(
        [labels, np.repeat(labels, _SNIPPETS_PER_TEXT)]
    )


def fit_language_model(
    documents: DataFrame,
    label_column: str = "lang",
    max_rows: int = 20_000,
    max_bytes: int = 16 * 1024 * 1024,
    params: FtrlParams = FtrlParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageIdModel:
    """Train a classifier to predict `label_column`. Rows with a null id, text or label are ignored.

    Document frequencies are computed over all labelled rows, including duplicates. The weights are
    fitted on a sample of at most `max_rows` whole texts and `max_bytes` bytes, balanced across
    languages. Every eighth text of each language is held out to calibrate the temperature. With no
    training examples, the model predicts `UNDETERMINED` for every text.
    """
    labelled = documents.selectExpr(
        f"{quoted(id_column)} AS doc_id",
        f"string({quoted(text_column)}) AS text",
        f"string({quoted(label_column)}) AS label",
    )
    sample = sample_texts(labelled, max_rows, max_bytes).toArrow().sort_by("doc_id")
    if not len(sample):
        return LanguageIdModel(
            (UNDETERMINED,),
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((1, NUM_FEATURES), np.float32),
            1.0,
        )
    idf = _inverse_document_frequencies(labelled.dropna())
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for language_index in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language_index)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True

    features, targets = _build_training_examples(
        sample["text"].filter(~is_holdout), labels[~is_holdout], idf
    )
    weights = ftrl.fit_weights(
        features, targets, (len(languages), NUM_FEATURES), params
    )
    temperature = 1.0
    if is_holdout.any():
        features, targets = _build_training_examples(
            sample["text"].filter(is_holdout), labels[is_holdout], idf
        )
        temperature = ftrl.fit_temperature(
            ftrl.compute_logits(features, weights), targets
        )
    return LanguageIdModel(tuple(languages), idf, weights, temperature)


def identify_language(text: Column, model: LanguageIdModel) -> Column:
    """Return a struct with the most likely `lang` of the whole text and its calibrated probability as `score`.

    Each prediction depends only on its own text. Null texts and texts without letters return `und`
    with score 0. Ties are broken by language name in ascending order.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for chunk in arrays.chunks(texts, _CHUNK_BYTES)]
        )

    return identify(text.cast("string"))
