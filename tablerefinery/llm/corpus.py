"""Read corpus tables, prepare operator inputs and draw bounded training samples."""

from math import ceil, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, octet_length, pmod, xxhash64

from tablerefinery.errors import InputError
from tablerefinery.functions.names import escape_glob_path, quoted
from tablerefinery.session import checkpoint
from tablerefinery.sources.tables import table_path

MAX_CLASSES = 1000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BUCKETS = 2**53


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `benchmark` table.

    Also sets a small Arrow batch size on the session unless one is already configured. Spark's default
    suits short rows; with full documents, each Python worker would hold several times 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return spark.read.parquet(escape_glob_path(table_path(data_dir, table_name)))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate an (id, value) DataFrame, dropping null ids and keeping the maximum value per id.

    The duplicate check reads only the ids, so values are not shuffled when the ids are already unique.
    """
    id_column, value_column = df.columns
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    return df.groupBy(id_column).agg(F.max(value_column).alias(value_column))


def prepare_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select and cast `doc_id` and `text`, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        documents.selectExpr(
            f"bigint({quoted(id_column)}) AS doc_id",
            f"string({quoted(text_column)}) AS text",
        )
    )


def _hash_to_uniform(key: str) -> Column:
    """Hash the key to a deterministic pseudorandom value in [0, 1)."""
    return pmod(xxhash64(key, lit("sample")), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def _sampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a fraction that oversamples slightly to yield at least `sample_size` rows with high probability."""
    return (sample_size + 5 * sqrt(sample_size) + 5) / max(total_rows, 1)


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows by hashing `key`, so the result is independent of partitioning."""
    return (
        df.where(_hash_to_uniform(key) < _sampling_fraction(limit, df.count()))
        .orderBy(_hash_to_uniform(key), key)
        .limit(limit)
    )


def sample_texts(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Draw and checkpoint a stratified training sample of whole texts, splitting both limits evenly across labels.

    `df` and the result have `doc_id`, `text` and `label`; rows with a null in any of them are excluded.
    Sampling is deterministic by id. Raises `InputError` if there are more than MAX_CLASSES labels.
    """
    df = df.select("doc_id", "text", "label").dropna(subset=["doc_id", "label"])
    label_counts = dict(df.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(label_counts) > MAX_CLASSES:
        raise InputError(f"The labels have more than {MAX_CLASSES} distinct values.")
    if not label_counts:
        return df.limit(0)
    rows_per_label = ceil(max_rows / len(label_counts))
    bytes_per_label = max_bytes // len(label_counts)

    def filter_by_label_threshold(rows: DataFrame, thresholds: dict) -> DataFrame:
        threshold = create_map(
            *(lit(part) for entry in thresholds.items() for part in entry)
        )[col("label")]
        return rows.where(col("draw") <= threshold)

    annotated = df.withColumns(
        {"draw": _hash_to_uniform("doc_id"), "size": octet_length("text")}
    )
    fractions = {
        label: _sampling_fraction(rows_per_label, count)
        for label, count in label_counts.items()
    }
    candidates = checkpoint(
        filter_by_label_threshold(annotated, fractions).where(
            col("size") <= bytes_per_label
        )
    )
    sizes = (
        candidates.select("label", "draw", "size")
        .toArrow()
        .to_pandas()
        .sort_values("draw")
    )
    by_label = sizes.astype({"size": np.int64}).groupby("label")
    within_budget = sizes[
        (by_label.cumcount() < rows_per_label)
        & (by_label["size"].cumsum() <= bytes_per_label)
    ]
    final_thresholds = (
        dict.fromkeys(label_counts, -1.0)
        | within_budget.groupby("label")["draw"].max().to_dict()
    )
    return filter_by_label_threshold(candidates, final_thresholds).select(df.columns)
