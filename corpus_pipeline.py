"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, redact secrets and tokenise.

Every stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Each stage processes the full text of every row output
by the previous stage. All stages except the last preserve the input columns, regardless of their
names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct

from tablerefinery.functions.names import quoted
from tablerefinery.llm.corpus import read_corpus_table
from tablerefinery.llm.decontamination import detect_contamination
from tablerefinery.llm.jobs import (
    TOXICITY_THRESHOLD,
    round_trip_documents,
    fit_toxicity_model_from_labels,
)
from tablerefinery.llm.minhash import find_near_duplicates
from tablerefinery.llm.secret_scan import redact_secrets
from tablerefinery.llm.toxicity import toxicity_score
from tablerefinery.session import new_scratch_path
from tablerefinery.sinks.storage import Location


def _filter_by_doc_ids(docs: DataFrame, doc_ids_df: DataFrame, how: str) -> DataFrame:
    return docs.join(doc_ids_df.select("doc_id"), "doc_id", how).select(
        *map(quoted, docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their labels, and drop the rows it scores as toxic.

    Scores depend only on the text, with null treated as empty. No rows are dropped if there is no
    confirmed toxic example.
    """
    model = fit_toxicity_model_from_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(toxicity_score(col("text"), model) < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Texts without words are never near-duplicates. Rows with a null id are dropped, and among rows
    sharing an id, the one whose text sorts last is kept.
    """
    retained_df = _filter_by_doc_ids(
        docs, find_near_duplicates(docs).filter("kept"), "left_semi"
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    return (
        retained_df.select(struct("*").alias("row"), row_num.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with a null id or no words are kept."""
    contamination_df = detect_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _filter_by_doc_ids(
        docs, contamination_df.filter("contaminated"), "left_anti"
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` where the text changes. No rows are dropped."""
    redacted_df = docs.select(
        struct("*").alias("row"), redact_secrets(col("text")).alias("redacted")
    )
    overrides = {
        "text": "redacted",
        "n_chars": "if(redacted <=> row.text, row.n_chars, length(redacted))",
    }
    return redacted_df.selectExpr(
        *(
            f"{overrides.get(name, f'row.{quoted(name)}')} AS {quoted(name)}"
            for name in docs.columns
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the packed `ids`, and digests of the ids and decoded text for each row.

    Null text is encoded as an empty string.
    """
    return round_trip_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the final stage.

    Each stage is materialised as Parquet in a new directory named after it under `output` (by
    default, in the shared scratch directory), and the next stage reads it from there.
    """
    output_dir = Location(spark, output or new_scratch_path(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet((output_dir / name).uri)
        docs = (output_dir / name).read_parquet(stage_df.schema)
    return docs
