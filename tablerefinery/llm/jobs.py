"""Jobs that run the corpus operators on the full tables in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from tablerefinery.llm.bpe import ByteLevelBpe, encode_documents
from tablerefinery.llm.corpus import read_corpus_table
from tablerefinery.llm.decontamination import detect_contamination
from tablerefinery.llm.embeddings import group_similar_vectors
from tablerefinery.llm.language import fit_language_model, identify_language
from tablerefinery.llm.minhash import find_near_duplicates
from tablerefinery.llm.odd_sketch import MinHashScheme
from tablerefinery.llm.quality import fit_quality_model, quality_score
from tablerefinery.llm.repeats import remove_repeats
from tablerefinery.llm.secret_scan import SECRET_PATTERNS, secret_spans
from tablerefinery.llm.segments import resolve_tokenizer_path
from tablerefinery.llm.token_store import read_token_store, write_token_store
from tablerefinery.llm.toxicity import (
    ToxicityModel,
    estimate_class_prior,
    fit_toxicity_model,
    toxicity_score,
)
from tablerefinery.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the evaluation fold. Documents with a null id are never held out."""
    return expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def _classify_documents(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashScheme(shingle_words=2)
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text and report the removed spans."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score` and `predicted` label. Training omits a `held_out` third of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_documents(
        documents, held_out, quality_score(col("text"), model), QUALITY_THRESHOLD
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a store, at a scratch path by default, then read it back and summarize each document."""
    path = path or new_scratch_path(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as `lang_pred`, with its `score`. Training omits a `held_out` quarter."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    prediction = identify_language(
        col("text"), fit_language_model(documents.filter(~held_out))
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group, linking at a cosine similarity of at least 0.95."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", secret_spans(col("text")).alias("found")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched item ids."""
    contamination = detect_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def fit_toxicity_model_from_labels(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Fit a model on the toxic labels outside the held-out quarter. Non-toxic labels only inform the class prior."""
    is_train = ~_is_held_out(4, 2)
    train_labels = labels.filter(is_train)
    return fit_toxicity_model(
        documents.filter(is_train),
        train_labels.filter("toxic = 1"),
        estimate_class_prior(train_labels),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score` and `predicted` label. Training omits a `held_out` quarter."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model_from_labels(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return _classify_documents(
        documents,
        _is_held_out(4, 2),
        toxicity_score(col("text"), model),
        TOXICITY_THRESHOLD,
    )


def round_trip_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its BPE `ids` and digests of the ids and decoded text."""
    tokenizer = ByteLevelBpe(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return encode_documents(documents, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "ids",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return round_trip_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_groups,
        texts_without_repeats,
        embedding_groups,
        quality_scores,
        document_languages,
        toxicity_scores,
        secret_findings,
        benchmark_overlap,
        token_round_trip,
        stored_token_ids,
    )
}
