"""Deduplicate lines, paragraphs and passages across a corpus.

Units (see `text_units`) are grouped by digest over the whole corpus. The occurrence with the smallest
document id and offset is kept and the rest are removed. The boundary n-grams of a duplicate passage
are then extended, word by word, while they match the context of their first occurrence.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablerefinery.llm.arrays import iter_batch_chunks
from tablerefinery.llm.corpus import prepare_texts
from tablerefinery.llm.text_units import (
    DIGEST_COLUMNS,
    UNIT_SCHEMA,
    TextUnitConfig,
    hash_units,
)
from tablerefinery.operators.joins import prefilter_by_hash, salted_join
from tablerefinery.session import checkpoint

_CONTEXT_SCHEMA = pa.schema(
    zip(
        [*DIGEST_COLUMNS, "before", "after"],
        [pa.int64(), pa.int32(), pa.string(), pa.string()],
    )
)
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "first_doc_id": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed": pa.list_(_SPAN_TYPE),
        "n_removed_chars": pa.int64(),
        "n_repeated_lines": pa.int64(),
        "has_repeated_passage": pa.bool_(),
    }
)
_REST_OF_LINE_PATTERN = re.compile(r"[ \t\r]*(\n|\Z)")
_BLANKS_PATTERN = re.compile(r"[ \t]*")
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

Batches = Iterable[pa.RecordBatch]
Span = tuple[int, int]


class _ContextFinder:
    """Finds up to `count` context words on either side of a unit in one text."""

    def __init__(self, text: str, count: int) -> None:
        self.text = text
        self.mirrored = text[::-1]
        self.count = count

    def around(self, unit: dict) -> tuple[Iterator[Span], Iterator[Span]]:
        """Return the spans of the words before and after a unit, nearest first."""
        length = len(self.text)
        before = islice(
            _WORD_PATTERN.finditer(self.mirrored, length - unit["start"]), self.count
        )
        after = islice(_WORD_PATTERN.finditer(self.text, unit["end"]), self.count)
        return ((length - word.end(), length - word.start()) for word in before), (
            word.span() for word in after
        )

    def normal(self, span: Span) -> str:
        """Return the word at `span`, NFKC-normalised and lowercased for comparison."""
        return unicodedata.normalize("NFKC", self.text[slice(*span)]).lower()


def _extract_context(
    units: TextUnitConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Extract the normalised, newline-separated words `before` and `after` each n-gram in `runs`."""
    for batch in iter_batch_chunks(batches, "text"):
        context_rows = []
        for row in batch.to_pylist():
            finder = _ContextFinder(row["text"], units.margin)
            for ngram in row["runs"]:
                before, after = (
                    "\n".join(map(finder.normal, spans))
                    for spans in finder.around(ngram)
                )
                context_rows.append(ngram | {"before": before, "after": after})
        yield pa.RecordBatch.from_pylist(context_rows, _CONTEXT_SCHEMA)


def _extend_match(ngram: dict, finder: _ContextFinder) -> None:
    for word_spans, source_context in zip(
        finder.around(ngram), (ngram["before"], ngram["after"])
    ):
        for span, source_word in zip(word_spans, source_context.split("\n")):
            if finder.normal(span) != source_word:
                break
            ngram["start"], ngram["end"] = min(ngram["start"], *span), max(
                ngram["end"], *span
            )


def _merge_spans(text: str, repeats: list[dict]) -> list[dict]:
    """Merge overlapping or whitespace-separated duplicates, then extend each span over leftover whitespace."""
    spans = []
    for repeat in sorted(repeats, key=lambda repeat: repeat["start"]):
        if spans and not text[spans[-1]["end"] : repeat["start"]].strip():
            spans[-1]["end"] = max(spans[-1]["end"], repeat["end"])
            spans[-1]["first_doc_id"] = min(
                spans[-1]["first_doc_id"], repeat["first_doc_id"]
            )
        else:
            spans.append({field: repeat[field] for field in _SPAN_TYPE.names})
    for span, previous_end in zip(spans, [0, *(span["end"] for span in spans)]):
        indent_start = previous_end + len(
            text[previous_end : span["start"]].rstrip(" \t")
        )
        rest_of_line = _REST_OF_LINE_PATTERN.match(text, span["end"])
        if rest_of_line and (indent_start == 0 or text[indent_start - 1] == "\n"):
            span["start"], span["end"] = indent_start, rest_of_line.end()
        else:
            span["end"] = _BLANKS_PATTERN.match(text, span["end"]).end()
    return spans


def _deduplicate_text(
    units: TextUnitConfig, doc_id: int, text: str | None, repeats: list[dict] | None
) -> dict:
    repeats = repeats or []
    if boundary_ngrams := [
        repeat for repeat in repeats if repeat["before"] or repeat["after"]
    ]:
        finder = _ContextFinder(text, units.margin)
        for ngram in boundary_ngrams:
            _extend_match(ngram, finder)
    spans = _merge_spans(text, repeats)
    if spans:
        retained_spans = zip(
            [0, *(span["end"] for span in spans)],
            [*(span["start"] for span in spans), len(text)],
        )
        text = "".join(text[start:end] for start, end in retained_spans)
    num_lines = sum(repeat["is_line"] for repeat in repeats)
    num_removed_chars = sum(span["end"] - span["start"] for span in spans)
    return dict(
        zip(
            _RESULT_SCHEMA.names,
            (
                doc_id,
                text,
                spans,
                num_removed_chars,
                num_lines,
                len(repeats) > num_lines,
            ),
        )
    )


def _deduplicate_batches(
    units: TextUnitConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_chunks(batches, "text"):
        yield pa.RecordBatch.from_pylist(
            [_deduplicate_text(units, **row) for row in batch.to_pylist()],
            _RESULT_SCHEMA,
        )


def _find_duplicate_units(texts: DataFrame, units: TextUnitConfig) -> DataFrame:
    """Find units that occur more than once. `is_repeat` flags those to remove, `is_outer` the boundary n-grams."""
    # Hashing the texts a second time is cheaper than materialising a table of all units.
    units_df = texts.mapInArrow(partial(hash_units, units), UNIT_SCHEMA)
    duplicate_digests = checkpoint(
        units_df.groupBy(*DIGEST_COLUMNS)
        .agg(expr("min(doc_id) AS first_doc_id"), expr("count(*) AS occurrences"))
        .where("occurrences > 1")
    )
    window = Window.partitionBy("doc_id", "is_line", "is_repeat").orderBy("start")
    is_interior = (lag("end").over(window) > col("start")) & (
        lead("start").over(window) < col("end")
    )
    return (
        salted_join(units_df, duplicate_digests, DIGEST_COLUMNS, counted="occurrences")
        .withColumn("is_repeat", expr("again OR doc_id > first_doc_id"))
        .drop("again", "occurrences")
        .withColumn(
            "is_outer",
            expr("is_repeat AND NOT is_line") & ~coalesce(is_interior, lit(False)),
        )
        # Null out unused digests: most rows no longer need them, and they do not compress.
        .withColumns(
            {
                column: expr(f"if(is_outer OR NOT is_repeat, {column}, NULL)")
                for column in DIGEST_COLUMNS
            }
        )
    )


def _with_context(
    boundary_ngrams: DataFrame,
    duplicate_units: DataFrame,
    texts: DataFrame,
    units: TextUnitConfig,
) -> DataFrame:
    """Join each n-gram to the context of its first occurrence. Context is extracted only once per digest."""
    first_occurrences = checkpoint(
        duplicate_units.where("NOT is_repeat")
        .join(
            boundary_ngrams.select(DIGEST_COLUMNS).distinct(),
            DIGEST_COLUMNS,
            "left_semi",
        )
        .groupBy("doc_id", *DIGEST_COLUMNS)
        .agg(expr("min(start) AS start"), expr("min(end) AS end"))
        .groupBy("doc_id")
        .agg(collect_list(struct(*DIGEST_COLUMNS, "start", "end")).alias("runs"))
    )
    source_texts = prefilter_by_hash(texts, "doc_id", first_occurrences).join(
        first_occurrences, "doc_id"
    )
    context_df = source_texts.mapInArrow(
        partial(_extract_context, units), from_arrow_schema(_CONTEXT_SCHEMA)
    )
    return salted_join(boundary_ngrams, context_df, DIGEST_COLUMNS)


def remove_repeats(
    documents: DataFrame,
    units: TextUnitConfig = TextUnitConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate text units within and across documents, keeping the first occurrence.

    Units are compared by their words after NFKC normalisation and lowercasing, ignoring whitespace.
    Returns one row per document: `doc_id`, the remaining `text`, `removed`, `n_removed_chars`,
    `n_repeated_lines` and `has_repeated_passage`. `removed` lists the deleted spans as `start` and `end`
    (code point offsets in the original text, end exclusive) with `first_doc_id`, the earliest document
    that contains part of the span.

    Null and empty texts are unchanged, and a duplicate of an earlier text becomes empty. Long texts are
    not truncated. Rows with a null id are dropped, rows that share an id are deduplicated by keeping the
    greatest text, and other columns are ignored.
    """
    texts = prepare_texts(documents, id_column, text_column)
    duplicate_units = checkpoint(_find_duplicate_units(texts, units))
    repeats = (
        _with_context(duplicate_units.where("is_outer"), duplicate_units, texts, units)
        .unionByName(
            duplicate_units.where("is_repeat AND NOT is_outer"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            expr(
                "collect_list(struct(start, end, first_doc_id, is_line, before, after)) AS repeats"
            )
        )
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        partial(_deduplicate_batches, units), from_arrow_schema(_RESULT_SCHEMA)
    )
