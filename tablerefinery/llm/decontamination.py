"""Find the training documents that contain passages of a benchmark, in built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from tablerefinery.llm.corpus import prepare_texts
from tablerefinery.llm.positional_index import (
    find_phrases,
    build_postings,
    tokenize_words,
)
from tablerefinery.operators.joins import salted_join
from tablerefinery.session import checkpoint
from tablerefinery.sinks.staging import staging


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if `min_percent` of its words lie in a run of `window_words` from an item.

    Windows that occur with their words displaced by up to `slop` positions are counted,
    but decide nothing.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 2


def build_item_ngrams(items: DataFrame, size: int) -> DataFrame:
    """The distinct runs of `size` `words` of each `item_id`. A shorter item is one window, an empty one none."""
    return (
        items.select("item_id", tokenize_words(col("text")).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, greatest(size(words) - {size} + 1, 1))) AS first"
        )
        .selectExpr("item_id", f"slice(words, first, {size}) AS words")
        .distinct()
    )


def _count_covered_positions(spans: Column) -> Column:
    """How many positions lie in at least one of the spans."""

    def state(count: Column, reach: Column) -> Column:
        return struct(count.cast("long").alias("covered"), reach.alias("reach"))

    def add(before: Column, span: Column) -> Column:
        reach = greatest(before.reach, span.end)
        return state(before.covered + reach - greatest(before.reach, span.start), reach)

    return aggregate(sort_array(spans), state(lit(0), lit(0)), add).covered


def detect_contamination(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Hold every document against the benchmark `items`, a table of `item_id` and `text`.

    Returns one row per document: `doc_id`, `n_words`, `n_hit` (words inside any occurrence of a
    window), `item_ids` (the items with such a window, ascending), `n_near` (proximity matches that are
    not exact) and `contaminated`. The positional index is built for the call; to test several
    benchmarks, store the `postings` of the documents once and pass them as `index`.

    A null or empty text has no words, and long texts are searched whole. Documents without an id are
    left out, rows with the same id count once, with their greatest text, and other columns are
    ignored. Items that share an id are listed once; an item without an id hits but is not listed.
    """
    texts = prepare_texts(documents, id_column, text_column)
    with staging(documents.sparkSession) as stage:
        index = stage(build_postings(texts)) if index is None else index
        windows = stage(build_item_ngrams(items, rule.window_words))
        matches = stage(find_phrases(index, texts, windows, rule.slop))
        spans = expr(
            "collect_set(struct(start, start + size(words) AS end)) FILTER (WHERE exact)"
        )
        hits = matches.groupBy("doc_id").agg(
            _count_covered_positions(spans).alias("n_hit"),
            expr("count_if(NOT exact) AS n_near"),
        )
        sources = (
            salted_join(
                matches.filter("exact").select("doc_id", "words").distinct(),
                windows,
                ["words"],
            )
            .groupBy("doc_id")
            .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
        )
        lengths = index.groupBy("doc_id").agg(expr("count(*) AS n_words"))
        return checkpoint(
            texts.select("doc_id")
            .join(lengths, "doc_id", "left")
            .join(hits, "doc_id", "left")
            .join(sources, "doc_id", "left")
            .fillna(0, ["n_words", "n_hit", "n_near"])
            .selectExpr(
                "doc_id",
                "n_words",
                "n_hit",
                "coalesce(item_ids, array()) AS item_ids",
                "n_near",
                f"n_hit > 0 AND 100 * n_hit >= {rule.min_percent} * n_words AS contaminated",
            )
        )
