"""A positional inverted index of a corpus, and phrase and proximity search in it, in built-in functions only.

The index is partitioned by document: every task sorts the postings of its own texts by term.
Building it therefore needs no shuffle, and a word that every text holds burdens no task more than
another.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    asc_nulls_first,
    coalesce,
    col,
    expr,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from tablerefinery.llm.expressions import let
from tablerefinery.operators.joins import (
    choose_join_strategy,
    prefilter_by_hash,
    salted_join,
)
from tablerefinery.session import checkpoint

# A word is a run of ASCII letters and digits and of any characters outside ASCII.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. `lower` is much faster than `translate`, but right only for pure ASCII."""
    by_table = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(by_table)


def tokenize_words(text: Column) -> Column:
    """The words of a text with A to Z lower-cased; none for null."""
    return regexp_extract_all(
        _ascii_lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0
    )


def build_postings(texts: DataFrame) -> DataFrame:
    """The rows of the index of `doc_id` and `text`, ready to be written: `term`, `doc_id` and `position`.

    A term is the 64-bit hash of a word. Positions count words from 0.
    """
    words = posexplode(regexp_extract_all("text", lit(_WORD_PATTERN), 0)).alias(
        "position", "word"
    )
    return (
        texts.select("doc_id", words)
        .select(xxhash64(_ascii_lower(col("word"))).alias("term"), "doc_id", "position")
        .sortWithinPartitions("term")
    )


def _prefiltered_join(
    index: DataFrame, terms: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """The join for more terms than can be broadcast: hardly any other term's postings are shuffled."""
    return salted_join(prefilter_by_hash(index, "term", terms), terms, key, how)


def _select_rarest_terms(index: DataFrame, phrases: DataFrame, count: int) -> DataFrame:
    """Up to `count` places of each phrase, by the `rarity` of their terms in the whole corpus, from 1."""
    places = phrases.selectExpr(
        "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, word)"
    )
    places = places.withColumn("term", xxhash64("word")).drop("word")
    wanted = prefilter_by_hash(index, "term", places.select("term").distinct())
    frequencies = wanted.groupBy("term").agg(expr("count(*) AS frequency"))
    by_rarity = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        salted_join(places, frequencies, ["term"], "left")
        .withColumn("rarity", row_number().over(by_rarity))
        .filter(col("rarity") <= count)
        .drop("frequency")
    )


def _find_candidates(
    index: DataFrame, phrases: DataFrame, slop: int, lists: int
) -> DataFrame:
    """The `start`s on which the posting lists of a phrase's rarest terms agree, once moved back by their offsets."""
    anchors = checkpoint(_select_rarest_terms(index, phrases, lists))
    join = choose_join_strategy(anchors, otherwise=_prefiltered_join)

    def starts(rarity: int) -> DataFrame:
        found = join(index, anchors.filter(col("rarity") == rarity), ["term"], "inner")
        return found.selectExpr(
            "phrase_id", "doc_id", "position - offset AS start", "length"
        )

    agreed = checkpoint(starts(1))
    for rarity in range(2, lists + 1):
        nearby = agreed.selectExpr(
            "*", f"explode(sequence(start - {slop}, start + {slop})) AS near"
        )
        others = starts(rarity).withColumnRenamed("start", "near")
        supported = nearby.join(
            others, ["phrase_id", "doc_id", "near"], "left_semi"
        ).select(agreed.columns)
        agreed = supported.distinct().union(agreed.filter(col("length") < rarity))
    return agreed


def find_phrases(
    index: DataFrame,
    texts: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    lists: int = 2,
) -> DataFrame:
    """Every occurrence of the `words` of `phrases`, as `doc_id`, `start`, `words` and `exact`.

    `index` holds the `postings` of `texts`. The posting lists of each phrase's `lists` rarest terms
    are intersected, and what remains is checked against the words of the text, so hashes cannot
    cause a false match. With a `slop`, proximity matches are returned too: places where, counted
    from the rarest word, every word of the phrase lies within `slop` positions of where it belongs.
    """
    if slop < 0 or lists < 1:
        raise ValueError("slop must not be negative, and lists must be positive.")
    phrases = phrases.select("words").filter("size(words) > 0").distinct()
    phrases = checkpoint(phrases.withColumn("phrase_id", xxhash64("words")))
    candidates = _find_candidates(index, phrases, slop, lists).groupBy("doc_id")
    places = checkpoint(
        candidates.agg(expr("collect_list(struct(phrase_id, start, length)) AS places"))
    )

    def excerpts(words: Column) -> Column:
        def excerpt(place: Column) -> Column:
            positions = sequence(
                place.start - slop, place.start + place.length - 1 + slop
            )
            found = transform(
                positions, lambda position: coalesce(get(words, position), lit(""))
            )
            return place.withField("found", found)

        return transform("places", excerpt)

    def is_near(word: Column, offset: Column) -> Column:
        return array_contains(F.slice("found", offset + 1, 2 * slop + 1), word)

    suspects = prefilter_by_hash(texts, "doc_id", places).join(places, "doc_id")
    found = suspects.select(
        "doc_id", inline(let(tokenize_words(col("text")), excerpts))
    )
    return (
        choose_join_strategy(phrases)(found, phrases, ["phrase_id"], "inner")
        .withColumn("exact", F.slice("found", slop + 1, size("words")) == col("words"))
        .filter(col("exact") | array_min(transform("words", is_near)))
        .select("doc_id", "start", "words", "exact")
    )
