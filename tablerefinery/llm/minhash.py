"""Cluster near-duplicate texts using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by band key and
compared without materializing a list of candidate pairs:

1. Every member of a bucket is compared with the pivot, the member with the smallest id. This resolves
   most clusters with a few comparisons per document.
2. In a bucket that still spans several components, the members outside the largest one are compared
   with all others. No edge that would merge two components is skipped.

Both steps split their work into tiles of bounded size, so a skewed bucket is spread over many tasks.
A text is shuffled to a tile only if its sketch has a candidate match there.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, expr

from tablerefinery.llm.arrays import (
    iter_batch_chunks,
    lengths_to_offsets,
    flatten_bytes,
    groups,
    concat_ranges,
    segment_sums,
)
from tablerefinery.llm.components import connected_components
from tablerefinery.llm.corpus import prepare_texts
from tablerefinery.llm.odd_sketch import MinHashScheme, pairwise_hamming_distances
from tablerefinery.operators.joins import prefilter_by_hash, salted_join
from tablerefinery.session import Setting, checkpoint
from tablerefinery.sinks.staging import Stage, staging

# Target weight of one side of a tile. A document's weight is its shingle count plus _ROW_WEIGHT.
TILE_WEIGHT = Setting("spark.tablerefinery.minhashTileWeight", 1_000_000)
_ROW_WEIGHT = 1000

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch binary"
)

Batches = Iterable[pa.RecordBatch]


def _compute_signatures(
    scheme: MinHashScheme, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_chunks(batches, "text"):
        shingle_sets = scheme.shingle_sets(batch["text"])
        samples = scheme.samples(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": list(scheme.band_keys(samples)),
                "sketch": [sketch.tobytes() for sketch in scheme.sketches(samples)],
            }
        )


class _TileComparator:
    """Compares the documents on the left side of a tile with those on the right side."""

    def __init__(self, scheme: MinHashScheme) -> None:
        self.scheme = scheme
        self.most_differing_bits = scheme.most_differing_bits()

    def _plausible(
        self, tile: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each side's row indices and a mask of the pairs that are not yet connected but may be similar."""
        left, right = (
            np.flatnonzero(tile[side].to_numpy(False))
            for side in ("on_left", "on_right")
        )
        labels = tile["label"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        sketches = (
            flatten_bytes(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1)
        )
        within_distance = (
            pairwise_hamming_distances(sketches[left], sketches[right])
            <= self.most_differing_bits
        )
        min_sizes, max_sizes = (
            ufunc.outer(sizes[left], sizes[right]) for ufunc in (np.minimum, np.maximum)
        )
        labels_differ = np.not_equal.outer(labels[left], labels[right])
        return (
            left,
            right,
            within_distance
            & labels_differ
            & self.scheme.reaches_threshold(min_sizes, max_sizes),
        )

    def screen(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Keep the rows that have a candidate match in their tile."""
        for tile in groups(batches, "tile"):
            left, right, is_candidate = self._plausible(tile)
            if is_candidate.any():
                yield tile.take(
                    np.union1d(
                        left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
                    )
                )

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compare full shingle sets and yield, per tile, the fewest edges that connect similar documents' labels."""
        shingled_batches = (
            batch.drop_columns("text").append_column(
                "shingles", pa.array(self.scheme.shingle_sets(batch["text"]))
            )
            for batch in iter_batch_chunks(batches, "text")
        )
        for tile in groups(shingled_batches, "tile"):
            old_labels = tile["label"].to_numpy()
            new_labels = self._merged_labels(tile)
            _, rows = np.unique(old_labels, return_index=True)
            if len(rows := rows[old_labels[rows] != new_labels[rows]]):
                yield pa.record_batch({"a": old_labels[rows], "b": new_labels[rows]})

    def _merged_labels(self, tile: pa.RecordBatch) -> np.ndarray:
        left, right, is_candidate = self._plausible(tile)
        labels = tile["label"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            tile["shingles"].flatten().to_numpy(), return_inverse=True
        )
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)
        unvisited = np.ones(len(tile), bool)
        for row, candidate_mask in zip(left, is_candidate):
            unvisited[row] = False
            candidates = right[
                candidate_mask & unvisited[right] & (labels[right] != labels[row])
            ]
            if not len(candidates):
                continue
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlaps = segment_sums(is_shared, lengths_to_offsets(sizes[candidates]))
            matches = candidates[
                self.scheme.reaches_threshold(
                    overlaps, sizes[row] + sizes[candidates] - overlaps
                )
            ]
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _build_tiles(pools: DataFrame, sketches: DataFrame) -> DataFrame:
    """Hash-partition each pool into slices, and build a tile per slice pair where at least one has `stray` rows."""
    weight_expr = (
        f"(n_shingles + {_ROW_WEIGHT}) / {TILE_WEIGHT.read(pools.sparkSession)}"
    )
    pool_sizes = pools.groupBy("pool").agg(
        expr("count(*) AS members"),
        expr("count_if(stray) AS strays"),
        expr(
            f"least(ceil(sum(if(stray, {weight_expr}, 0))), count_if(stray)) AS stray_slices"
        ),
        expr(
            f"least(ceil(sum(if(stray, 0, {weight_expr}))), count_if(NOT stray)) AS other_slices"
        ),
    )
    return (
        salted_join(
            pools.join(sketches, "doc_id"), pool_sizes, ["pool"], counted="members"
        )
        .selectExpr(
            "*",
            "if(stray, 0, stray_slices) + pmod(xxhash64(doc_id), if(stray, stray_slices, other_slices)) AS own",
            "explode(sequence(0, stray_slices + if(stray, other_slices, 0) - 1)) AS facing",
        )
        .filter("own != facing OR strays > 1")
        .selectExpr(
            "xxhash64(pool, least(own, facing), greatest(own, facing)) AS tile",
            "own <= facing AS on_left",
            "own >= facing AS on_right",
            "doc_id",
            "label",
            "n_shingles",
            "sketch",
        )
    )


def _find_duplicate_edges(
    pools: DataFrame, candidates: DataFrame, comparator: _TileComparator, stage: Stage
) -> DataFrame:
    """Find near-duplicate edges by comparing each `stray` row with all pool members that have a different label."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("tile").sortWithinPartitions("tile")

    tiles = _build_tiles(stage(pools), candidates.select("doc_id", "sketch"))
    screened = stage(
        partition_by_tile(tiles).mapInArrow(comparator.screen, tiles.schema)
    )
    with_texts = salted_join(screened, candidates.select("doc_id", "text"), ["doc_id"])
    return partition_by_tile(with_texts).mapInArrow(
        comparator.confirm, "a long, b long"
    )


def _find_candidate_buckets(unique_docs: DataFrame, stage: Stage) -> DataFrame:
    """Return the members of LSH buckets with more than one document, along with each bucket's size and pivot."""
    entries = unique_docs.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    buckets = entries.groupBy("bucket").agg(
        expr("count(*) AS members"), expr("min(doc_id) AS pivot")
    )
    return salted_join(
        entries, stage(buckets.filter("members > 1")), ["bucket"], counted="members"
    )


def _build_pivot_pools(members: DataFrame) -> DataFrame:
    """Build one pool per pivot from all documents that share a bucket with it. Only the pivot is flagged `stray`."""
    return members.selectExpr(
        "pivot AS pool",
        "doc_id",
        "n_shingles",
        "doc_id AS label",
        "doc_id = pivot AS stray",
    ).distinct()


def _build_unresolved_pools(
    members: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Build one pool per bucket that spans several components, flagging rows outside the largest as `stray`."""
    labelled = stage(
        members.filter("members > 2 AND doc_id != pivot")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .selectExpr(
            "bucket AS pool",
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS label",
        )
    )
    largest_components = (
        labelled.groupBy("pool", "label")
        .count()
        .groupBy("pool")
        .agg(
            expr("max(struct(count, label)) AS largest"), expr("sum(count) AS members")
        )
        .filter("members > largest.count")
    )
    return salted_join(
        labelled, largest_components, ["pool"], counted="members"
    ).selectExpr(*labelled.columns, "label != largest.label AS stray")


def find_near_duplicates(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose word shingle sets are similar, directly or transitively.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Returns one row per
    document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept`
    (whether `doc_id` equals `component_id`).

    A text shorter than the shingle size forms a single shingle. A null text or one without words has
    no shingles and never matches. Long texts are not truncated. Rows with a null id are dropped, rows
    with the same id are deduplicated by keeping the greatest text, and other columns are ignored.
    """
    texts = prepare_texts(documents, id_column, text_column)
    comparator = _TileComparator(scheme)
    with staging(documents.sparkSession) as stage:
        signatures = stage(
            texts.mapInArrow(partial(_compute_signatures, scheme), _SIGNATURE_SCHEMA)
        )
        signature_aggs = [
            any_value(column).alias(column)
            for column in ("n_shingles", "buckets", "sketch")
        ]
        unique_docs = stage(
            signatures.groupBy("digest").agg(
                expr("min(doc_id) AS doc_id"),
                expr("count(*) AS copies"),
                *signature_aggs,
            )
        )
        members = stage(
            _find_candidate_buckets(unique_docs.filter("n_shingles > 0"), stage)
        )
        sketches = stage(
            unique_docs.select("doc_id", "sketch").join(
                members.select("doc_id"), "doc_id", "left_semi"
            )
        )
        candidates = stage(
            sketches.join(prefilter_by_hash(texts, "doc_id", sketches), "doc_id")
        )

        pivot_components = connected_components(
            _find_duplicate_edges(
                _build_pivot_pools(members), candidates, comparator, stage
            ),
            stage,
        )
        remaining_edges = _find_duplicate_edges(
            _build_unresolved_pools(members, pivot_components, stage),
            candidates,
            comparator,
            stage,
        )
        components = connected_components(
            pivot_components.toDF("a", "b").union(remaining_edges), stage
        )

        digest_components = unique_docs.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).selectExpr("digest", "copies", "coalesce(component, doc_id) AS component")
        return checkpoint(
            salted_join(
                signatures.select("doc_id", "n_shingles", "digest"),
                digest_components,
                ["digest"],
                counted="copies",
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles = 0, doc_id, component) AS component_id",
            )
            .withColumn("kept", expr("doc_id = component_id"))
        )
