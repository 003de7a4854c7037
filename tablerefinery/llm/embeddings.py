"""Group near-duplicate embeddings using an IVF-PQ candidate search verified by exact cosine similarity.

Identical vectors are deduplicated first. The inverted lists are then packed into shards of bounded
size, with long lists split across shards. Each vector is sent once, as a query ("visitor"), to every
shard containing a list it probes. Shards with many queries are replicated ("lanes"). Each task returns
link counts and spanning trees, so a large group is never materialized as a list of pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, size

from tablerefinery.functions.names import quoted
from tablerefinery.llm import arrays
from tablerefinery.llm.components import (
    connected_components,
    local_connected_components,
)
from tablerefinery.llm.corpus import deduplicate_by_id, sample_rows
from tablerefinery.llm.quantizer import QuantizedVectors, Quantizer, l2_normalize
from tablerefinery.operators.joins import salted_join
from tablerefinery.session import checkpoint
from tablerefinery.sinks.staging import Stage, staging

_VALID_VECTOR_SQL = "exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
_LINKS_SCHEMA = "vec_id long, links long, root long"
_SAMPLE_ROWS_PER_LIST = 16
_VECTOR_BLOCK_SIZE = 512
# Floating-point rounding can put a cosine that equals the threshold a few ULPs below it.
_ROUNDING_TOLERANCE = 1e-15


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings, including the minimum cosine similarity for linking two vectors.

    The quantizer is fitted on at most `sample_rows` vectors and `sample_bytes` bytes. A link between
    vectors in different inverted lists is found if either probes the other's list. `probe_sigmas`
    controls the probe range (see `Quantizer.probes`); infinity guarantees full recall.
    """

    threshold: float = 0.95
    probe_sigmas: float = 5.0
    sample_rows: int = 65_536
    sample_bytes: int = 128 * 1024 * 1024
    shard_vectors: int = 8192
    lane_vectors: int = 16_384

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return sqrt(2 - 2 * self.threshold)


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalize(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _iter_blocks(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    return (
        rows[start : start + _VECTOR_BLOCK_SIZE]
        for start in range(0, len(rows), _VECTOR_BLOCK_SIZE)
    )


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return deduplicate_by_id(
        vectors.selectExpr(
            f"bigint({quoted(id_column)}) AS vec_id",
            f"{quoted(vector_column)} AS vector",
        )
    )


def _index_batches(
    quantizer: Quantizer, search: VectorSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in _iter_blocks(batch)):
        vectors = _to_unit_matrix(block["vector"])
        codes = quantizer.encode(vectors)
        probes = quantizer.probes(
            vectors, codes.home, search.radius, search.probe_sigmas
        )
        index_columns = codes._replace(
            codewords=[row.tobytes() for row in codes.codewords]
        )._asdict()
        index_columns["probes"] = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(probes.sum(axis=1)), probes.nonzero()[1]
        )
        yield pa.record_batch(
            dict(zip(block.column_names, block.columns)) | index_columns
        )


def _probe_matrix(rows: pa.Table, num_lists: int) -> np.ndarray:
    probes = rows["probes"].combine_chunks()
    matrix = np.zeros((len(rows), num_lists), bool)
    matrix[
        arrays.parent_indices(probes.offsets.to_numpy()), probes.flatten().to_numpy()
    ] = True
    return matrix


def _search_shard(
    quantizer: Quantizer, search: VectorSearchConfig, group: pa.Table
) -> pa.Table:
    """Match a shard replica's queries against its members. Returns each linked vector's link count and tree root."""
    group = group.sort_by([("visitor", "ascending"), ("home", "ascending")])
    ids, copies, list_ids = (
        group[column].to_numpy() for column in ("vec_id", "copies", "home")
    )
    members = group[: len(group) - pc.sum(group["visitor"]).as_py()]
    link_counts = np.zeros(len(group), np.int64)
    tree_edges = [np.empty((2, 0), np.intp)]
    if 0 < len(members) < len(group):
        member_vectors = _to_unit_matrix(members["vector"])
        member_probes = _probe_matrix(members, len(quantizer.centroids))
        codewords = arrays.flatten_bytes(members["codewords"].combine_chunks())[
            0
        ].reshape(len(members), -1)
        codes = QuantizedVectors(
            list_ids,
            codewords,
            members["square"].to_numpy(),
            members["error"].to_numpy(),
        )
        for block_start in range(len(members), len(group), _VECTOR_BLOCK_SIZE):
            block = group[block_start : block_start + _VECTOR_BLOCK_SIZE]
            queries = _to_unit_matrix(block["vector"])
            query_probes = _probe_matrix(block, len(quantizer.centroids))
            lookup_tables = quantizer.tables(queries)
            for start, stop in pairwise(
                arrays.run_offsets(list_ids[: len(members)]).tolist()
            ):
                query_idx = np.flatnonzero(query_probes[:, list_ids[start]])
                list_codes = QuantizedVectors(*(column[start:stop] for column in codes))
                is_candidate = quantizer.may_be_within(
                    search.radius,
                    queries[query_idx],
                    lookup_tables[query_idx],
                    list_codes,
                )
                query_idx = query_idx[is_candidate.any(axis=1)]
                member_idx = start + np.flatnonzero(is_candidate.any(axis=0))
                adjacency = (
                    queries[query_idx] @ member_vectors[member_idx].T
                    >= search.threshold - _ROUNDING_TOLERANCE
                )
                query_idx += block_start
                # If both vectors probe each other's list, count the pair only when the query has the smaller id.
                is_mutual = member_probes[np.ix_(member_idx, list_ids[query_idx])].T
                adjacency &= ~is_mutual | np.less.outer(ids[query_idx], ids[member_idx])
                if adjacency.any():
                    link_counts[query_idx] += adjacency @ copies[member_idx]
                    link_counts[member_idx] += copies[query_idx] @ adjacency
                    tree_edges.append(_spanning_edges(adjacency, query_idx, member_idx))
    nodes, roots = local_connected_components(*np.hstack(tree_edges))
    return pa.table(
        {"vec_id": ids[nodes], "links": link_counts[nodes], "root": ids[roots]}
    )


def _spanning_edges(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Reduce a possibly dense adjacency matrix to a small edge list with the same connected components."""
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    rows = rows[row_mask]
    columns = columns[column_mask]
    first_neighbors = np.concatenate(
        [columns[adjacency.argmax(axis=1)], rows[adjacency.argmax(axis=0)]]
    )
    nodes, roots = local_connected_components(
        np.concatenate([rows, columns]), first_neighbors
    )
    roots_differ = np.not_equal.outer(
        roots[nodes.searchsorted(rows)], roots[nodes.searchsorted(columns)]
    )
    row_idx, column_idx = np.nonzero(adjacency & roots_differ)
    return np.array(
        local_connected_components(
            np.append(nodes, rows[row_idx]), np.append(roots, columns[column_idx])
        )
    )


def _plan_shards(
    index: DataFrame, num_vectors: int, search: VectorSearchConfig
) -> DataFrame:
    """Assign each inverted `list` its `first` shard, number of `shards` and number of replicas (`lanes`).

    There are few lists, so the layout is computed on the driver.
    """
    list_sizes = (
        index.selectExpr("home", "explode(probes) AS list")
        .groupBy("list")
        .agg(expr("count_if(list = home) AS members"), expr("count(*) AS visitors"))
        .filter("members > 0")
        .toArrow()
        .sort_by("list")
    )
    member_counts = list_sizes["members"].to_numpy()
    query_counts = list_sizes["visitors"].to_numpy()
    shard_counts = -(-member_counts // search.shard_vectors)
    # Short lists share the shard they start in, so no shard holds more than twice `shard_vectors`.
    allocated_sizes = np.where(
        shard_counts > 1, shard_counts * search.shard_vectors, member_counts
    )
    first_shard = (
        arrays.lengths_to_offsets(allocated_sizes)[:-1] // search.shard_vectors
    )
    replicas = -(
        -np.minimum(
            np.bincount(first_shard, query_counts).astype(np.int64), num_vectors
        )
        // search.lane_vectors
    )
    layout = pa.table(
        {
            "list": list_sizes["list"],
            "first": first_shard,
            "shards": shard_counts,
            "lanes": replicas[first_shard],
        }
    )
    return index.sparkSession.createDataFrame(layout)


def _link_vectors(
    vectors: DataFrame,
    num_vectors: int,
    dim: int,
    search: VectorSearchConfig,
    stage: Stage,
) -> DataFrame:
    """Compute partial `links` counts and local tree `root`s for `num_vectors` distinct vectors of dimension `dim`."""
    sample_size = max(1, min(search.sample_rows, search.sample_bytes // (8 * dim)))
    sample = _to_unit_matrix(
        sample_rows(
            vectors.select("vec_id", "vector"), "vec_id", sample_size
        ).toArrow()["vector"]
    )
    quantizer = Quantizer.fit(
        sample, max(1, min(isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST))
    )
    index_ddl = (
        "home long, codewords binary, square double, error double, probes array<long>"
    )
    index = stage(
        vectors.mapInArrow(
            partial(_index_batches, quantizer, search),
            f"{vectors.schema.toDDL()}, {index_ddl}",
        )
    )

    layout = broadcast(_plan_shards(index, num_vectors, search))
    members = index.join(layout, col("home") == col("list")).selectExpr(
        *index.columns,
        "first + pmod(xxhash64(vec_id), shards) AS shard",
        "explode(sequence(0, lanes - 1)) AS lane",
        "false AS visitor",
    )
    query_routes = (
        index.selectExpr("vec_id", "explode(probes) AS list")
        .join(layout, "list")
        .selectExpr(
            "vec_id",
            "explode(sequence(first, first + shards - 1)) AS shard",
            "pmod(hash(vec_id), lanes) AS lane",
        )
        .distinct()
    )
    queries = index.join(query_routes, "vec_id").withColumn("visitor", lit(True))

    def search_shard(group: pa.Table) -> pa.Table:
        return _search_shard(quantizer, search, group)

    return (
        members.unionByName(queries)
        .groupBy("shard", "lane")
        .applyInArrow(search_shard, _LINKS_SCHEMA)
    )


def group_similar_vectors(
    vectors: DataFrame,
    search: VectorSearchConfig = VectorSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link and group vectors whose double-precision cosine similarity is at least the threshold.

    Returns one row per vector: `vec_id`, `n_links` (the number of directly linked vectors),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no links.
    Each dimension is indexed separately, so vectors of different dimensions never link. Rows with
    a null id are dropped, duplicate ids keep their maximum vector, and other columns
    are ignored.
    """
    spark = vectors.sparkSession
    df = _prepare_vectors(vectors, id_column, vector_column)
    valid_vectors = df.filter(_VALID_VECTOR_SQL)
    with staging(spark) as stage:
        distinct_vectors = stage(
            valid_vectors.groupBy("vector").agg(
                expr("min(vec_id) AS vec_id"), expr("count(*) AS copies")
            )
        )
        links_per_dim = [
            _link_vectors(
                distinct_vectors.filter(size("vector") == dim),
                num_vectors,
                dim,
                search,
                stage,
            )
            for dim, num_vectors in distinct_vectors.groupBy(size("vector"))
            .count()
            .filter("count > 1")
            .collect()
        ]
        links = stage(
            reduce(
                DataFrame.union,
                links_per_dim,
                spark.createDataFrame([], _LINKS_SCHEMA).limit(0),
            )
        )
        components = connected_components(
            links.selectExpr("vec_id AS a", "root AS b"), stage
        )
        groups_by_vector = (
            distinct_vectors.join(
                links.groupBy("vec_id").agg(expr("sum(links) AS links")),
                "vec_id",
                "left",
            )
            .join(components.toDF("vec_id", "component"), "vec_id", "left")
            .selectExpr(
                "vector",
                "copies",
                "nvl(links, 0) + copies - 1 AS links",
                "nvl(component, vec_id) AS component",
            )
            .filter("links > 0")
        )
        groups_by_id = salted_join(
            valid_vectors, stage(groups_by_vector), ["vector"], counted="copies"
        ).drop("vector")
        return checkpoint(
            df.select("vec_id")
            .join(groups_by_id, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "nvl(links, 0) AS n_links",
                "nvl(component, vec_id) AS component_id",
            )
            .withColumn("kept", expr("vec_id = component_id"))
        )


def link_recall(
    vectors: DataFrame,
    results: DataFrame,
    search: VectorSearchConfig = VectorSearchConfig(),
    every: int = 50,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the fraction of true links found in the `results` of `group_similar_vectors`, or 1 if none exist.

    Ground truth is computed by a blockwise brute-force comparison of the ids divisible by `every` against all rows.
    """
    df = (
        _prepare_vectors(vectors, id_column, vector_column)
        .filter(_VALID_VECTOR_SQL)
        .withColumn("width", size("vector"))
    )
    is_query = col("vec_id") % every == 0
    query_df = df.filter(is_query)
    row_blocks, query_blocks = (
        max(1, ceil(side.count() / search.shard_vectors)) for side in (df, query_df)
    )

    def assign_blocks(
        side: DataFrame,
        block_column: str,
        num_blocks: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        block_exprs = (
            f"pmod(hash(vec_id), {num_blocks}) AS {block_column}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_column}",
        )
        return side.selectExpr(
            "*", *block_exprs, f"{block_column == 'query_block'} AS asks"
        )

    def count_links(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"]))
        num_links = 0
        candidate_vectors = (
            _to_unit_matrix(candidates["vector"])
            if len(candidates)
            else np.empty((0, tile["width"][0].as_py()))
        )
        for block in _iter_blocks(queries):
            ids_differ = np.not_equal.outer(
                block["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            )
            num_links += np.count_nonzero(
                ids_differ
                & (
                    _to_unit_matrix(block["vector"]) @ candidate_vectors.T
                    >= search.threshold - _ROUNDING_TOLERANCE
                )
            )
        return pa.table({"links": [num_links]})

    tiles = assign_blocks(
        df, "row_block", row_blocks, "query_block", query_blocks
    ).unionByName(
        assign_blocks(query_df, "query_block", query_blocks, "row_block", row_blocks)
    )
    link_counts = tiles.groupBy("width", "row_block", "query_block").applyInArrow(
        count_links, "links long"
    )
    (true_links,) = link_counts.agg(F.sum("links")).first()
    (found_links,) = results.filter(is_query).agg(F.sum("n_links")).first()
    return found_links / true_links if true_links else 1.0
