"""Store the token ids of a corpus as entropy-coded binary blocks, ordered by document id.

A store is a directory of three Parquet tables, so Spark commits its files safely on any storage:

    frequencies  the token frequency table shared by all blocks, computed over the whole corpus
    blocks       one file per shard; each row is one block (see `rans`) with the ids and lengths of its documents
    shards       the global token offset of each shard; written last, it marks the store as complete
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id
from tokenizers import Tokenizer

from tablerefinery.errors import InputError, SetupError
from tablerefinery.llm.arrays import (
    iter_batch_chunks,
    lengths_to_offsets,
    flatten_bytes,
    pack_binary,
)
from tablerefinery.llm.corpus import prepare_texts
from tablerefinery.llm.library_encoder import library_encoder
from tablerefinery.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from tablerefinery.llm.segments import SEGMENT_CHUNK_BYTES, cache_per_worker
from tablerefinery.operators.joins import choose_join_strategy, null_safe_join
from tablerefinery.operators.ordered import cumulative_sum
from tablerefinery.sinks.staging import staging
from tablerefinery.sinks.storage import Location

_FREQUENCIES_SCHEMA = "id long, frequency long"
_BLOCKS_SCHEMA = (
    "shard int, offset long, doc_ids array<long>, lengths array<long>, block binary"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
# Blocks are large and already compressed.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterable[pa.RecordBatch]


def _tokenize_texts(
    texts: DataFrame, tokenizer_json: str, eos_id: int, id_type: np.dtype
) -> DataFrame:
    get_encoder = cache_per_worker(
        texts.sparkSession, partial(library_encoder, tokenizer_json)
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "text", SEGMENT_CHUNK_BYTES):
            token_lists = get_encoder()(batch["text"])
            offsets = token_lists.offsets.to_numpy()
            ids = np.insert(
                token_lists.values.to_numpy().astype(id_type), offsets[1:], eos_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack_binary(ids, offsets + np.arange(len(offsets))),
                }
            )

    return texts.mapInArrow(tokenize_batches, "doc_id long, ids binary")


def _count_token_ids(tokens: DataFrame, id_type: np.dtype, size: int) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits one row per id, and only the totals are collected."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in iter_batch_chunks(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_blocks(
    frequencies: np.ndarray, id_type: np.dtype, block_ids: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    codec, block_offset = RansCodec(frequencies), 0
    for batch in iter_batch_chunks(batches, "ids", block_ids * id_type.itemsize):
        data, byte_offsets = flatten_bytes(batch["ids"])
        ids = data.view(id_type)
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "offset": [block_offset],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "lengths": [np.diff(byte_offsets) // id_type.itemsize],
                "block": [codec.encode(ids)],
            }
        )
        block_offset += len(ids)


def _decode_blocks(
    frequencies: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    codec = RansCodec(frequencies)
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = codec.decode(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if len(ids) != offsets[-1]:
                raise CorruptBlockError(
                    "The block does not match the lengths of its documents."
                )
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                pack_binary(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_ids: int = 2**24,
    block_ids: int = 2**21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text with a `tokenizers` tokenizer file, append `eos_id`, and write the token ids.

    `path` must not exist yet. A shard holds about `shard_ids` tokens. A block holds whole documents and
    at most `block_ids` tokens, unless a single document is longer. A null or empty text produces only
    `eos_id`, and an empty input produces an empty store. Rows with a null id are dropped, duplicate
    ids keep the lexicographically greatest text, and other columns are ignored.
    """
    spark = documents.sparkSession
    store = Location(spark, path)
    if store.exists():
        raise SetupError(f"{path} exists already.")
    if eos_id < 0:
        raise ValueError("end_id must not be negative.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")

    with staging(spark) as stage:
        tokens = stage(
            _tokenize_texts(
                prepare_texts(documents, id_column, text_column),
                tokenizer_json,
                eos_id,
                id_type,
            )
        )
        counts = _count_token_ids(tokens, id_type, vocab_size)
        frequencies = normalize_frequencies(counts)
        num_shards = max(
            ceil(counts.sum() / shard_ids), spark.sparkContext.defaultParallelism
        )
        sorted_tokens = tokens.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id")
        blocks = sorted_tokens.withColumn("shard", spark_partition_id()).mapInArrow(
            partial(_encode_blocks, frequencies, id_type, block_ids), _BLOCKS_SCHEMA
        )
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet((store / "blocks").uri)

    frequencies_df = spark.createDataFrame(
        pa.table({"id": np.arange(vocab_size), "frequency": frequencies})
    )
    frequencies_df.coalesce(1).write.parquet((store / "frequencies").uri)
    shard_sizes = (
        (store / "blocks")
        .read_parquet(_BLOCKS_SCHEMA)
        .groupBy("shard")
        .agg(
            expr(
                "sum(aggregate(lengths, 0L, (total, length) -> total + length)) AS size"
            )
        )
    )
    cumulative_sizes = cumulative_sum(
        shard_sizes.withColumn("store", lit(0)), ["store"], ["shard"], "size"
    )
    cumulative_sizes.selectExpr("shard", "running - size AS shard_start").write.parquet(
        (store / "shards").uri
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store, decoding each block independently. A corrupt block fails the job.

    Returns one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`,
    packed as little-endian unsigned 32-bit integers.
    """
    store = Location(spark, path)
    if not (store / "shards" / "_SUCCESS").exists():
        raise InputError(f"{path} is no complete token store.")
    frequencies = (
        (store / "frequencies")
        .read_parquet(_FREQUENCIES_SCHEMA)
        .toArrow()
        .sort_by("id")["frequency"]
        .to_numpy()
    )
    shards = (store / "shards").read_parquet(_SHARDS_SCHEMA)
    return (
        choose_join_strategy(shards, null_safe_join)(
            (store / "blocks").read_parquet(_BLOCKS_SCHEMA), shards, ["shard"], "inner"
        )
        .selectExpr("shard_start + offset AS start", "doc_ids", "lengths", "block")
        .mapInArrow(
            partial(_decode_blocks, frequencies),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )
