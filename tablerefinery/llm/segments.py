"""Cache token ids so that each distinct text segment is tokenised once.

Tokenizers that pre-tokenise into words produce the same ids if the text is first split at word
boundaries. The resulting segments repeat so often in natural text that caching their ids saves
most of the work.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tablerefinery.errors import SetupError
from tablerefinery.functions.text import WHITESPACE
from tablerefinery.llm.arrays import flatten_bytes, byte_isin, pack_binary, hash_strings

SEGMENT_CHUNK_BYTES = 5 * 1024 * 1024
MAX_CACHE_BYTES = 32 * 1024 * 1024
ID_LIST_TYPE = pa.list_(pa.uint32())
# Punctuation that starts a new segment after a letter. Excludes apostrophes and characters used in special tokens.
SPLIT_PUNCTUATION = '.,;:!?)"*#$%&'

Encoder = Callable[[pa.Array], pa.ListArray]

_CACHE_SLOTS = 2**22
_SINGLE_BYTE_WHITESPACE = WHITESPACE.encode("ascii", "ignore")
_MULTIBYTE_WHITESPACE = [
    character.encode() for character in WHITESPACE if not character.isascii()
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(directory) / name)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Encoder]
) -> Callable[[], Encoder]:
    """Broadcast `factory` and return a getter that lazily builds one encoder per Python worker."""
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_encoder() -> Encoder:
        # A worker caches a broadcast value for as long as its tasks reference it.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = cloudpickle.loads(state["build"])()
        return state["encoder"]

    return get_encoder


def split_segments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts where a space or line feed follows a word, or SPLIT_PUNCTUATION follows a Latin-1 letter.

    Returns the segments, which concatenate to the original texts, and each text's offsets into the segment array.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    second_last, last = (
        byte_isin(data, bytes(space[index] for space in _MULTIBYTE_WHITESPACE))
        for index in (-2, -1)
    )
    may_follow_space = (
        byte_isin(data[1:-1], _SINGLE_BYTE_WHITESPACE) | second_last[:-2] & last[1:-1]
    )
    is_boundary[2:-1] = byte_isin(data[2:], b" \n") & ~may_follow_space
    punct_indices = 2 + np.flatnonzero(byte_isin(data[2:], SPLIT_PUNCTUATION.encode()))
    # All characters with UTF-8 lead byte 0xC3 are letters, except × and ÷.
    after_accent = (data[punct_indices - 2] == 0xC3) & ~byte_isin(
        data[punct_indices - 1], "×÷".encode()
    )
    is_boundary[
        punct_indices[
            after_accent
            | byte_isin(data[punct_indices - 1], string.ascii_letters.encode())
        ]
    ] = True
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return pack_binary(data, segment_offsets).view(pa.string()), np.searchsorted(
        segment_offsets, text_offsets
    )


class SegmentEncoder:
    """Caching text encoder that wraps a function mapping distinct segments to token ids (ID_LIST_TYPE).

    The first MAX_CACHE_BYTES of segments and ids are cached without eviction; frequent segments appear early.
    The cache is direct-mapped: a lookup hashes the segment to one slot and compares it with that entry.
    """

    def __init__(self, encode_segments: Encoder) -> None:
        self.encode_segments = encode_segments
        # Unused slots point to row 0, an empty-string sentinel that never matches a segment.
        self.known = pa.array([""])
        self.known_ids = pa.array([[]], ID_LIST_TYPE)
        self.row_in_slot = np.zeros(_CACHE_SLOTS, np.int32)

    def _ids_of(self, distinct_segments: pa.StringArray) -> pa.ListArray:
        slots = (hash_strings(distinct_segments) % _CACHE_SLOTS).astype(np.intp)
        rows = self.row_in_slot[slots]
        is_miss = pc.not_equal(self.known.take(rows), distinct_segments).to_numpy(False)
        new_segments = distinct_segments.filter(is_miss)
        new_ids = self.encode_segments(new_segments)
        if self.known.nbytes + self.known_ids.nbytes < MAX_CACHE_BYTES:
            insert_indices = np.flatnonzero(rows[is_miss] == 0)
            self.row_in_slot[slots[is_miss][insert_indices]] = (
                len(self.known) + insert_indices
            )
            self.known = pa.concat_arrays([self.known, new_segments])
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        return interleave(is_miss, new_ids, self.known_ids.take(rows[~is_miss]))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts yield an empty list."""
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        return regroup(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by `mask`, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def regroup(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
