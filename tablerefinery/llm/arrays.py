"""Arrow and NumPy helpers for code that runs on executors.

Ragged arrays are stored as a flat array of values plus offsets: segment i is
`values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

MAX_CHUNK_BYTES = 1024 * 1024
MAX_CHUNK_ROWS = 4096

ASCII_WHITESPACE = b" \t\n\v\f\r"
SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, MARK, OTHER = CHARACTER_CLASSES = (
    range(8)
)
_CHAR_CLASS_BY_CATEGORY = {
    "L": LOWER,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "M": MARK,
}


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *non_empty_sums.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` consecutive hashes, in O(log size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        width += step
    return hashes


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each segment into an Arrow binary array."""
    byte_offsets = pa.array(offsets * np.int64(values.itemsize)).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def byte_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _chunk_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + MAX_CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def chunks(
    values: pa.Array | pa.ChunkedArray, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of at most MAX_CHUNK_ROWS rows and `max_bytes` bytes. An oversized text gets its own chunk."""
    for array in values.chunks if isinstance(values, pa.ChunkedArray) else [values]:
        yield from (array[row_slice] for row_slice in _chunk_slices(array, max_bytes))


def _release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise hold it in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by applying the `chunks` limits to `column`, then release unused memory."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_slices(batch[column], max_bytes)
        )
    _release_memory()


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of `key`. Rows with the same key must be contiguous in the input."""
    group_slices = []
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(run_offsets(keys).tolist()):
            if group_slices and group_slices[0][key][0].as_py() != keys[start]:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:stop])
    if group_slices:
        yield pa.concat_batches(group_slices)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words of an array of texts.

    `numbers` indexes into `distinct`, so results computed per distinct word can be mapped to each occurrence.
    """

    distinct: pa.StringArray
    numbers: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE
) -> TokenizedWords:
    """Split texts into words on ASCII `separators`, recording their byte offsets in `flatten_bytes(texts)`."""
    data, offsets = flatten_bytes(texts)
    in_word = ~byte_isin(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = (
        pack_binary(data[in_word], lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return TokenizedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def line_offsets(
    texts: pa.Array, words: TokenizedWords, min_newlines: int = 1
) -> np.ndarray:
    """Return offsets that group `words` into lines, or into paragraphs when `min_newlines` is 2."""
    data, _ = flatten_bytes(texts)
    next_word_indices = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    is_boundary = (
        np.bincount(next_word_indices, minlength=len(words.starts) + 1) >= min_newlines
    )
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into Unicode code points and offsets. Invalid UTF-8 is replaced with U+FFFD."""
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_numpy(False)
    ]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in decoded])


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    return (
        UPPER if category == "Lu" else _CHAR_CLASS_BY_CATEGORY.get(category[0], OTHER)
    )


def character_classes(codepoints: np.ndarray) -> np.ndarray:
    """Map each code point to one of CHARACTER_CLASSES. Caseless letters are classified as LOWER."""
    counts = np.bincount(codepoints)
    unique_codepoints = np.flatnonzero(counts)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[unique_codepoints] = [
        _classify_character(chr(codepoint)) for codepoint in unique_codepoints.tolist()
    ]
    return class_lookup[codepoints]
