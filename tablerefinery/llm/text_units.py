"""Split texts into deduplication units and compute a digest of each unit's normalised words.

Line-level matching misses passages pasted into the middle of a line, so word n-grams are also used
as units. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects them by content alone, so every
copy of a sufficiently long passage yields the same n-grams.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tablerefinery.llm import arrays

# 96-bit digest: the probability of any collision among 10^12 units is below 1 in 100,000.
DIGEST_COLUMNS = ["digest_high", "digest_low"]
UNIT_SCHEMA = "doc_id long, start int, end int, is_line boolean, again boolean, digest_high long, digest_low int"

_WINDOW_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class TextUnitConfig:
    """Defines the units to compare: non-blank lines or `paragraphs`, and n-grams of `run_words` words.

    Duplicate passages of at least `passage_words` words are always detected, at any position; those as short
    as `run_words` may be. A shorter text forms one n-gram if it has at least `min_words`; lines have no minimum.
    Set `passage_words` to None to compare whole lines only.
    """

    paragraphs: bool = False
    min_words: int = 6
    passage_words: int | None = 50
    run_words: int = 32

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 1 <= self.run_words <= (
            self.passage_words or self.run_words
        ):
            raise ValueError(
                "min_words and run_words must be positive, and run_words at most passage_words."
            )

    @property
    def margin(self) -> int:
        """The maximum number of words between either end of a passage and its nearest selected n-gram."""
        return (self.passage_words or self.run_words) - self.run_words


def _winnow_runs(
    units: TextUnitConfig, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return half-open word ranges for each window's minimum-hash n-gram and each text's first and last n-gram."""
    if units.passage_words is None:
        return offsets[:0], offsets[:0]
    text_end = offsets[1:][arrays.parent_indices(offsets)]
    selected = np.zeros(len(hashes), bool)
    non_empty = np.diff(offsets) > 0
    selected[offsets[:-1][non_empty]] = selected[
        np.maximum(offsets[:-1], offsets[1:] - units.run_words)[non_empty]
    ] = True
    ngram_hashes = arrays.ngram_hashes(hashes, units.run_words)
    window_starts = np.flatnonzero(
        np.arange(len(hashes)) + units.passage_words <= text_end
    )
    for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
        window_batch = window_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        min_positions = sliding_window_view(ngram_hashes, units.margin + 1)[
            window_batch
        ].argmin(axis=1)
        selected[window_batch + min_positions] = True
    starts = np.flatnonzero(selected)
    return starts, np.minimum(starts + units.run_words, text_end[starts])


def hash_units(
    units: TextUnitConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one UNIT_SCHEMA row per unit. `again` flags a non-overlapping repeat within the same document."""
    for batch in arrays.iter_batch_chunks(batches, "text"):
        words = arrays.split_words(batch["text"])
        hashes = arrays.hash_strings(
            pc.utf8_lower(pc.utf8_normalize(words.distinct, "NFKC"))
        )[words.numbers]
        line_offsets = arrays.line_offsets(
            batch["text"], words, 2 if units.paragraphs else 1
        )
        starts, stops = map(
            np.concatenate,
            zip(
                (line_offsets[:-1], line_offsets[1:]),
                _winnow_runs(units, hashes, words.bounds),
            ),
        )
        is_line = np.arange(len(starts)) < len(line_offsets) - 1
        is_eligible = is_line | (stops - starts >= units.min_words)
        starts, stops, is_line = (
            column[is_eligible] for column in (starts, stops, is_line)
        )

        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[a:b])
            for a, b in zip(starts.tolist(), stops.tolist())
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        order = np.lexsort((starts, low, high, text_indices))
        group_offsets = np.union1d(
            arrays.run_offsets(text_indices[order]),
            arrays.run_offsets((high ^ low)[order]),
        )
        seen_in_doc = np.empty(len(starts), bool)
        seen_in_doc[order] = starts[order] >= np.repeat(
            stops[order[group_offsets[:-1]]], np.diff(group_offsets)
        )

        data, text_offsets = arrays.flatten_bytes(batch["text"])
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        text_start, char_start, char_end = (
            (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
                np.int32
            )
            for byte_offsets in (
                text_offsets[text_indices],
                words.starts[starts],
                words.ends[stops - 1],
            )
        )
        columns = [
            batch["doc_id"].take(text_indices),
            char_start - text_start,
            char_end - text_start,
            is_line,
            seen_in_doc,
            high,
            low.astype(np.int32),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "end", "is_line", "again", *DIGEST_COLUMNS]
        )
