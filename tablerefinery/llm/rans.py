"""Static range asymmetric numeral system (rANS) coding of token ids (Duda, 2013; interleaving after Giesen, 2014).

Decoding a block requires only the shared frequency table. Its ids are split into segments, and
within a segment LANES interleaved coders share one stream of 32-bit words. Each segment has a
checkpoint, so segments can be decoded in parallel or individually.

Block layout, little-endian:

    header        magic, number of ids, CRC-32 of the frequency table, CRC-32 of the ids
    states        per segment, the initial 64-bit state of each lane
    word offsets  per segment, the start offset of its words
    words         the streams of all segments
    trailer       CRC-32 of all preceding bytes
"""

import struct
from zlib import crc32

import numpy as np

from tablerefinery.llm.arrays import lengths_to_offsets

LANES = 32
STEPS = 512
SEGMENT_IDS = LANES * STEPS
SCALE_BITS = 20

_MAGIC = b"rAN1"
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TOTAL_FREQUENCY = 1 << SCALE_BITS
# States stay in [_STATE_LOWER_BOUND, _STATE_LOWER_BOUND << 32), so renormalisation reads or writes at most one word.
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to sum to 2**SCALE_BITS, giving every observed id a frequency of at least 1."""
    present = counts > 0
    if present.sum() > _TOTAL_FREQUENCY:
        raise ValueError(f"More than {_TOTAL_FREQUENCY} distinct ids cannot be coded.")
    if not present.any():
        return np.zeros(len(counts), np.int64)
    frequencies = present + np.floor(
        counts / counts.sum() * (_TOTAL_FREQUENCY - present.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def _crc_trailer(body: bytes | memoryview) -> bytes:
    return struct.pack("<I", crc32(body))


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of segments in a block of `num_ids` ids and the number of steps in the longest one."""
    return -(-num_ids // SEGMENT_IDS), min(STEPS, -(-num_ids // LANES))


class RansCodec:
    """Encodes and decodes blocks using a frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.checksum = crc32(frequencies.astype("<u4"))
        self.id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )
        # An extra symbol pads the last segment. It has probability 1, so encoding it leaves the state unchanged.
        self.padding = len(frequencies)
        self.frequency = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
        self.first_slot = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode `ids` as a single block."""
        if len(ids) and (
            ids.max() >= self.padding
            or not self.frequency[np.flatnonzero(np.bincount(ids))].all()
        ):
            raise ValueError("The frequency table lacks some of the ids.")
        num_segments, num_steps = _block_shape(len(ids))
        symbols = np.full((num_segments, num_steps, LANES), self.padding, np.uint32)
        symbols.reshape(-1)[: len(ids)] = ids
        words = np.empty(symbols.shape, "<u4")
        emitted = np.empty(symbols.shape, bool)
        states = np.full((num_segments, LANES), _STATE_LOWER_BOUND, "<u8")
        for step in reversed(range(num_steps)):
            symbol = symbols[:, step].astype(np.intp)
            frequency = self.frequency[symbol]
            needs_renorm = emitted[:, step] = states >= frequency << (63 - SCALE_BITS)
            words[:, step] = states
            quotient, remainder = np.divmod(
                states >> needs_renorm * np.uint64(32), frequency
            )
            states = (quotient << SCALE_BITS) + remainder + self.first_slot[symbol]
        offsets = lengths_to_offsets(np.count_nonzero(emitted, axis=(1, 2)))[
            :-1
        ].astype("<u4")
        header = struct.pack(
            _HEADER, _MAGIC, len(ids), self.checksum, crc32(ids.astype("<u4"))
        )
        body = header + states.tobytes() + offsets.tobytes() + words[emitted].tobytes()
        return body + _crc_trailer(body)

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the block's ids in `[start:stop]`, decoding only the segments that overlap that range."""
        body = memoryview(block)[:-4]
        if len(body) < _HEADER_BYTES or block[-4:] != _crc_trailer(body):
            raise CorruptBlockError("The block does not match its checksum.")
        magic, num_ids, table_checksum, ids_checksum = struct.unpack_from(_HEADER, body)
        if (magic, table_checksum) != (_MAGIC, self.checksum):
            raise CorruptBlockError("The block has another format or frequency table.")
        num_segments, num_steps = _block_shape(num_ids)
        states = np.frombuffer(
            body, "<u8", num_segments * LANES, _HEADER_BYTES
        ).reshape(num_segments, LANES)
        # Include the trailer as a word, because lanes that reach the padding may read past the end of the stream.
        offsets, words = np.split(
            np.frombuffer(block, "<u4", offset=_HEADER_BYTES + states.nbytes),
            [num_segments],
        )

        start, stop, _ = slice(start, stop).indices(num_ids)
        segment_slice = slice(start // SEGMENT_IDS, -(-stop // SEGMENT_IDS))
        decoded = self._decode_segments(
            states[segment_slice],
            offsets[segment_slice].astype(np.intp),
            words,
            num_steps,
        )
        ids = decoded[start % SEGMENT_IDS :][: max(0, stop - start)]
        if len(ids) == num_ids and crc32(ids) != ids_checksum:
            raise CorruptBlockError("The decoded ids do not match their checksum.")
        return ids

    def _decode_segments(
        self, states: np.ndarray, cursors: np.ndarray, words: np.ndarray, num_steps: int
    ) -> np.ndarray:
        ids = np.empty((len(states), num_steps, LANES), "<u4")
        for step in range(num_steps):
            slot = states & (_TOTAL_FREQUENCY - 1)
            symbol = ids[:, step] = self.id_of_slot[slot.view(np.int64)].astype(np.intp)
            states = (
                self.frequency[symbol] * (states >> SCALE_BITS)
                + slot
                - self.first_slot[symbol]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            segment_indices = renorm_lanes // LANES
            read_counts = np.bincount(segment_indices, minlength=len(states))
            cursors += read_counts
            word_indices = (cursors - np.cumsum(read_counts))[
                segment_indices
            ] + np.arange(len(renorm_lanes))
            flat_states = states.reshape(-1)
            flat_states[renorm_lanes] = flat_states[renorm_lanes] << 32 | words.take(
                word_indices, mode="clip"
            )
        return ids.reshape(-1)
