"""Apply byte-pair encoding (BPE) merges to a batch of words, using an index from each pair to its positions."""

from heapq import heappop, heappush

import numpy as np

from tablerefinery.llm.arrays import run_offsets

_NO_RANK = -1
_BORDER, _ABSORBED = -1, -2


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a 64-bit key, which is negative if either id is a word boundary."""
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """A tokenizer's BPE merge rules. Row r holds the `left`, `right` and `merged` ids of the merge with rank r."""

    def __init__(self, merges: np.ndarray) -> None:
        self.left, self.right, self.merged = merges.T
        ranks = np.arange(len(merges))
        creation_ranks = np.full(merges.max(initial=0) + 1, _NO_RANK)
        np.maximum.at(creation_ranks, self.merged, ranks)
        if (
            np.maximum(creation_ranks[self.left], creation_ranks[self.right]) >= ranks
        ).any():
            raise ValueError(
                "A merge uses a token that a later merge makes, so the ranks cannot be applied in order."
            )
        keys = _pair_keys(self.left, self.right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or a negative value if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


class _PairIndex:
    """A doubly linked list of the symbols of all words, with an index from each active rank to its pair positions.

    Stale positions stay in the index (lazy deletion); `rank_at` identifies the entries that are still valid.
    """

    def __init__(self, table: MergeTable, symbols: np.ndarray) -> None:
        self.table = table
        self.symbols = symbols
        positions = np.arange(len(symbols))
        self.preceding = positions - 1
        self.following = positions + 1
        self.rank_at = np.full(len(symbols), _NO_RANK, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(positions[:-1])

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that currently start at the given positions."""
        ranks = self.rank_at[positions] = self.table.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            if rank in self.positions:
                self.positions[rank].append(positions[start:stop])
            elif rank != _NO_RANK:
                self.positions[rank] = [positions[start:stop]]
                heappush(self.active_ranks, rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of identical symbols, keeping every other pair from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def merge_lowest_rank(self) -> None:
        """Merge all occurrences of the lowest-ranked pair, and index the new pairs formed with adjacent symbols."""
        rank = heappop(self.active_ranks)
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[self.rank_at[positions] == rank]
        if not len(positions):
            return
        if self.table.left[rank] == self.table.right[rank]:
            positions = self._without_overlaps(positions)
        right_positions = self.following[positions]
        self.symbols[positions] = self.table.merged[rank]
        self.symbols[right_positions], self.rank_at[right_positions] = (
            _ABSORBED,
            _NO_RANK,
        )
        next_positions = self.following[positions] = self.following[right_positions]
        self.preceding[next_positions] = positions
        prev_positions = self.preceding[positions]
        self._enter(
            np.concatenate(
                [prev_positions[self.rank_at[prev_positions] != rank], positions]
            )
        )


def merge_pairs(
    table: MergeTable, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges in ascending rank order within each word, and return the resulting token ids and word offsets."""
    index = _PairIndex(table, np.insert(symbols.astype(np.int32), offsets, _BORDER))
    while index.active_ranks:
        index.merge_lowest_rank()
    remaining = index.symbols[index.symbols != _ABSORBED]
    is_boundary = remaining == _BORDER
    return remaining[~is_boundary], np.flatnonzero(is_boundary) - np.arange(
        len(offsets)
    )
