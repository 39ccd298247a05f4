"""Per-worker cache of token ids for short pieces of text, with vectorised lookups."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from duecast.llm.arrays import flat_bytes, lengths_to_offsets, concat_ranges, mix64

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# Each piece is stored in the narrowest table that fits its bytes. Most distinct words are of medium length.
_WIDTHS, _SIZE_DIVISORS = (8, 16, 40), (2, 1, 4)
_IDS_PER_SLOT = 16
_COUNT_BITS = 32


class PieceCache:
    """Direct-mapped cache that calls ``tokenize`` only on misses. Its largest table has ``size`` slots.

    Each piece maps to one slot and evicts any piece already there. A slot stores the piece's inverted bytes, padded
    with zeros, which is unambiguous because no UTF-8 byte inverts to zero. This key is followed by an *entry* that
    packs the start offset of the token ids into the high bits and their count into the low bits.
    """

    def __init__(
        self, tokenize: Callable[[pa.Array], Encoded], size: int, id_type: np.dtype
    ):
        self._tokenize = tokenize
        self._size = size
        self._id_type = id_type
        self._clear()

    def encode(self, pieces: pa.Array) -> Encoded:
        """Return the token ids and counts for an array of UTF-8 strings. Empty strings produce no tokens."""
        data, offsets = flat_bytes(pieces)
        lengths = np.diff(offsets)
        inverted = np.concatenate([~data, np.zeros(_WIDTHS[-1], np.uint8)])
        entries = np.zeros(len(pieces), np.int64)
        is_miss = lengths > _WIDTHS[-1]
        pending_inserts = []
        for table, (prev_width, width) in zip(self._tables, pairwise([0, *_WIDTHS])):
            indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            keys = _pad_to_width(
                inverted, offsets.take(indices), lengths.take(indices), width
            )
            slots = _hash_to_slots(keys, len(table))
            cached = table.take(slots, axis=0)
            entries[indices] = cached[:, -1].view(np.int64)
            misses = np.flatnonzero(
                np.any(
                    [key != cached_key for key, cached_key in zip(keys.T, cached.T)],
                    axis=0,
                )
            )
            is_miss[indices[misses]] = True
            slots, first_indices = np.unique(slots[misses], return_index=True)
            pending_inserts.append(
                (
                    table,
                    slots,
                    keys[misses[first_indices]],
                    indices[misses[first_indices]],
                )
            )
        if is_miss.any():
            uncached = pieces.filter(is_miss).dictionary_encode()
            entries[is_miss] = self._store(*self._tokenize(uncached.dictionary))[
                uncached.indices.to_numpy()
            ]
        for table, slots, keys, indices in pending_inserts:
            table[slots] = np.column_stack([keys, entries[indices].view(np.uint64)])
        counts = entries & ((1 << _COUNT_BITS) - 1)
        ids = self._ids.take(concat_ranges(entries >> _COUNT_BITS, counts))
        # Token ids of evicted pieces are only freed by clearing the whole cache.
        if self._used > self._size * _IDS_PER_SLOT:
            self._clear()
        return ids, counts

    def _clear(self) -> None:
        shapes = (
            (self._size // divisor + 1, width // 8 + 1)
            for width, divisor in zip(_WIDTHS, _SIZE_DIVISORS)
        )
        self._tables = [np.zeros(shape, np.uint64) for shape in shapes]
        self._ids, self._used = np.zeros(0, self._id_type), 0

    def _store(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Append token ids to the buffer and return the packed entry for each piece."""
        start, end = self._used, self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.pad(self._ids, (0, end + end // 4 - len(self._ids)))
        self._ids[start:end], self._used = ids, end
        return (start + lengths_to_offsets(counts)[:-1]) << _COUNT_BITS | counts


def _pad_to_width(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Zero-pad each byte range to ``width`` bytes and return it as a row of 64-bit integers."""
    windows = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=1)
    masks = (np.tri(width + 1, width, -1, np.uint8) * np.uint8(0xFF)).view(np.uint64)
    return windows[starts].view(np.uint64).reshape(-1, width // 8) & masks.take(
        lengths, axis=0
    )


def _hash_to_slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash each row to a slot index in ``[0, size)``."""
    multipliers = mix64(np.arange(keys.shape[1], dtype=np.uint64)) | 1
    hashes = sum(
        column * multiplier
        for column, multiplier in zip((keys ^ keys >> 29).T, multipliers)
    )
    return ((hashes >> 32) * size >> 32).view(np.int64)
