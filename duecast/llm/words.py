"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from duecast.llm.arrays import lengths_to_offsets, concat_ranges

# Typical size of a word plus its trailing space in prose. Only used to size sketches; never affects results.
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace and dictionary-encoded, so each distinct word is processed once.

    Attributes:
        vocabulary: The distinct words.
        codes: The words of all texts in order, as indices into ``vocabulary``.
        offsets: The start offset of each text in ``codes``, followed by the end offset of the last text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words. ``texts`` must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping any words that map to an empty string."""
        is_empty = (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        n_dropped_before = np.searchsorted(np.flatnonzero(is_empty), self.offsets)
        return Words(vocabulary, self.codes[~is_empty], self.offsets - n_dropped_before)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the 64-bit hash of each word, in order."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, distinct, repeat(seed)), np.uint64, len(distinct)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
