"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import batched, chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duecast.llm.arrays import (
    binary_column,
    slice_by_size,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from duecast.llm.corpus import ship_package_to_workers
from duecast.llm.piece_cache import Encoded, PieceCache
from duecast.llm.plain_words import PlainWordEncoder

MAX_CACHED_PIECES = 600_000

_PIECES_PER_CALL = 200
# Process texts in slices of this many bytes so their arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Bitmask lookup tables. Text is split between adjacent bytes whose masks share a bit: before
# whitespace that follows non-whitespace, and before punctuation that follows an ASCII letter or digit.
_MAY_END = bytes((byte > 0x20) | 2 * bytes([byte]).isalnum() for byte in range(256))
_MAY_BEGIN = bytes(
    bytes([byte]).isspace() | 2 * (byte in b'.,!?;:#$%&*)"') for byte in range(256)
)

_PROBE_TEXT = "It's 1,234.5%, isn't it?!  Yes:\n\n\t\"Ünï ΟΔΟΣ\" (a.b);\r\n x   y*z &c. #1 $2 é. 日本 語.\nEnd \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Vocabulary:
    """A broadcast tokenizer and its end-of-document id. The tokenizer file is only read on the driver.

    Attributes:
        size: The highest token id plus one.
        id_type: The smallest little-endian unsigned dtype (16 or 32 bits) that fits all token ids.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        ship_package_to_workers(spark)
        definition = Path(path).read_text(encoding="utf-8")
        self._definition: Broadcast[str] = spark.sparkContext.broadcast(definition)
        self._end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with the end id appended to each text."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        return np.insert(
            ids.astype(self.id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Tokenizer wrapper that produces the same ids but caches them for recently seen words.

    Caching is only valid if tokens never span the word boundaries used here, as with typical
    byte-level tokenizers. A probe text checks this; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._plain = PlainWordEncoder(self._tokenizer, definition)
        # Words that differ only in ways the tokenizer ignores, such as case, share a normalized form.
        self._spelled = PieceCache(
            self._plain.tokenize, MAX_CACHED_PIECES, self._id_type
        )
        self._pieces = PieceCache(
            self._tokenize_pieces, MAX_CACHED_PIECES, self._id_type
        )
        self._by_words = True
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a".join([_PROBE_TEXT, *added_tokens, ""])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_words = self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        encode_fn = self._encode_by_words if self._by_words else self._encode_whole
        parts = [
            encode_fn(texts[batch])
            for batch in slice_by_size(np.diff(flat_bytes(texts)[1]), _SLICE_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(self._flattened([]), *parts))
        return ids, lengths_to_offsets(counts)

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        dict_array = binary_column(*flat_bytes(texts)).dictionary_encode()
        encoded = self._flattened(
            self._tokenize_apart(_to_strings(dict_array.dictionary))
        )
        return _take_encoded(*encoded, dict_array.indices.to_numpy())

    def _encode_by_words(self, texts: pa.Array) -> Encoded:
        data, offsets = flat_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        ids, counts = self._pieces.encode(binary_column(data, boundaries))
        return ids, np.diff(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    def _tokenize_pieces(self, pieces: pa.Array) -> Encoded:
        is_plain, normalized = self._plain.spell(pieces)
        other_pieces = _to_strings(pieces.filter(~is_plain))
        other_indices = np.flatnonzero(~is_plain)
        encoded = []
        is_spaced = np.fromiter(map(_is_spaced_word, other_pieces), bool)
        for mask, tokenize in (
            (is_spaced, self._tokenize_together),
            (~is_spaced, self._tokenize_apart),
        ):
            for batch in batched(compress(other_pieces, mask), _PIECES_PER_CALL):
                encoded += tokenize(list(batch))
        ids, counts = map(
            np.concatenate,
            zip(self._spelled.encode(normalized), self._flattened(encoded)),
        )
        order = np.concatenate(
            [
                np.flatnonzero(is_plain),
                other_indices[is_spaced],
                other_indices[~is_spaced],
            ]
        )
        return _take_encoded(ids, counts, np.argsort(order, kind="stable"))

    def _tokenize_apart(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _tokenize_together(self, words: list[str]) -> list[list[int]]:
        """Tokenize whitespace-prefixed words as one concatenated string, which takes half the time."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        bounds = np.searchsorted(
            [start for start, _ in encoding.offsets],
            lengths_to_offsets(list(map(len, words))),
        )
        ids = encoding.ids
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def _flattened(self, id_lists: list[list[int]]) -> Encoded:
        return np.fromiter(chain.from_iterable(id_lists), self._id_type), np.fromiter(
            map(len, id_lists), np.int64
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _to_strings(values: pa.Array) -> list[str]:
    return values.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _take_encoded(ids: np.ndarray, counts: np.ndarray, indices: np.ndarray) -> Encoded:
    """Return the token ids and token counts of the texts at ``indices``."""
    return (
        ids.take(concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])),
        counts[indices],
    )


def _is_spaced_word(text: str) -> bool:
    return text.startswith((" ", "\n")) and not text[-1].isspace()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    may_end, may_begin = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_MAY_END, _MAY_BEGIN)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = may_end[:-1] & may_begin[1:]
    # All non-ASCII whitespace has one of these UTF-8 lead bytes and must not be split from a following space.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero(data - np.uint8(0xE1) < 3) + 3] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
