"""Deduplication of word windows, using a count-min sketch as a prefilter for exact grouping.

Grouping every window would shuffle several times the size of the corpus. The sketch costs about four
bytes per window and identifies most windows as unique. Only the remaining candidates are grouped, by
fingerprints of at least 96 bits. The sketch never underestimates, so no duplicates are missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duecast.llm.arrays import (
    SPANS_TYPE,
    interval_mask,
    lengths_to_offsets,
    mask_to_spans,
    window_hashes,
)
from duecast.llm.blocks import (
    Block,
    Blocks,
    pack_messages,
    apply_by_receiver,
    unpack_messages,
)
from duecast.llm.count_min import CountMin
from duecast.llm.words import BYTES_PER_WORD, Words

_CANDIDATE_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("repeat", "?"),
    ]
)
_START_DTYPE = np.dtype("<u4")
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
)


def remove_repeated_windows(
    docs_df: DataFrame,
    window: int = 20,
    *,
    depth: int = 2,
    counters_per_key: float = 8,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Duplicates are detected on the original
    input, words are compared without normalization, and texts shorter than ``window`` have no windows.
    Rows with the same id are deduplicated, keeping the minimum text. Null and empty texts have no
    words; see the package docstring for other edge cases.

    ``depth`` and ``counters_per_key`` size the sketch, and ``block_bytes`` limits memory per task.
    None of them affects the result.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed ranges,
        in word positions) and ``text`` (the remaining words joined by single spaces).
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    blocks = Blocks.deal(docs_df, block_bytes)
    sketch = CountMin.sized_for(blocks, BYTES_PER_WORD, depth, counters_per_key)
    counts = sketch.count(
        blocks, lambda block: _window_keys(Words.split(block.texts), window)
    )
    candidates = blocks.revisit(
        counts, partial(_route_candidates, window, sketch, blocks.count)
    )
    return blocks.revisit(
        apply_by_receiver(candidates, _find_duplicate_windows),
        partial(_apply_removals, window),
        _RESULT_SCHEMA,
    )


def _window_keys(words: Words, window: int, seed: int = 0) -> np.ndarray:
    return window_hashes(words.hashes(seed), window)[words.window_starts(window)]


def _route_candidates(
    window: int, sketch: CountMin, groups: int, block: Block, counts: pa.Table
) -> pa.Table:
    """Route candidate duplicate windows to groups by fingerprint.

    Only the first occurrence in each block is routed this way, which limits skew: even a window found
    in every document sends its group just one record per block. Later occurrences are known duplicates
    and can go to any group.
    """
    words = Words.split(block.texts)
    keys = _window_keys(words, window)
    indices = np.flatnonzero(sketch.magnitudes(keys, counts) > 1)
    candidates = np.zeros(len(indices), _CANDIDATE_DTYPE)
    candidates["high"], candidates["low"] = (
        _window_keys(words, window, seed=1)[indices],
        keys[indices] >> 32,
    )
    candidates["start"] = starts = words.window_starts(window)[indices]
    candidates["doc_id"] = block.doc_ids[
        np.searchsorted(words.offsets, starts, "right") - 1
    ]
    candidates["repeat"] = is_duplicate = _duplicate_mask(candidates)
    candidates["high"][is_duplicate] = candidates["low"][is_duplicate] = 0
    return pack_messages(
        block.number,
        np.where(is_duplicate, block.number, keys[indices] % np.uint64(groups)),
        candidates,
    )


def _find_duplicate_windows(group: int, parcels: pa.Table) -> pa.Table:
    candidates, source_blocks = unpack_messages(parcels, _CANDIDATE_DTYPE)
    is_duplicate = candidates["repeat"] | _duplicate_mask(candidates)
    return pack_messages(
        group, source_blocks[is_duplicate], candidates["start"][is_duplicate]
    )


def _duplicate_mask(candidates: np.ndarray) -> np.ndarray:
    """Return a mask that is True for all but the first occurrence of each fingerprint."""
    order = np.lexsort(
        [candidates[field] for field in ("start", "doc_id", "low", "high")]
    )
    high = candidates["high"][order]
    low = candidates["low"][order]
    is_duplicate = np.zeros(len(candidates), bool)
    is_duplicate[order[1:]] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return is_duplicate


def _apply_removals(window: int, block: Block, repeats: pa.Table) -> pa.Table:
    words = Words.split(block.texts)
    starts, _ = unpack_messages(repeats, _START_DTYPE)
    is_removed = interval_mask(starts, starts + window, len(words.codes))
    spans, n_removed = mask_to_spans(is_removed, words.offsets)
    n_words = np.diff(words.offsets)
    remaining_words = words.vocabulary.cast(pa.string()).take(words.codes[~is_removed])
    text = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_words - n_removed), remaining_words
        ),
        " ",
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": n_words,
            "n_removed": n_removed,
            "spans": spans,
            "text": text,
        }
    )
