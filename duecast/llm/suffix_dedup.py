"""Exact substring deduplication across documents, using a partitioned suffix array.

Suffixes are partitioned by their *anchor* (a minimizer): the fixed-length substring with the
smallest hash within their first ``min_bytes`` bytes. Suffixes that share those bytes have the same
anchor, so matches never cross partitions. Consecutive suffixes usually share an anchor and are
shuffled together as one *segment* of text.

1. A count-min sketch filters out anchors that occur only once, since they can't produce a match.
2. The remaining segments are shuffled by anchor and deduplicated, keeping the earliest occurrence.
3. Each partition that still spans multiple documents is suffix-sorted. Adjacent suffixes with a
   common prefix of ``min_bytes`` are matches, and are removed from all but the earliest document.

Matching compares bytes rather than hashes, so the result is exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from duecast.llm.arrays import (
    SPANS_TYPE,
    binary_column,
    slice_by_size,
    interval_mask,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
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
from duecast.llm.suffix_sort import suffix_arrays

_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)

# A run of suffixes to remove, beginning at ``start``. A nonzero ``twin_gap`` is a back-reference:
# each suffix is removed only if the suffix that many bytes earlier is removed.
_REMOVAL_DTYPE = np.dtype([("start", "<u4"), ("twin_gap", "<u4"), ("suffixes", "<u2")])

_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))
_SCAN_BITS = 14
_SEGMENT_BATCH_SIZE = 1 << 18
_SORT_BATCH_SIZE = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    max_partition: int = 32,
    hot_anchor: int = 1 << 15,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are found in the original input and never cross document boundaries. Repeats within a
    single document are kept. Rows with the same id are deduplicated to their smallest text. Null and
    empty texts have zero bytes. See the package docstring for other edge cases.

    Skewed partitions are split using the full ``min_bytes`` prefix of each suffix: before the shuffle
    if the anchor occurs roughly ``hot_anchor`` times or more, and before sorting if there are over
    ``max_partition`` segments. These limits and ``block_bytes`` bound task size without affecting results.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
        and the ``kept`` bytes. A span boundary may fall inside a multi-byte character.
    """
    if not 1 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 1 and 4096")
    blocks = Blocks.deal(docs, block_bytes)
    matcher = _SegmentMatcher(min_bytes)
    sketch = CountMin.sized_for(blocks, bytes_per_key=(matcher.reach + 1) / 2)
    counts = sketch.count(
        blocks, lambda block: matcher.scan(*flat_bytes(block.texts))[0]
    )
    candidates = blocks.revisit(
        counts, partial(_route_segments, matcher, sketch, hot_anchor, blocks.count)
    )
    removals = apply_by_receiver(
        candidates, partial(_find_removals, matcher, max_partition)
    )
    return blocks.revisit(removals, partial(_apply_removals, min_bytes), _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SegmentMatcher:
    """Splits texts into segments and compares them to find matches of ``min_bytes`` bytes."""

    min_bytes: int

    @property
    def reach(self) -> int:
        """The number of possible anchor positions in a match, and so the maximum number of suffixes per segment."""
        return self.min_bytes * 11 // 25 + 1

    @property
    def record(self) -> np.dtype:
        """The segment dtype.

        ``start`` is a byte offset within the block. A ``settled`` segment is a known duplicate and needs no text.
        """
        fields = [
            ("anchor", "<u4"),
            ("doc_id", "<i8"),
            ("block", "<u4"),
            *_REMOVAL_DTYPE.descr,
            ("settled", "?"),
        ]
        return np.dtype([*fields, ("text", "u1", (self.min_bytes + self.reach - 1,))])

    def scan(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hash, start offset and suffix count of every segment in the texts."""
        has_full_prefix = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.min_bytes - 1)
        has_full_prefix[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        chunks = [
            (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        step = (1 << _SCAN_BITS) - self.min_bytes
        for chunk_start in range(0, len(data) - self.min_bytes + 1, step):
            hashes, positions = self._anchors(
                data[chunk_start : chunk_start + step + self.min_bytes - 1]
            )
            positions[~has_full_prefix[chunk_start : chunk_start + len(positions)]] = -1
            starts, suffix_counts = find_runs(positions)
            is_valid = positions[starts] >= 0
            chunks.append(
                (
                    hashes[positions[starts[is_valid]]],
                    chunk_start + starts[is_valid],
                    suffix_counts[is_valid],
                )
            )
        return tuple(map(np.concatenate, zip(*chunks)))

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all candidate anchor hashes and, for each suffix, the position of its leftmost minimum."""
        hashes = window_hashes(_BYTE_HASHES.take(data), self.min_bytes - self.reach + 1)
        minima = hashes << _SCAN_BITS | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < self.reach:
            step = min(span, self.reach - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return hashes, (minima & np.uint64((1 << _SCAN_BITS) - 1)).view(np.int64)

    def in_use(self, segments: np.ndarray) -> np.ndarray:
        """Return a mask of the valid bytes in each segment's ``text``. The rest is zero padding."""
        return (
            np.arange(segments["text"].shape[1], dtype=np.uint16)
            < self._lengths(segments)[:, None]
        )

    def _lengths(self, segments: np.ndarray) -> np.ndarray:
        return segments["suffixes"] + self.min_bytes - 1

    def fold_copies(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate segments by text, returning the earliest occurrences and their ``settled`` duplicates.

        A duplicate in a later document is marked for removal. One in the same document gets a
        back-reference to the earliest occurrence.
        """
        if not len(segments):
            return segments, segments
        texts = binary_column(
            segments["text"][self.in_use(segments)],
            lengths_to_offsets(self._lengths(segments)),
        )
        text_ids = texts.dictionary_encode().indices.to_numpy()
        is_later = segments["doc_id"] > _min_by_group(text_ids, segments["doc_id"])
        gaps = np.zeros(len(segments), np.uint32)
        gaps[~is_later] = segments["start"][~is_later] - _min_by_group(
            text_ids[~is_later], segments["start"][~is_later]
        )
        is_dup = is_later | (gaps > 0)
        dups = segments[is_dup]
        dups["settled"], dups["twin_gap"], dups["anchor"], dups["text"] = (
            True,
            gaps[is_dup],
            0,
            0,
        )
        return segments[~is_dup], dups

    def split(self, segments: np.ndarray) -> np.ndarray:
        """Explode segments into one per suffix, using the hash of its full ``min_bytes`` prefix as the anchor."""
        segment_ids = np.repeat(np.arange(len(segments)), segments["suffixes"])
        shifts = concat_ranges(np.zeros(len(segments), np.int64), segments["suffixes"])
        prefixes = sliding_window_view(segments["text"], self.min_bytes, axis=1)[
            segment_ids, shifts
        ]
        exploded = segments[segment_ids]
        exploded["start"], exploded["suffixes"], exploded["text"] = (
            exploded["start"] + shifts,
            1,
            0,
        )
        exploded["text"][:, : self.min_bytes] = prefixes
        weights = mix64(np.arange(self.min_bytes, dtype=np.uint64))
        exploded["anchor"] = mix64(np.einsum("ij,j", prefixes, weights)) >> 32
        return exploded

    def match(self, segments: np.ndarray) -> np.ndarray:
        """Suffix-sort segments and return the ranges to remove. Expects complete partitions, sorted by anchor."""
        data = segments["text"][self.in_use(segments)]
        offsets = lengths_to_offsets(self._lengths(segments))
        order = suffix_arrays(
            data, np.diff(offsets[find_runs(segments["anchor"])[0]], append=len(data))
        )
        segment_ids = np.full(len(data), -1)
        segment_ids[concat_ranges(offsets[:-1], segments["suffixes"])] = np.repeat(
            np.arange(len(segments)), segments["suffixes"]
        )
        order = order[segment_ids[order] >= 0]
        prefixes = sliding_window_view(data, self.min_bytes)[order]
        prefix_ids = lengths_to_offsets((prefixes[1:] != prefixes[:-1]).any(axis=1))
        doc_ids = segments["doc_id"][segment_ids[order]]
        dup_positions = np.sort(order[doc_ids > _min_by_group(prefix_ids, doc_ids)])
        run_starts, run_lengths = find_runs(
            dup_positions - np.arange(len(dup_positions)) + segment_ids[dup_positions]
        )
        dup_ids = segment_ids[dup_positions[run_starts]]
        dups = segments[dup_ids]
        dups["start"], dups["suffixes"] = (
            dups["start"] + dup_positions[run_starts] - offsets[dup_ids],
            run_lengths,
        )
        return dups


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    minima = np.full(group_ids.max() + 1, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, group_ids, np.ascontiguousarray(values))
    return minima[group_ids]


def _route_segments(
    kind: _SegmentMatcher,
    sketch: CountMin,
    hot_anchor: int,
    groups: int,
    block: Block,
    counts: pa.Table,
) -> pa.Table:
    """Route segments with a repeated anchor to that anchor's group. Known duplicates can go to any group."""
    data, offsets = flat_bytes(block.texts)
    anchors, starts, suffix_counts = kind.scan(data, offsets)
    magnitudes = sketch.magnitudes(anchors, counts)
    repeated = np.flatnonzero(magnitudes > 1)
    width = kind.record["text"].itemsize
    texts = sliding_window_view(np.pad(data, (0, width)), width)
    messages = []
    for batch in np.array_split(repeated, len(repeated) // _SEGMENT_BATCH_SIZE + 1):
        segments = np.zeros(len(batch), kind.record)
        segments["anchor"], segments["block"] = (
            mix64(anchors[batch]) >> 32,
            block.number,
        )
        segments["start"], segments["suffixes"] = starts[batch], suffix_counts[batch]
        segments["doc_id"] = block.doc_ids[
            np.searchsorted(offsets, starts[batch], "right") - 1
        ]
        segments["text"] = texts[starts[batch]] * kind.in_use(segments)
        is_hot = magnitudes[batch] >= hot_anchor.bit_length()
        hot_distinct, hot_dups = kind.fold_copies(segments[is_hot])
        distinct, dups = kind.fold_copies(
            np.concatenate([segments[~is_hot], kind.split(hot_distinct)])
        )
        payload = np.concatenate([distinct, dups, hot_dups])
        messages.append(
            pack_messages(
                block.number,
                np.where(payload["settled"], block.number, payload["anchor"] % groups),
                payload,
            )
        )
    return pa.concat_tables(messages)


def _find_removals(
    kind: _SegmentMatcher, max_partition: int, group: int, parcels: pa.Table
) -> pa.Table:
    segments, _ = unpack_messages(parcels, kind.record)
    known_dups = segments[segments["settled"]]
    segments, segment_dups = kind.fold_copies(segments[~segments["settled"]])
    segments, sizes = _find_multi_document_partitions(segments)
    is_oversized = np.repeat(sizes > max_partition, sizes)
    exploded, suffix_dups = kind.fold_copies(kind.split(segments[is_oversized]))
    segments, sizes = _find_multi_document_partitions(
        np.concatenate([segments[~is_oversized], exploded])
    )
    bounds = lengths_to_offsets(sizes)
    batches = slice_by_size(sizes * kind.min_bytes, _SORT_BATCH_SIZE)
    matched = [
        kind.match(segments[bounds[batch.start] : bounds[batch.stop]])
        for batch in batches
    ]
    removals = np.concatenate([known_dups, segment_dups, suffix_dups, *matched])
    return pack_messages(
        group,
        removals["block"],
        removals[list(_REMOVAL_DTYPE.names)].astype(_REMOVAL_DTYPE),
    )


def _find_multi_document_partitions(
    segments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments of multi-document partitions, sorted by anchor, and the sizes of those partitions."""
    order = np.lexsort([segments["doc_id"], segments["anchor"]])
    starts, sizes = find_runs(segments["anchor"][order])
    is_multi_doc = (
        segments["doc_id"][order[starts]]
        != segments["doc_id"][order[starts + sizes - 1]]
    )
    return segments[order[np.repeat(is_multi_doc, sizes)]], sizes[is_multi_doc]


def _apply_removals(min_bytes: int, block: Block, parcels: pa.Table) -> pa.Table:
    data, offsets = flat_bytes(block.texts)
    starts = _resolve_removed_suffixes(
        unpack_messages(parcels, _REMOVAL_DTYPE)[0], len(data)
    )
    removed = interval_mask(starts, starts + min_bytes, len(data))
    spans, n_removed = mask_to_spans(removed, offsets)
    n_bytes = np.diff(offsets)
    kept = binary_column(data[~removed], lengths_to_offsets(n_bytes - n_removed))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": spans,
            "kept": kept,
        }
    )


def _resolve_removed_suffixes(removals: np.ndarray, size: int) -> np.ndarray:
    """Return the positions of removed suffixes, resolving back-references.

    Back-references can form chains, with up to one link per deduplication pass.
    """
    positions = concat_ranges(removals["start"], removals["suffixes"])
    gaps = np.repeat(removals["twin_gap"], removals["suffixes"])
    removed = np.zeros(size, bool)
    removed[positions[gaps == 0]] = True
    backrefs = positions[gaps > 0]
    targets = (positions - gaps)[gaps > 0]
    while not np.array_equal(removed[backrefs], removed[targets]):
        removed[backrefs] = removed[targets]
    return np.flatnonzero(removed)
