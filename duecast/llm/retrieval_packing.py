"""Pack related documents into training sequences using BM25 retrieval.

Documents are tokenized once, and their token ids serve as the terms. Document frequencies and the
mean length are computed over the whole corpus. The inverted index is sharded by document. Each pass
broadcasts a batch of seed queries to all shards, merges the top-k results, and greedily assigns
neighbours to each seed in order. A seed whose results were consumed by other seeds is retried in a
later pass, so every seed gets the best remaining matches. Runtime is quadratic in the number of documents.

To reduce that cost, documents are searched in tiles of similar documents, longest first. A query
skips tiles that can't contribute to its top k, and in the others sums quantized weights to get a tight
upper bound on each score. Only the candidates that survive this pruning are scored exactly.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import with_columns, union_by_name, aggregate_by
from duecast.llm.arrays import (
    binary_column,
    slice_by_size,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches,
)
from duecast.llm.corpus import num_partitions_for, stage, select_texts
from duecast.llm.tokens import Vocabulary
from duecast.storage.scratch import ScratchScope, scratch_scope

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Per-document overhead added to the distinct term count when sizing shards. Caps the documents per shard.
_DOCUMENT_WEIGHT = 64
_SEQUENCE_BITS = 32
_DEFAULT_DEPTH = 64
_SCORE_CELLS = 1 << 17
_MERGE_CELLS = 1 << 14

# The per-task top-k limit is the mean plus _SHARE_MARGIN standard deviations and _SHARE_MARGIN extra results.
# The limit is disabled if it is too low for more than one in _MANY_ONE_IN queries.
_SHARE_MARGIN, _MANY_ONE_IN = 5, 64

# Number of shards a task searches with a single candidate list.
_SHARDS_PER_BATCH = 6
# Batch sizes for documents and score bounds, chosen so that the working set fits in the CPU cache.
_TILE_DOCS, _BOUND_CELLS = 1024, 1 << 17
_MIN_SCORED_DOCS = 16
_CACHE_LINE = 64

# Terms found in more than 1 / _COMMON_TERM_DIVISOR of a tile's documents are common and stored densely.
_COMMON_TERM_DIVISOR = 128
_MIN_LEVELS = 1024
_SKETCH_SIZE = 256
_GROUP_DOCS = 512
_MOST_GROUPS = 32
_GROUPING_STEPS = 4

# Term counts are stored in one byte. Counts that saturate it are also stored in full in ``large_counts``.
_COUNT_TYPE, _LARGE_COUNT = np.dtype("<u4"), 255
_POSTING_COLUMNS = ("terms", "counts", "large_counts")
_POOL_SCHEMA = "row_no long, n_tokens long, unplaced long, query binary, terms binary, counts binary, large_counts binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, score double, ids binary"
_ASSIGNMENT_COLUMNS = ["row_no", "unplaced", "length", "sequence", "offset", "score"]

_Ranking = tuple[np.ndarray, np.ndarray]


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    *,
    query_terms: int = 24,
    shard_tokens: int = 1 << 21,
    pass_neighbours: int = 1 << 20,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``window`` token ids.

    Each sequence starts with a seed document. Its ``query_terms`` highest-weighted terms are used to rank
    all documents with unplaced tokens, which are appended in descending score order. The document that
    overflows the window is split. Its remainder seeds the next sequence if the current pass has a ranking
    for it; otherwise it stays a candidate and is among the first seeds of the next pass. Only the final
    sequence can be shorter than ``window``.

    ``shard_tokens`` limits the entries per index shard, and the number of sequences that share the upper
    32 bits of their id. ``pass_neighbours`` limits the total size of a pass's rankings, which are all that
    is collected to the driver.

    Score ties go to the smaller id, and the unsplit seeds of a pass are processed in ascending id order.
    A null or empty text yields only the end id. Every row is packed, including rows with duplicate ids.
    See the package docstring for other edge cases.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
        ids, its ``sequence_id`` and ``offset`` in that sequence, its BM25 ``score`` against the seed
        (0 for the seed itself), and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    if window < 1:
        raise ValueError("a sequence holds at least one token")
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path, end_id)
    encoded_df = _tokenize_documents(docs, vocabulary)
    search = _NeighbourSearch(
        vocabulary.id_type,
        _corpus_statistics(encoded_df, vocabulary),
        query_terms,
        shard_tokens,
    )
    with scratch_scope() as scope:
        pool_df = stage(search.formulate(encoded_df))
        addresses_df = stage(pool_df.select("row_no", "address"))
        pass_dfs = _assign_in_passes(pool_df, search, window, pass_neighbours, scope)
        if not pass_dfs:
            return spark.createDataFrame([], _PIECE_SCHEMA)
        assignments_expr = f"sort_array(collect_list(struct({', '.join(_ASSIGNMENT_COLUMNS[1:])})) FILTER (WHERE address IS NULL), false)"
        combined_df = union_by_name([*pass_dfs, addresses_df], fill=True)
        assignments_df = scope.keep(
            aggregate_by(
                combined_df, ["row_no"], address="max(address)", claims=assignments_expr
            ).drop("row_no")
        )
    split_documents = partial(
        _split_into_pieces, vocabulary.id_type, max(shard_tokens // window, 1)
    )
    # Force a sort-merge join: assignments cover every document, so don't broadcast them, however small their files are.
    return (
        encoded_df.drop("text_hash", *_POSTING_COLUMNS)
        .join(assignments_df.hint("merge"), "address")
        .mapInArrow(split_documents, _PIECE_SCHEMA)
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """The inverse document frequency of every term and the mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_frequencies: np.ndarray, documents: int, tokens: int
    ) -> "CorpusStatistics":
        """Build the statistics from per-term document frequencies and corpus totals."""
        return cls(
            np.log1p((documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5)),
            tokens / max(documents, 1),
        )

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return, for each document length, the term frequency at which a term reaches half its maximum weight."""
        return K1 * (1 - B + B * lengths / self.mean_length)


def _bm25_weights(
    idf: np.ndarray, counts: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Compute each term's contribution to the BM25 score from its term frequency."""
    return idf * counts * (K1 + 1) / (counts + damping)


class Bm25Index:
    """An inverted index over the documents in ``ids``, delimited by ``offsets``, built one tile at a time.

    If ``counts`` is given, ``ids`` holds each document's sorted distinct terms and ``counts`` their frequencies.

    A *level* is a term weight quantized by rounding up. A document's *bound* is the sum of its levels for the
    query terms, which overestimates its score by at most one quantization step per term.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        statistics: CorpusStatistics,
        counts: np.ndarray | None = None,
    ):
        terms, counts, offsets = (
            _count_terms(ids, offsets) if counts is None else (ids, counts, offsets)
        )
        self.size = len(offsets) - 1
        self._statistics = statistics
        self._terms = terms
        self._counts = counts
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._lengths = np.zeros(self.size, np.int64)
        self._sketches = np.zeros((self.size, _SKETCH_SIZE), bool)
        for chunk in slice_by_size(self._sizes, _SCORE_CELLS):
            sizes = self._sizes[chunk]
            entries = slice(offsets[chunk.start], offsets[chunk.stop])
            self._lengths[chunk] = np.diff(
                lengths_to_offsets(counts[entries])[lengths_to_offsets(sizes)]
            )
            row_starts = np.repeat(np.arange(len(sizes)) * _SKETCH_SIZE, sizes)
            self._sketches[chunk].ravel()[
                row_starts + (terms[entries] & (_SKETCH_SIZE - 1))
            ] = True

    def shortlist(
        self, queries: np.ndarray, min_scores: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query indices and candidate documents that may rank in the top ``depth`` and reach ``min_scores``.

        If many documents tie, candidates are yielded in several batches, each sorted by query index.
        """
        width = max(queries.shape[1], 1)
        max_level = max(np.iinfo(np.uint16).max // width, _MIN_LEVELS)
        step = self._statistics.idf.max() * (K1 + 1) / (max_level - 1)
        min_bounds = (min_scores / step).astype(np.min_scalar_type(max_level * width))
        candidates = _TopKCandidates(
            min_bounds, depth, width, self.size, max_level * width
        )
        for docs in self._tilings():
            terms, weights, offsets = self._postings(docs)
            tile = _IndexTile(
                terms,
                (weights / step).astype(min_bounds.dtype) + 1,
                offsets,
                len(self._statistics.idf),
            )
            for query_indices, bounds in tile.bounds(queries, candidates.needed):
                candidates.offer(query_indices, docs, bounds)
                if candidates.is_crowded():
                    yield candidates.drain()
        yield candidates.drain()

    def score_pairs(
        self, queries: np.ndarray, query_indices: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each document in ``docs`` for the corresponding query in ``query_indices``."""
        is_query_term = np.zeros(len(self._statistics.idf) + 1, bool)
        is_query_term[queries] = True
        columns, num_columns = _index_selected_terms(is_query_term)
        query_columns = columns.take(queries)
        batch_size = max(_SCORE_CELLS // num_columns, _MIN_SCORED_DOCS)
        pairs_by_doc = np.argsort(
            docs.astype(np.min_scalar_type(self.size)), kind="stable"
        )
        pair_counts = np.bincount(docs, minlength=self.size)
        unique_docs = np.flatnonzero(pair_counts)
        pair_offsets = lengths_to_offsets(pair_counts)
        scores = np.zeros(len(docs))
        weight_table = np.zeros(batch_size * num_columns)
        for start in range(0, len(unique_docs), batch_size):
            batch_docs = unique_docs[start : start + batch_size]
            terms, weights, offsets = self._postings(batch_docs)
            pairs = pairs_by_doc[
                pair_offsets[batch_docs[0]] : pair_offsets[batch_docs[-1] + 1]
            ]
            row_starts = np.arange(len(batch_docs)) * num_columns
            filled_cells = np.repeat(row_starts, np.diff(offsets)) + columns.take(terms)
            weight_table[filled_cells] = weights
            num_chunks = num_partitions_for(len(pairs) * queries.shape[1], _SCORE_CELLS)
            for chunk, chunk_row_starts in zip(
                np.array_split(pairs, num_chunks),
                np.array_split(
                    np.repeat(row_starts, pair_counts[batch_docs]), num_chunks
                ),
            ):
                cells = np.add(
                    query_columns.take(query_indices.take(chunk), axis=0).T,
                    chunk_row_starts,
                    order="C",
                )
                # Sum term by term so that a document's score is bit-identical in any shard.
                scores[chunk] = sum(weight_table.take(cells))
            weight_table[filled_cells] = 0
        return scores

    def scores(self, seed: int, query_terms: int) -> np.ndarray:
        """Score every document against the seed's highest-weighted terms."""
        query = _top_weighted_terms(*self._postings(np.array([seed])), query_terms)
        return self.score_pairs(
            query, np.zeros(self.size, np.intp), np.arange(self.size)
        )

    def _postings(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms of ``docs``, their BM25 weights, and each document's offset into both arrays."""
        sizes = self._sizes[docs]
        entries = concat_ranges(self._starts[docs], sizes)
        terms = self._terms.take(entries).astype(np.intp)
        counts = self._counts.take(entries).astype(float)
        damping = np.repeat(self._statistics.damping(self._lengths[docs]), sizes)
        return (
            terms,
            _bm25_weights(self._statistics.idf.take(terms), counts, damping),
            lengths_to_offsets(sizes),
        )

    def _tilings(self) -> Iterator[np.ndarray]:
        """Yield the document indices of each tile. Order and grouping affect only performance.

        Long documents dominate the rankings, so searching them first lets most of the others be pruned.
        """
        boundaries = _TILE_DOCS * 3 ** np.arange(self.size.bit_length())
        for length_bucket in np.split(
            np.argsort(-self._lengths), boundaries[boundaries < self.size]
        ):
            for cluster in self._groups(length_bucket):
                yield from np.array_split(
                    cluster, num_partitions_for(len(cluster), _TILE_DOCS)
                )

    def _groups(self, docs: np.ndarray) -> list[np.ndarray]:
        """Cluster documents with similar terms, such as those in one language, using k-means on their term sketches."""
        if len(docs) <= _TILE_DOCS:
            return [docs]
        sample = self._sketches[docs[:: len(docs) // _TILE_DOCS]].astype(np.float32)
        sample -= sample.mean(axis=1, keepdims=True)
        centroids = sample[
            :: len(sample)
            // min(num_partitions_for(len(docs), _GROUP_DOCS), _MOST_GROUPS)
        ]
        for _ in range(_GROUPING_STEPS):
            labels = _nearest_centroids(sample, centroids)
            centroids = (np.unique(labels)[:, None] == labels).astype(
                np.float32
            ) @ sample
        chunks = np.array_split(docs, num_partitions_for(len(docs), _TILE_DOCS))
        labels = np.concatenate(
            [
                _nearest_centroids(self._sketches[chunk].astype(np.float32), centroids)
                for chunk in chunks
            ]
        )
        return [docs[labels == label] for label in np.unique(labels)]


class _IndexTile:
    """Quantized weights for a tile of documents: a dense matrix for common terms and posting lists for rare ones."""

    def __init__(
        self,
        terms: np.ndarray,
        levels: np.ndarray,
        offsets: np.ndarray,
        vocabulary_size: int,
    ):
        num_docs = len(offsets) - 1
        doc_positions = np.repeat(np.arange(num_docs), np.diff(offsets))
        # The extra last slot is for the query padding term, -1.
        doc_frequencies = np.bincount(terms, minlength=vocabulary_size + 1)
        self._maxima = np.zeros(len(doc_frequencies), levels.dtype)
        np.maximum.at(self._maxima, terms, levels)

        is_common = doc_frequencies * _COMMON_TERM_DIVISOR > num_docs
        self._rows, num_rows = _index_selected_terms(is_common)
        rows = self._rows.take(terms)
        self._levels = _aligned_zeros(num_rows, num_docs, levels.dtype)
        self._levels.ravel()[
            rows.astype(np.intp) * self._levels.shape[1] + doc_positions
        ] = levels
        self._levels[0] = 0

        rare_entries = _sparse_flatnonzero(rows == 0)
        rare_entries = rare_entries[np.argsort(terms[rare_entries])]
        self._listed_places = doc_positions[rare_entries]
        self._listed_levels = levels[rare_entries]
        self._list_lengths = np.where(is_common, 0, doc_frequencies)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def bounds(
        self, queries: np.ndarray, needed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and score bounds, skipping queries that can't reach ``needed`` in this tile.

        Each query gets one zero-padded row of bounds. The buffer is reused, so the next batch overwrites it.
        """
        active_queries = np.flatnonzero(
            np.einsum("ij->i", self._maxima.take(queries)) >= needed
        )
        rows = self._rows.take(queries.take(active_queries, axis=0))
        rows.sort()
        # Batch queries with similar numbers of common terms, so that few all-zero rows are added.
        common_counts = np.count_nonzero(rows, axis=1)
        order = np.argsort(common_counts)
        width = self._levels.shape[1]
        batch_size = num_partitions_for(_BOUND_CELLS, width)
        bounds_buffer, levels_buffer = (
            _aligned_zeros(batch_size, width, self._levels.dtype) for _ in range(2)
        )
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            query_indices = active_queries.take(batch)
            bounds = bounds_buffer[: len(batch)]
            levels = levels_buffer[: len(batch)]
            bounds.fill(0)
            for term_rows in (
                rows.take(batch, axis=0)
                .T[::-1][: common_counts[batch[-1]]]
                .astype(np.intp, order="C")
            ):
                bounds += self._levels.take(term_rows, axis=0, out=levels, mode="clip")
            terms = queries.take(query_indices, axis=0).ravel()
            rare_positions = np.flatnonzero(self._list_lengths.take(terms) > 0)
            lengths = self._list_lengths[terms[rare_positions]]
            rare_entries = concat_ranges(
                self._list_starts[terms[rare_positions]], lengths
            )
            cells = np.repeat(
                rare_positions // queries.shape[1] * width, lengths
            ) + self._listed_places.take(rare_entries)
            np.add.at(bounds.ravel(), cells, self._listed_levels.take(rare_entries))
            yield query_indices, bounds


class _TopKCandidates:
    """Query-document pairs whose bound is within ``slack`` of the query's top ``depth`` bounds so far.

    Each pair is bit-packed into one integer that sorts by query and then by bound.

    Attributes:
        needed: The current minimum bound for a candidate of each query.
    """

    def __init__(
        self, needed: np.ndarray, depth: int, slack: int, documents: int, max_bound: int
    ):
        self.needed = needed
        self._depth = depth
        self._slack = slack
        self._bound_shift = documents.bit_length()
        self._query_shift = self._bound_shift + max_bound.bit_length()
        self._kept = np.zeros(0, np.int64)
        self._offered = []
        self._offers = 0

    def offer(
        self, query_indices: np.ndarray, docs: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Add the qualifying candidates from one batch of :meth:`_IndexTile.bounds`."""
        if not self.needed[query_indices].all():
            self._raise(query_indices, _top_k_lower_bound(bounds, self._depth))
        cells = _sparse_flatnonzero(bounds >= self.needed[query_indices, None])
        rows = cells // bounds.shape[1]
        doc_positions = cells - rows * bounds.shape[1]
        pairs = (query_indices << self._query_shift).take(rows) | bounds.take(
            cells
        ).astype(np.int64) << self._bound_shift
        self._offered.append(
            (pairs | docs.take(doc_positions, mode="clip"))[doc_positions < len(docs)]
        )
        self._offers += len(pairs)
        if 2 * self._offers > len(self.needed) * self._depth:
            self._thin()

    def is_crowded(self) -> bool:
        """Return whether so many bounds are nearly tied that further pruning requires exact scores."""
        return 2 * len(self._kept) > 3 * len(self.needed) * self._depth + _SCORE_CELLS

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove all candidates and return their query and document indices, sorted by query."""
        self._thin()
        pairs, self._kept = self._kept, np.zeros(0, np.int64)
        return pairs >> self._query_shift, pairs & ((1 << self._bound_shift) - 1)

    def _thin(self) -> None:
        self._kept = pairs = np.concatenate([self._kept, *self._offered])
        self._offered, self._offers = [], 0
        pairs.sort()
        query_prefixes = np.arange(len(self.needed) + 1) << self._query_shift
        offsets = np.searchsorted(pairs, query_prefixes)
        full_queries = np.flatnonzero(np.diff(offsets) >= self._depth)
        self._raise(
            full_queries,
            (
                pairs[offsets[full_queries + 1] - self._depth]
                - query_prefixes[full_queries]
            )
            >> self._bound_shift,
        )
        starts = np.searchsorted(
            pairs,
            query_prefixes[:-1] | self.needed.astype(np.int64) << self._bound_shift,
        )
        self._kept = pairs.take(concat_ranges(starts, offsets[1:] - starts))

    def _raise(self, query_indices: np.ndarray, top_k_bounds: np.ndarray) -> None:
        self.needed[query_indices] = np.maximum(
            self.needed[query_indices], top_k_bounds - self._slack
        )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by cosine similarity."""
    return (
        points @ centroids.T / np.maximum(np.linalg.norm(centroids, axis=1), 1)
    ).argmax(axis=1)


def _index_selected_terms(is_selected: np.ndarray) -> tuple[np.ndarray, int]:
    """Map selected terms to indices from 1 and all others to 0. Return the mapping and the index count, including 0."""
    return (
        np.cumsum(is_selected, dtype=np.int32) * is_selected,
        np.count_nonzero(is_selected) + 1,
    )


def _aligned_zeros(rows: int, columns: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a zero matrix whose rows are padded and aligned to cache lines for faster addition."""
    row_bytes = num_partitions_for(columns * dtype.itemsize, _CACHE_LINE) * _CACHE_LINE
    buffer = np.zeros(rows * row_bytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][: rows * row_bytes]
        .view(dtype)
        .reshape(rows, -1)
    )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse boolean mask, scanning eight elements at a time."""
    packed = np.packbits(mask.ravel())
    nonzero_bytes = np.flatnonzero(packed != 0)
    set_bits = np.flatnonzero(np.unpackbits(packed.take(nonzero_bytes)).view(bool))
    return nonzero_bytes.take(set_bits >> 3) * 8 + (set_bits & 7)


@dataclass(frozen=True)
class _Rankings:
    """The top-k documents for a batch of queries, one row per query.

    Attributes:
        keys: ``-score + row_no * 1j``. Complex numbers sort by real and then by imaginary part, so
            the lowest key is the best document and ``row_no`` breaks ties. Empty slots are infinite.
        unplaced: The number of unplaced tokens in each ranked document.
    """

    keys: np.ndarray
    unplaced: np.ndarray

    @classmethod
    def vacant(cls, num_queries: int, depth: int) -> "_Rankings":
        return cls(
            np.full((num_queries, depth), np.inf, complex),
            np.zeros((num_queries, depth), np.int64),
        )

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> "_Rankings":
        depth = row["depth"][0].as_py()
        keys, unplaced = (
            np.frombuffer(row[name][0].as_buffer(), np.uint8)
            for name in ("keys", "unplaced")
        )
        return cls(
            keys.view(complex).reshape(-1, depth),
            unplaced.view(np.int64).reshape(-1, depth),
        )

    def __getitem__(self, query_slice: slice) -> "_Rankings":
        return _Rankings(self.keys[query_slice], self.unplaced[query_slice])

    def as_row(self, first_query: int) -> dict[str, list]:
        keys = self.keys.tobytes()
        unplaced = self.unplaced.tobytes()
        return {
            "first_query": [first_query],
            "depth": [self.keys.shape[1]],
            "keys": [keys],
            "unplaced": [unplaced],
        }

    def leading(self, share: int) -> "_Rankings":
        """Return the top ``share`` results in descending score order, including ties at the cutoff."""
        order = np.arange(len(self.keys))[:, None], np.argsort(self.keys)
        keys = self.keys[order]
        unplaced = self.unplaced[order]
        ties = (keys.real[:, share:] == keys.real[:, share - 1, None]) & np.isfinite(
            keys.real[:, share:]
        )
        width = share + np.count_nonzero(ties.any(axis=0))
        return _Rankings(keys[:, :width], unplaced[:, :width])

    def search(
        self,
        index: Bm25Index,
        queries: np.ndarray,
        row_nos: np.ndarray,
        unplaced: np.ndarray,
        share: int | None = None,
    ) -> None:
        """Search ``index`` and update the rankings in place. Documents scoring below the top ``share`` may be missed."""
        depth = self.keys.shape[1]
        share = share or depth
        min_scores = np.maximum(
            -np.partition(self.keys.real, share - 1)[:, share - 1], 0
        )
        for query_indices, docs in index.shortlist(queries, min_scores, share):
            scores = index.score_pairs(queries, query_indices, docs)
            for chunk in slice_by_size(np.full(len(queries), depth), _MERGE_CELLS):
                pairs = slice(
                    *np.searchsorted(query_indices, [chunk.start, chunk.stop])
                )
                keys = row_nos[docs[pairs]] * 1j - scores[pairs]
                self[chunk]._admit(
                    query_indices[pairs] - chunk.start, keys, unplaced[docs[pairs]]
                )

    def _admit(
        self, query_indices: np.ndarray, keys: np.ndarray, unplaced: np.ndarray
    ) -> None:
        """Merge in candidates, which must be sorted by query. Each row keeps its worst result in the last column."""
        (num_queries, depth), cutoff_keys = self.keys.shape, self.keys[:, -1].copy()
        starts, counts = find_runs(query_indices)
        # Prune queries with many candidates first, since they would widen the rows of all other queries.
        for start, count in zip(starts[counts > 2 * depth], counts[counts > 2 * depth]):
            cutoff_key = np.partition(keys[start : start + count], depth)[depth]
            cutoff_keys[query_indices[start]] = np.minimum(
                cutoff_keys[query_indices[start]], cutoff_key
            )
        accepted = np.flatnonzero(keys < cutoff_keys[query_indices])
        if not len(accepted):
            return
        query_indices = query_indices[accepted]
        counts = np.bincount(query_indices, minlength=num_queries)
        columns = concat_ranges(np.full(num_queries, depth), counts)
        combined = self.vacant(num_queries, depth + counts.max())
        combined.keys[:, :depth], combined.keys[query_indices, columns] = (
            self.keys,
            keys[accepted],
        )
        combined.unplaced[:, :depth], combined.unplaced[query_indices, columns] = (
            self.unplaced,
            unplaced[accepted],
        )
        top_k = (
            np.argpartition(combined.keys, depth - 1)[:, :depth]
            + np.arange(num_queries)[:, None] * combined.keys.shape[1]
        )
        self.keys[:], self.unplaced[:] = combined.keys.take(
            top_k
        ), combined.unplaced.take(top_k)


def _top_k_lower_bound(bounds: np.ndarray, count: int) -> np.ndarray:
    """Return a lower bound on each row's top ``count`` values, or 0 if it has fewer. Uses group maxima for speed."""
    num_rows, num_columns = bounds.shape
    if num_columns < count:
        return np.zeros(num_rows, np.int64)
    group_size = max(num_columns // (8 * count), 1)
    maxima = (
        bounds[:, : num_columns - num_columns % group_size]
        .reshape(num_rows, group_size, -1)
        .max(axis=1)
    )
    return np.partition(maxima.astype(np.int64), -count)[:, -count]


@dataclass(frozen=True)
class _DocumentPool:
    """The documents that have unplaced tokens.

    Attributes:
        stored: A snapshot of their ``_POOL_SCHEMA`` rows from an earlier pass.
        changes: Updates since the snapshot, as a two-row array: sorted ``row_no`` values and unplaced token counts.
    """

    stored: DataFrame
    changes: Broadcast[np.ndarray]

    def read(self, *extra_columns: str) -> DataFrame:
        """Return ``row_no``, the current ``unplaced`` and ``extra_columns``, coalesced to one partition per core."""
        df = self._columns(extra_columns)
        return df.mapInArrow(partial(_apply_changes, self.changes), df.schema)

    def scan(self, func: Callable, schema: str, *extra_columns: str) -> DataFrame:
        """Apply ``func`` to the batches of each partition of :meth:`read`, in the same Python worker."""
        apply_changes = partial(_apply_changes, self.changes)
        return self._columns(extra_columns).mapInArrow(
            lambda batches: func(apply_changes(batches)), schema
        )

    def tasks(self) -> int:
        """Return the number of partitions that :meth:`scan` processes."""
        return self._columns(()).rdd.getNumPartitions()

    def whole_between(self, low: int, high: int) -> dict[int, int]:
        """Return token counts of the fully unassigned documents in a ``row_no`` range. Files outside it are skipped."""
        range_df = self.stored.filter(
            f"row_no BETWEEN {low} AND {high} AND unplaced = n_tokens"
        )
        row_nos, unplaced = (
            column.to_numpy()
            for column in range_df.select("row_no", "unplaced").toArrow().columns
        )
        is_unassigned = ~np.isin(row_nos, self.changes.value[0])
        return dict(
            zip(row_nos[is_unassigned].tolist(), unplaced[is_unassigned].tolist())
        )

    def queries_of(self, row_nos: pa.Array) -> pa.ChunkedArray:
        """Look up ``query`` for a small set of documents, in the order of ``row_nos``."""
        lookup_df = F.broadcast(
            self.stored.sparkSession.createDataFrame(pa.table({"wanted": row_nos}))
        )
        matches = (
            self._columns(["query"]).filter(F.col("row_no").isin(lookup_df)).toArrow()
        )
        return matches["query"].take(pc.index_in(row_nos, matches["row_no"]))

    def _columns(self, extra_columns: Iterable[str]) -> DataFrame:
        num_cores = self.stored.sparkSession.sparkContext.defaultParallelism
        return self.stored.select("row_no", "unplaced", *extra_columns).coalesce(
            num_cores
        )


@contextmanager
def _open_pool(stored: DataFrame, changes: np.ndarray) -> Iterator[_DocumentPool]:
    broadcast_changes = stored.sparkSession.sparkContext.broadcast(changes)
    try:
        yield _DocumentPool(stored, broadcast_changes)
    finally:
        broadcast_changes.destroy()


def _apply_changes(
    changes: Broadcast[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    changed_row_nos, new_unplaced = changes.value
    for batch in batches:
        row_nos = batch["row_no"].to_numpy()
        positions = np.searchsorted(changed_row_nos, row_nos)
        unplaced = np.where(
            changed_row_nos[positions] == row_nos,
            new_unplaced[positions],
            batch["unplaced"].to_numpy(),
        )
        if unplaced.any():
            yield batch.set_column(1, batch.schema.field(1), pa.array(unplaced)).filter(
                unplaced > 0
            )


class _SeedQueue:
    """A queue of upcoming seed documents and their unplaced token counts.

    Unsplit documents are enqueued once, in descending id order, about ``block`` at a time. Score ties go to
    the smallest ids, so duplicate seeds don't consume each other. Each seed leaves at most one remainder of a
    split document, so the number of remainders never exceeds the number of seeds a pass has had.
    """

    def __init__(self, stored: DataFrame, block: int):
        blocks_df = aggregate_by(
            stored,
            [f"row_no DIV {block}"],
            low="min(row_no)",
            high="max(row_no)",
            size="count(*)",
        )
        lows, highs, sizes = (
            blocks_df.select("low", "high", "size")
            .toArrow()
            .sort_by("low")
            .to_pydict()
            .values()
        )
        self._spans = [
            (lows[chunk.start], highs[chunk.stop - 1])
            for chunk in slice_by_size(sizes, block)
        ]
        self._rests: dict[int, int] = {}
        self._whole: dict[int, int] = {}

    def first(self, pool: _DocumentPool, count: int) -> pa.Table:
        """Return the next ``count`` seeds with their ``query``, starting with the remainders of split documents."""
        while len(self._rests) + len(self._whole) < count:
            self._whole.update(pool.whole_between(*self._spans.pop()))
        remainders = sorted(self._rests.items(), reverse=True)[:count]
        unsplit = sorted(self._whole.items(), reverse=True)[: count - len(remainders)]
        row_nos, unplaced = map(
            pa.array, zip(*reversed(remainders), *reversed(unsplit))
        )
        return pa.table(
            {"row_no": row_nos, "unplaced": unplaced, "query": pool.queries_of(row_nos)}
        )

    def deduct(self, claims: Iterable[tuple]) -> None:
        """Update the queue from a pass's ``_ASSIGNMENT_COLUMNS`` rows, given in assignment order."""
        for row_no, unplaced, length, *_ in claims:
            self._whole.pop(row_no, None)
            self._rests.pop(row_no, None)
            if length < unplaced:
                self._rests[row_no] = unplaced - length


@dataclass
class _NeighbourSearch:
    id_type: np.dtype
    statistics: CorpusStatistics
    query_terms: int
    shard_tokens: int
    _neighbours_are_spread: bool = field(default=True, init=False)

    def formulate(self, encoded_df: DataFrame) -> DataFrame:
        """Build each document's ``_POOL_SCHEMA`` row, including its seed ``query``, plus its ``address``.

        ``row_no`` increases with the document id. Duplicate rows stay spread across partitions as in the input.
        """
        sorted_df = encoded_df.drop("ids").orderBy("doc_id", "text_hash", "address")
        numbered_df = sorted_df.selectExpr(
            "monotonically_increasing_id() AS row_no",
            "n_tokens",
            *_POSTING_COLUMNS,
            "address",
        )
        return numbered_df.mapInArrow(self._formulate, f"{_POOL_SCHEMA}, address long")

    def rank(
        self, pool: _DocumentPool, queries: np.ndarray, depth: int
    ) -> list[_Ranking]:
        """Return ``keys`` and ``unplaced`` for each query's top ``depth`` documents in the pool, best first.

        Each task retrieves only its likely share of the results. Queries whose results may be incomplete are retried
        at full depth. If many need a retry, as when related documents are co-located, the per-task limit is disabled.
        """
        share = (
            _likely_share(depth, pool.tasks()) if self._neighbours_are_spread else depth
        )
        rankings, is_complete = self._rank_by_shares(pool, queries, depth, share)
        if len(retry_indices := np.flatnonzero(~is_complete)):
            self._neighbours_are_spread = len(retry_indices) * _MANY_ONE_IN <= len(
                queries
            )
            for query_index, ranking in zip(
                retry_indices,
                self._rank_by_shares(pool, queries[retry_indices], depth, depth)[0],
            ):
                rankings[query_index] = ranking
        return rankings

    def _rank_by_shares(
        self, pool: _DocumentPool, queries: np.ndarray, depth: int, share: int
    ) -> tuple[list[_Ranking], np.ndarray]:
        """Merge each task's top ``share`` results. Return the rankings and whether each is guaranteed complete."""
        broadcast_queries = pool.stored.sparkSession.sparkContext.broadcast(queries)
        schema = "first_query long, depth long, keys binary, unplaced binary"
        task_results = pool.scan(
            partial(self._scan, broadcast_queries, depth, share),
            schema,
            *_POSTING_COLUMNS,
        ).groupBy("first_query")
        merged_df = stage(
            task_results.applyInArrow(
                lambda rows: _merge_rankings(rows, share, depth),
                f"{schema}, is_whole binary",
            )
        )
        broadcast_queries.destroy()
        # Use zero-copy row slices, since sorting and concatenating the table would keep three copies in memory.
        rows = [
            batch.slice(i, 1)
            for batch in merged_df.toArrow().to_batches()
            for i in range(len(batch))
        ]
        rows.sort(key=lambda row: row["first_query"][0].as_py())
        chunks = map(_Rankings.read, rows)
        is_complete = np.concatenate(
            [flat_bytes(row["is_whole"])[0].view(bool) for row in rows]
        )
        return [
            ranking for chunk in chunks for ranking in zip(chunk.keys, chunk.unplaced)
        ], is_complete

    def _postings(
        self, rows: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (terms, offsets), (small_counts, _), (large_counts, _) = (
            flat_bytes(rows[name]) for name in _POSTING_COLUMNS
        )
        large_counts = large_counts.view(_COUNT_TYPE)
        counts = small_counts.astype(np.min_scalar_type(large_counts.max(initial=0)))
        counts[small_counts == _LARGE_COUNT] = large_counts
        return terms.view(self.id_type), counts, offsets // self.id_type.itemsize

    def _shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Regroup a task's documents into full shards, regardless of the input batch size."""
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            entry_counts = (
                pc.binary_length(rows["terms"]).to_numpy() // self.id_type.itemsize
            )
            *full_shards, last_shard = slice_by_size(
                entry_counts + _DOCUMENT_WEIGHT, self.shard_tokens
            )
            yield from (rows[shard] for shard in full_shards)
            pending_batches = rows[last_shard].to_batches()
        if pending_batches:
            yield pa.Table.from_batches(pending_batches)

    def _formulate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "counts"):
            terms, counts, offsets = self._postings(batch)
            damping = np.repeat(
                self.statistics.damping(batch["n_tokens"].to_numpy()), np.diff(offsets)
            )
            weights = _bm25_weights(self.statistics.idf[terms], counts, damping)
            queries = _top_weighted_terms(terms, weights, offsets, self.query_terms)
            query_column = binary_column(
                queries.ravel(), np.arange(len(batch) + 1) * self.query_terms
            )
            yield batch.add_column(2, "unplaced", batch["n_tokens"]).add_column(
                3, "query", query_column
            )

    def _scan(
        self,
        broadcast_queries: Broadcast[np.ndarray],
        depth: int,
        share: int,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run all queries against a task's shards, a few shards at a time."""
        queries = broadcast_queries.value
        rankings = _Rankings.vacant(len(queries), depth)
        shard_batches = map(
            pa.concat_tables, batched(self._shards(batches), _SHARDS_PER_BATCH)
        )
        for rows in map(pa.Table.combine_chunks, shard_batches):
            terms, counts, offsets = self._postings(rows)
            index = Bm25Index(terms, offsets, self.statistics, counts)
            rankings.search(
                index,
                queries,
                rows["row_no"].to_numpy(),
                rows["unplaced"].to_numpy(),
                share,
            )
        for chunk in slice_by_size(np.full(len(queries), depth), _MERGE_CELLS):
            yield pa.record_batch(rankings[chunk].leading(share).as_row(chunk.start))


def _likely_share(depth: int, num_tasks: int) -> int:
    """Estimate a rarely exceeded limit on one task's share of the top ``depth``, assuming evenly distributed documents."""
    mean = depth / max(num_tasks, 1)
    return min(int(mean + _SHARE_MARGIN * (mean**0.5 + 1)), depth)


def _merge_rankings(rows: pa.Table, share: int, depth: int) -> pa.Table:
    """Merge per-task rankings for the same queries. Any document a task missed scores below its top ``share``."""
    task_rankings = [_Rankings.read(rows.slice(i, 1)) for i in range(len(rows))]
    padded = [
        *task_rankings,
        _Rankings.vacant(
            len(task_rankings[0].keys), max(depth - share * len(task_rankings), 0)
        ),
    ]
    keys = np.hstack([part.keys for part in padded])
    unplaced = np.hstack([part.unplaced for part in padded])
    top_k = np.arange(len(keys))[:, None], np.argsort(keys, kind="stable")[:, :depth]
    merged = _Rankings(keys[top_k], unplaced[top_k])
    is_complete = np.all(
        [
            merged.keys.real[:, -1] <= part.keys.real[:, share - 1]
            for part in task_rankings
        ],
        axis=0,
    )
    return pa.table(
        merged.as_row(rows["first_query"][0].as_py())
        | {"is_whole": [is_complete.tobytes()]}
    )


def _assign_in_passes(
    stored: DataFrame,
    search: _NeighbourSearch,
    window: int,
    pass_neighbours: int,
    scope: ScratchScope,
) -> list[DataFrame]:
    """Run passes until all tokens in ``stored`` are placed, and return each pass's ``_ASSIGNMENT_COLUMNS`` rows.

    If most seeds are deferred, as in a group of duplicates, the next pass retrieves more results for fewer seeds.
    The pool snapshot is rewritten once half of it is placed or more than ``pass_neighbours`` documents have changed.
    """
    # End the changes with a sentinel above every row number, so that binary searches stay in bounds.
    no_changes = np.array([[np.iinfo(np.int64).max], [0]])
    changes = no_changes
    pool_size = snapshot_size = stored.count()
    queue = _SeedQueue(stored, max(pass_neighbours // _DEFAULT_DEPTH, 1))
    pass_dfs = []
    next_sequence = 0
    target_depth = _DEFAULT_DEPTH
    while pool_size:
        if 2 * pool_size <= snapshot_size or changes.shape[1] > pass_neighbours:
            with _open_pool(stored, changes) as pool:
                stored = stage(pool.read("n_tokens", "query", *_POSTING_COLUMNS))
            scope.discard(pool.stored)
            changes, snapshot_size = no_changes, pool_size
        num_seeds = min(max(pass_neighbours // target_depth, 1), pool_size)
        depth = min(max(pass_neighbours // num_seeds, target_depth), pool_size)
        with scratch_scope() as pass_scope, _open_pool(stored, changes) as pool:
            seeds = queue.first(pool, num_seeds)
            terms = (
                flat_bytes(seeds["query"])[0]
                .view(np.int64)
                .reshape(num_seeds, search.query_terms)
            )
            queries, query_indices = np.unique(terms, axis=0, return_inverse=True)
            packing_pass = _PackingPass(
                window, next_sequence, exhaustive=depth == pool_size
            )
            num_deferred = packing_pass.serve(
                seeds, query_indices.ravel(), search.rank(pool, queries, depth)
            )
            if packing_pass.claims:
                assignments = pa.table(
                    [pa.array(column) for column in zip(*packing_pass.claims)],
                    _ASSIGNMENT_COLUMNS,
                )
                pass_dfs.append(
                    pass_scope.keep(
                        stored.sparkSession.createDataFrame(assignments).coalesce(1)
                    )
                )
        queue.deduct(packing_pass.claims)
        changes = np.hstack([packing_pass.changes(), changes])
        changes = changes.take(np.unique(changes[0], return_index=True)[1], axis=1)
        pool_size = pool_size - packing_pass.finished()
        next_sequence = packing_pass.sequence
        if 2 * num_deferred > num_seeds:
            target_depth = min(4 * depth, max(pass_neighbours, window))
        elif not num_deferred:
            target_depth = max(target_depth // 2, _DEFAULT_DEPTH)
    return pass_dfs


class _PackingPass:
    """One pass of greedy packing, which fills each seed's sequence from its ranking.

    If the rankings are ``exhaustive``, reaching the end of one means that no unplaced tokens remain.
    """

    def __init__(self, window: int, first_sequence: int, exhaustive: bool):
        self._window = window
        self._exhaustive = exhaustive
        self._unplaced: dict[int, int] = {}
        self.sequence = first_sequence
        self.claims: list[tuple] = []

    def serve(
        self, seeds: pa.Table, query_indices: np.ndarray, rankings: list[_Ranking]
    ) -> int:
        """Process the seeds in order and return how many are deferred to a later pass."""
        query_by_seed = dict(zip(seeds["row_no"].to_pylist(), query_indices.tolist()))
        self._unplaced.update(zip(query_by_seed, seeds["unplaced"].to_pylist()))
        for seed in query_by_seed:
            while seed in query_by_seed and self._unplaced[seed]:
                seed = self._fill(seed, rankings[query_by_seed[seed]])
        return sum(self._unplaced[seed] > 0 for seed in query_by_seed)

    def finished(self) -> int:
        """Return the number of documents whose last token was placed in this pass."""
        return sum(not unplaced for unplaced in self._unplaced.values())

    def changes(self) -> np.ndarray:
        """Return a two-row array of ``row_no`` values and unplaced token counts for the seeds and assigned documents."""
        return np.array([list(self._unplaced), list(self._unplaced.values())], np.int64)

    def _fill(self, seed: int, ranking: _Ranking) -> int | None:
        """Fill one sequence and return its last document, or assign nothing and return None if the ranking is too short."""
        assignments, offset = [], 0
        for row_no, unplaced, score in self._offers(seed, ranking):
            length = min(unplaced, self._window - offset)
            assignments.append((row_no, unplaced, length, self.sequence, offset, score))
            offset += length
            if offset == self._window:
                break
        if offset < self._window and not self._exhaustive:
            return None
        self._unplaced.update(
            (row_no, unplaced - length) for row_no, unplaced, length, *_ in assignments
        )
        self.claims += assignments
        self.sequence += 1
        return assignments[-1][0]

    def _offers(self, seed: int, ranking: _Ranking) -> Iterator[tuple[int, int, float]]:
        yield seed, self._unplaced[seed], 0.0
        for key, initial_unplaced in zip(*ranking):
            row_no = int(key.imag)
            if row_no != seed and (
                unplaced := self._unplaced.get(row_no, int(initial_unplaced))
            ):
                yield row_no, unplaced, abs(float(key.real))


def _tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize and stage each row with a unique ``address``. Texts are shuffled only if there are too few input files."""
    texts_df = with_columns(select_texts(docs), text_hash="xxhash64(text)")
    if len(docs.inputFiles()) < docs.sparkSession.sparkContext.defaultParallelism:
        texts_df = texts_df.hint("rebalance")
    schema = "doc_id long, text_hash long, n_tokens long, ids binary, terms binary, counts binary, large_counts binary"
    encoded_df = texts_df.mapInArrow(partial(_tokenize, vocabulary), schema)
    return stage(with_columns(encoded_df, address="monotonically_increasing_id()"))


def _tokenize(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"])
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            np.diff(offsets),
            binary_column(ids, offsets),
        ]
        terms, counts, term_offsets = _count_terms(ids, offsets)
        small_counts = np.minimum(counts, _LARGE_COUNT).astype(np.uint8)
        large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
        columns += [
            binary_column(terms, term_offsets),
            binary_column(small_counts, term_offsets),
        ]
        columns += [
            binary_column(
                counts[large_indices], np.searchsorted(large_indices, term_offsets)
            )
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text_hash", "n_tokens", "ids", *_POSTING_COLUMNS]
        )


def _split_into_pieces(
    id_type: np.dtype, shard_sequences: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each document by the assignments in its ``claims`` column, which cover all of its token ids in order."""
    for batch in split_batches(batches, "ids"):
        ids = flat_bytes(batch["ids"])[0].view(id_type)
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["claims"].value_lengths().to_numpy()
        )
        unplaced, lengths, sequences, sequence_offsets, scores = (
            column.to_numpy() for column in batch["claims"].flatten().flatten()
        )
        doc_lengths = batch["n_tokens"].to_numpy()[doc_indices]
        shard_ids, local_ids = np.divmod(sequences, shard_sequences)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": doc_lengths - unplaced,
                "length": lengths,
                "doc_tokens": doc_lengths,
                "sequence_id": (shard_ids << _SEQUENCE_BITS) + local_ids,
                "offset": sequence_offsets,
                "score": scores,
                "ids": binary_column(ids.astype("<u4"), lengths_to_offsets(lengths)),
            }
        )


def _count_terms(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's sorted distinct terms, their frequencies, and the document offsets into both arrays."""
    id_bits = 8 * ids.itemsize
    docs = np.arange(
        len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << id_bits)
    )
    keys = np.repeat(docs << id_bits, np.diff(offsets)) | ids
    keys.sort()
    starts, counts = find_runs(keys)
    return (
        keys[starts].astype(ids.dtype),
        counts.astype(_COUNT_TYPE),
        np.searchsorted(starts, offsets),
    )


def _top_weighted_terms(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return one row per document with its ``count`` highest-weighted terms, padded with -1, which matches nothing."""
    queries = np.full((len(offsets) - 1, count), -1, np.int64)
    for query, (start, end) in zip(queries, pairwise(offsets.tolist())):
        doc_terms = terms[start:end]
        if len(doc_terms) > count:
            doc_terms = doc_terms[(-weights[start:end]).argsort(kind="stable")[:count]]
        query[: len(doc_terms)] = doc_terms
    return queries


def _corpus_statistics(
    encoded_df: DataFrame, vocabulary: Vocabulary
) -> CorpusStatistics:
    """Compute corpus-wide BM25 statistics. At most one row per vocabulary id is collected to the driver."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocabulary.size, np.int64)
        for batch in split_batches(batches, "terms"):
            terms = flat_bytes(batch["terms"])[0].view(vocabulary.id_type)
            doc_counts += np.bincount(terms, minlength=vocabulary.size)
        yield pa.record_batch(
            [np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]],
            ["term", "documents"],
        )

    partial_counts_df = encoded_df.select("terms").mapInArrow(
        count_doc_frequencies, "term long, documents long"
    )
    term_stats = aggregate_by(
        partial_counts_df, ["term"], documents="sum(documents)"
    ).toArrow()
    doc_frequencies = np.zeros(vocabulary.size)
    doc_frequencies[term_stats["term"].to_numpy()] = term_stats["documents"].to_numpy()
    totals = aggregate_by(
        encoded_df, documents="count(*)", tokens="coalesce(sum(n_tokens), 0)"
    ).first()
    return CorpusStatistics.of(doc_frequencies, *totals)
