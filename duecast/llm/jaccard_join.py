"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Two sets can only reach a similarity of t if, under any given ordering of all shingles, their first
``n - ceil(t * n) + 1`` shingles overlap. Each ordering sorts rarer shingles first and breaks ties
with its own hash. Prefixes from the first ordering assign documents to buckets; a candidate pair is
verified only if its prefixes overlap under every ordering.

Candidate pairs are never materialised as rows. Exact duplicates are reduced to one representative.
Each bucket's most typical member (the pivot) is then compared with the others, which links a typical
cluster of near-duplicates in linear time. Members that remain unconnected are compared in tiles of
bounded size, and each tile emits only enough edges to span its connected components.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_hexdigest

from duecast.functions.expressions import with_columns, union_by_name, aggregate_by
from duecast.llm.arrays import lengths_to_offsets, find_runs, mix64, window_hashes
from duecast.llm.blocks import Block, Blocks
from duecast.llm.components import EDGE_SCHEMA, local_components, connected_components
from duecast.llm.corpus import stage
from duecast.llm.count_min import CountMin
from duecast.llm.words import BYTES_PER_WORD, Words
from duecast.operators.joins import join_lookup
from duecast.storage.scratch import scratch_scope

_PROFILE_SCHEMA = "doc_id long, n_shingles long, digest string, probes array<long>, prefixes binary, shingles binary"

# Per-document overhead added to the shingle count when sizing tiles. Limits the documents per tile.
_DOCUMENT_WEIGHT = 250
_MATRIX_CELLS = 1 << 22

# A comparison group id (the ``meeting`` column) and the numbers of two of its parts.
_TileKey = tuple[pa.Scalar, ...]


def cluster_by_similarity(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    orders: int = 3,
    tile_shingles: int = 400_000,
    block_bytes: int | None = None,
) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased. A shorter document has a single shingle of all its words. Null, empty and blank texts
    are never linked. Rows with the same id are treated as one document, using the minimum text. See
    the package docstring for other edge cases.

    ``orders`` is the number of prefix filters. ``tile_shingles`` and ``block_bytes`` limit memory
    per task. None of these affects the result.

    Returns:
        One row per document with ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in
        its cluster). ``count_links`` adds ``n_links``, the number of directly linked documents. This
        requires verifying every candidate, so runtime is quadratic in a cluster's distinct texts.
    """
    if shingle_words < 1 or orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "give at least one word and one order, and a threshold above 0 and up to 1"
        )
    join = _JaccardJoin(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000), orders
    )
    blocks = Blocks.deal(docs, block_bytes)
    sketch = CountMin.sized_for(blocks, BYTES_PER_WORD, depth=1)
    counts = sketch.count(
        blocks, lambda block: np.concatenate(join.shingle_sets(block))
    )
    with scratch_scope() as scope:
        profiles = stage(
            blocks.revisit(counts, partial(join.profile, sketch), _PROFILE_SCHEMA)
        )
        linkable = profiles.filter("digest IS NOT NULL")
        representatives = stage(
            aggregate_by(
                linkable, ["digest"], original="min(doc_id)", copies="count(*)"
            )
        )
        members = _bucket_members(
            linkable.join(
                representatives.selectExpr("original AS doc_id", "copies"), "doc_id"
            )
        )
        compare = partial(_compare_in_tiles, linkable, tile_shingles)
        components = connected_components(
            compare(_pivot_comparison_groups(members), join.link, EDGE_SCHEMA)
        )
        components = connected_components(
            union_by_name(
                [
                    components,
                    compare(
                        _unresolved_comparison_groups(members, components),
                        join.link,
                        EDGE_SCHEMA,
                    ),
                ]
            )
        )
        mapped_docs = join_lookup(
            profiles.select("doc_id", "n_shingles", "digest"),
            representatives,
            ["digest"],
            "left",
        )
        labelled = join_lookup(
            mapped_docs, components.toDF("original", "reached"), ["original"], "left"
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(reached, original, doc_id) AS component_id",
        ]
        if count_links:
            partial_counts = compare(
                _all_pairs_comparison_groups(members),
                join.count,
                "original long, links long",
            )
            link_counts = stage(
                aggregate_by(partial_counts, ["original"], links="sum(links)")
            )
            labelled = join_lookup(labelled, link_counts, ["original"], "left")
            columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
        return scope.keep(labelled.selectExpr(*columns))


@dataclass(frozen=True)
class _JaccardJoin:
    """Executor-side steps of the Jaccard join."""

    shingle_words: int
    threshold: Fraction
    orders: int

    def shingle_sets(self, block: Block) -> list[np.ndarray]:
        """Return each document's distinct shingle hashes in ascending order."""
        words = Words.split(pc.ascii_lower(block.texts))
        hashes = words.hashes()
        windows = window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(windows[start : end - self.shingle_words + 1])
                sets.append(shingles[find_runs(shingles)[0]])
            else:
                sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
        return sets

    def profile(self, sketch: CountMin, block: Block, counts: pa.Table) -> pa.Table:
        """Build a profile row per document. Only the id and size are set for documents that can't be linked."""
        sets = self.shingle_sets(block)
        sizes = np.array([len(shingles) for shingles in sets])
        magnitudes = np.split(
            sketch.magnitudes(np.concatenate(sets), counts),
            lengths_to_offsets(sizes)[1:-1],
        )
        digests, probes, prefixes, shingles = zip(
            *map(self._describe, sets, magnitudes)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.string()),
                "probes": pa.array(probes, pa.list_(pa.int64())),
                "prefixes": pa.array(prefixes, pa.binary()),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )

    def _describe(self, shingles: np.ndarray, magnitudes: np.ndarray) -> tuple:
        """Return a document's digest, probes, and serialised prefixes and shingles.

        Shingles unique to one document sort first in every ordering. They count towards the prefix
        length but can never match, so they are omitted from the prefixes.
        """
        is_shared = magnitudes > 1
        prefix_length = (
            np.count_nonzero(is_shared) - math.ceil(self.threshold * len(shingles)) + 1
        )
        if prefix_length < 1 or not len(shingles):
            return None, None, None, None
        candidates = shingles[is_shared]
        frequency_bits = magnitudes[is_shared].astype(np.uint64) << 56
        ranks = np.stack(
            [
                frequency_bits | mix64(candidates, order + 1) >> 8
                for order in range(self.orders)
            ]
        )
        prefixes = candidates[np.argsort(ranks, kind="stable")[:, :prefix_length]]
        return (
            xxh3_128_hexdigest(shingles),
            prefixes[0].view(np.int64),
            prefixes.tobytes(),
            shingles.tobytes(),
        )

    def link(self, key: _TileKey, tile: pa.Table) -> pa.Table:
        """Join the two sides of a tile and return spanning edges between the existing components."""
        left, right = _tile_side_indices(key, tile)
        components = tile["component_id"].to_numpy()
        left, right = self._similar(
            tile, left, right, components[left, None] != components[right]
        )
        return local_components(components[left], components[right])

    def count(self, key: _TileKey, tile: pa.Table) -> pa.Table:
        """Count the links in one tile of a bucket. Each pair is counted only in its lowest shared bucket."""
        left, right = _tile_side_indices(key, tile)
        doc_ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        buckets = (prefixes[0].view(np.int64) for prefixes in self._prefixes(tile))
        lower_buckets = [
            doc_buckets[doc_buckets < key[0].as_py()] for doc_buckets in buckets
        ]
        candidates = _intersection_sizes(lower_buckets, left, right) == 0
        left, right = self._similar(
            tile,
            left,
            right,
            np.triu(candidates, 1) if key[1] == key[2] else candidates,
        )
        links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        return pa.table(
            {"original": doc_ids[links > 0], "links": links[links > 0].astype(np.int64)}
        )

    def _prefixes(self, tile: pa.Table) -> list[np.ndarray]:
        return [
            np.frombuffer(value, np.uint64).reshape(self.orders, -1)
            for value in tile["prefixes"].to_pylist()
        ]

    def _similar(
        self,
        tile: pa.Table,
        left: np.ndarray,
        right: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each prefix filter to the candidate matrix and return the row indices of verified pairs."""
        prefixes = self._prefixes(tile)
        sets = [
            np.frombuffer(value, np.uint64) for value in tile["shingles"].to_pylist()
        ]
        for order in range(self.orders):
            candidates &= (
                _intersection_sizes(
                    [doc_prefixes[order] for doc_prefixes in prefixes], left, right
                )
                > 0
            )
            rows = candidates.any(axis=1)
            columns = candidates.any(axis=0)
            left = left[rows]
            right = right[columns]
            candidates = candidates[rows][:, columns]
        rows, columns = np.nonzero(candidates)
        intersection = _intersection_sizes(sets, left, right)[rows, columns].astype(
            np.int64
        )
        left, right = left[rows], right[columns]
        sizes = np.array([len(shingles) for shingles in sets])
        union = sizes[left] + sizes[right] - intersection
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return left[is_similar], right[is_similar]


def _tile_side_indices(key: _TileKey, tile: pa.Table) -> list[np.ndarray]:
    return [np.flatnonzero(tile["part"].to_numpy() == part.as_py()) for part in key[1:]]


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying incidence matrices."""
    counts = np.zeros((len(left), len(right)), np.int32)
    if not counts.size:
        return counts
    sets = [sets[row] for row in (*left, *right)]
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    on_side = np.zeros((2, len(distinct)), bool)
    on_side[(set_ids >= len(left)).astype(np.intp), codes] = True
    on_both = on_side.all(axis=0)
    set_ids = set_ids[on_both[codes]]
    columns = lengths_to_offsets(on_both)[codes[on_both[codes]]]
    width = np.count_nonzero(on_both)
    chunk_size = _MATRIX_CELLS // len(sets) + 1
    for start in range(0, width, chunk_size):
        incidence = np.zeros((len(sets), min(width - start, chunk_size)), np.float32)
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int32)
    return counts


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per document and multi-document bucket, deduplicating buckets with identical members.

    A bucket's ``pivot`` is the member with the least unique text, i.e. the longest prefix for its size.
    """
    posting_exprs = (
        "doc_id",
        "n_shingles",
        "copies",
        "size(probes) AS n_probes",
        "explode(probes) AS bucket",
    )
    postings = representatives.selectExpr(*posting_exprs)
    buckets = aggregate_by(
        postings,
        ["bucket"],
        size="count(*)",
        pivot="max_by(doc_id, struct(n_probes / n_shingles, doc_id))",
        roster="bit_xor(xxhash64(doc_id))",
        roster_check="bit_xor(xxhash64(doc_id, doc_id))",
    )
    distinct_buckets = aggregate_by(
        buckets.filter("size > 1"),
        ["size", "roster", "roster_check"],
        bucket="min(bucket)",
        pivot="min(pivot)",
    )
    return stage(
        join_lookup(
            postings.drop("n_probes"),
            stage(distinct_buckets.select("bucket", "pivot")),
            ["bucket"],
        )
    )


def _pivot_comparison_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot, comparing the pivot with every member of its buckets."""
    return members.selectExpr(
        "pivot AS meeting",
        "doc_id",
        "n_shingles",
        "doc_id AS component_id",
        "doc_id = pivot AS active",
    ).distinct()


def _unresolved_comparison_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build comparison groups for buckets that still span multiple components.

    Documents outside a bucket's largest component are compared with all members. Buckets with the same
    pivot overlap heavily, so they share one group to avoid shuffling a long document to hundreds of groups.
    """
    labelled = stage(
        with_columns(
            members.join(components, "doc_id", "left"),
            component_id="coalesce(component_id, doc_id)",
        )
    )
    sizes = aggregate_by(labelled, ["bucket", "component_id"], size="count(*)")
    bucket_stats = aggregate_by(
        sizes, ["bucket"], components="count(*)", largest="max_by(component_id, size)"
    )
    unresolved = join_lookup(
        labelled,
        stage(bucket_stats.filter("components > 1").drop("components")),
        ["bucket"],
    )
    group_keys = ["pivot AS meeting", "doc_id", "n_shingles", "component_id"]
    return aggregate_by(
        unresolved, group_keys, active="bool_or(component_id != largest)"
    )


def _all_pairs_comparison_groups(members: DataFrame) -> DataFrame:
    """Build one group per bucket, comparing all pairs of its members."""
    return members.selectExpr(
        "bucket AS meeting", "doc_id", "n_shingles", "copies", "true AS active"
    )


def _compare_in_tiles(
    profiles: DataFrame,
    tile_shingles: int,
    seats: DataFrame,
    function: Callable[[_TileKey, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to tiles that pair each group's ``active`` documents with all of its documents.

    ``seats`` assigns documents to comparison groups, identified by ``meeting``. Each group is
    hash-partitioned into parts of bounded size, with active parts numbered first. A tile is a pair of parts.
    """
    seats = stage(seats)
    n_parts_sql = (
        f"ceil(sum(if({{}}, n_shingles + {_DOCUMENT_WEIGHT}, 0)) / {tile_shingles})"
    )
    layout = aggregate_by(
        seats,
        ["meeting"],
        active_parts=f"least({n_parts_sql.format('active')}, count_if(active))",
        passive_parts=n_parts_sql.format("NOT active"),
        alone="count_if(active) = 1",
    )
    passthrough_columns = seats.drop("n_shingles", "active").columns
    partitioned = join_lookup(seats, stage(layout), ["meeting"]).selectExpr(
        *passthrough_columns,
        "if(active, 0, active_parts) + pmod(xxhash64(doc_id), if(active, active_parts, passive_parts)) AS part",
        "if(active AND alone, 1L, 0L) AS first_partner",
        "if(active, active_parts + passive_parts, active_parts) - 1 AS last_partner",
    )
    with_profiles = partitioned.join(
        profiles.select("doc_id", "prefixes", "shingles"), "doc_id"
    )
    paired = with_columns(
        with_profiles, partner="explode(sequence(first_partner, last_partner))"
    )
    side_exprs = ("least(part, partner) AS low", "greatest(part, partner) AS high")
    tiles = paired.selectExpr(
        *passthrough_columns, *side_exprs, "part", "prefixes", "shingles"
    )
    return stage(
        tiles.groupBy("meeting", "low", "high").applyInArrow(
            lambda key, tile: function(key, tile), schema
        )
    )
