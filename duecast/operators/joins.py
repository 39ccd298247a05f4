"""Skew-aware joins that check table size before every broadcast."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import with_columns, union_by_name, aggregate_by
from duecast.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 100_000

# Expected sample count for a key at the skew threshold. The probability of sampling fewer than
# half this many rows, and so failing to detect the hot key, is below one in 10^14.
_SAMPLED_AT_THRESHOLD = 200

# Nullable keys are broadcast in a generic hash table, which exceeds the raw row size by roughly this factor.
_NULL_SAFE_OVERHEAD = 4


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a table of flat columns and numeric arrays, and return whether it is small enough to broadcast."""
    size_exprs = [f"{_estimate_row_bytes(len(rows.columns))}L"]
    size_exprs += [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    size_exprs += [
        f"coalesce(16 + 8L * array_size({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return (
        aggregate_by(rows, bytes=f"sum({' + '.join(size_exprs)})").first()["bytes"] or 0
    ) <= max_bytes


def rows_per_broadcast(num_columns: int, max_bytes: int = MAX_BROADCAST_BYTES) -> int:
    """Return how many rows with ``num_columns`` fixed-width columns fit within the broadcast limit."""
    return max_bytes // _estimate_row_bytes(num_columns)


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count in a table exceeds the per-task limit. Falsy if there are none.

    The number of hot keys is unbounded. Hot and non-hot keys use different join strategies with
    identical results, so classifying a key somewhat below the threshold as hot is harmless.

    Attributes:
        keys: The join key columns.
        key_hash: SQL expression that hashes the keys, valid on any table with the key columns.
        hashes: Materialized table with the ``_key_hash`` of every hot key, or None if there are none.
        count: The number of hot keys.
        heaviest: Estimated row count of the most frequent key.
        salts: Number of salt buckets per key when the lookup table is too large to broadcast.
        max_bytes: Maximum broadcast size in bytes.
    """

    keys: tuple[str, ...]
    key_hash: str | None = None
    hashes: DataFrame | None = None
    count: int = 0
    heaviest: int = 0
    salts: int = 1
    max_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
        max_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "HotKeys":
        """Detect hot keys from a sample, since a full count would shuffle nearly one row per key."""
        sample_fraction = min(_SAMPLED_AT_THRESHOLD / rows_per_task, 1.0)
        threshold = (
            rows_per_task if sample_fraction == 1 else _SAMPLED_AT_THRESHOLD // 2
        )
        key_hash = _key_hash(rows, keys)
        sample_df = rows.selectExpr(f"{key_hash} AS _key_hash").sample(
            sample_fraction, seed=0
        )
        hot_keys_df = aggregate_by(sample_df, ["_key_hash"], size="count(*)").filter(
            f"size > {threshold}"
        )
        if hot_keys_df.isEmpty():
            return cls(tuple(keys))
        hot_keys_df = materialize(hot_keys_df)
        num_hot_keys, max_sample_count = aggregate_by(
            hot_keys_df, count="count(*)", largest="coalesce(max(size), 1)"
        ).first()
        max_rows_per_key = round(max_sample_count / sample_fraction)
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = min(math.ceil(max_rows_per_key / rows_per_task), shuffle_partitions)
        return cls(
            tuple(keys),
            key_hash,
            hot_keys_df.drop("size"),
            num_hot_keys,
            max_rows_per_key,
            num_salts,
            max_bytes,
        )

    def __bool__(self) -> bool:
        return self.hashes is not None

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._sift(rows, "left_semi") if self else rows.filter("false")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._sift(rows, "left_anti") if self else rows

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join to a lookup table with few rows per key."""
        non_skewed_df = self.without(rows).join(lookup_df, list(self.keys), how)
        return (
            union_by_name(
                [
                    non_skewed_df,
                    self.spread_join(self.only(rows), self.only(lookup_df), how),
                ]
            )
            if self
            else non_skewed_df
        )

    def spread_join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`join`, for tables with only hot keys. Broadcasts or salts to avoid skewed partitions."""
        return self._spread(
            rows,
            lookup_df,
            list(self.keys),
            how,
            fits_broadcast(lookup_df, self.max_bytes),
        )

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        hashed_df = with_columns(rows, _key_hash=self.key_hash)
        can_broadcast = self.count <= rows_per_broadcast(1, self.max_bytes)
        return self._spread(
            hashed_df, self.hashes, ["_key_hash"], how, can_broadcast
        ).drop("_key_hash")

    def _spread(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: list[str],
        how: str,
        can_broadcast: bool,
    ) -> DataFrame:
        if can_broadcast:
            return rows.join(F.broadcast(lookup_df), keys, how)
        salted_df = with_columns(rows, _salt=f"int(pmod(xxhash64(*), {self.salts}))")
        replicated_df = with_columns(
            lookup_df, _salt=f"explode(sequence(0, {self.salts - 1}))"
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a table with few rows per key, handling skew in ``rows``.

    A small ``lookup_df`` is broadcast in full; for a large one, only its hot-key rows are considered
    for broadcast. It is evaluated more than once, so it should be cheap to compute.
    """
    if fits_broadcast(lookup_df, max_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return HotKeys.find(rows, keys, max_bytes=max_bytes).join(rows, lookup_df, how)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, shuffling as few non-matching rows as possible.

    If the keys are too large to broadcast, the rows are prefiltered with a Bloom filter of
    ``max_bytes`` before the exact join.
    """
    keys = keys_df.columns
    if fits_broadcast(keys_df, max_bytes):
        return rows.join(F.broadcast(keys_df), keys, "left_semi")
    key_hash = _key_hash(rows, keys)
    word_index = f"pmod({key_hash}, {max(rows_per_broadcast(2, max_bytes), 1)})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    bloom_filter_df = aggregate_by(
        keys_df, [f"{word_index} AS _word"], _bits=f"bit_or({bit_mask})"
    )
    candidates_df = rows.join(
        F.broadcast(bloom_filter_df),
        F.expr(f"_word = {word_index} AND (~_bits & ({bit_mask})) = 0"),
        "left_semi",
    )
    return HotKeys.find(candidates_df, keys, max_bytes=max_bytes).join(
        candidates_df, keys_df.distinct(), "left_semi"
    )


def repartition_for_shuffle_reuse(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and repartition by it so that all joins in a query reuse one shuffle.

    Spark only reuses identical exchanges. The generator after the repartition blocks predicate
    pushdown and column pruning, which would otherwise make the exchange differ between consumers.
    """
    non_key_cols = ", ".join(name for name in rows.columns if name != key)
    return (
        rows.filter(f"{key} IS NOT NULL")
        .repartition(key)
        .selectExpr(key, f"inline(array(struct({non_key_cols})))")
    )


def filter_by_keys_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Perform a semi or anti join with null-safe key equality.

    Small key sets are broadcast to avoid shuffling ``rows``. Their size is measured explicitly because
    Spark estimates it from file size, and millions of IDs can compress to a very small file.
    ``lookup_df`` should be cheap to compute.
    """
    keys_df = lookup_df.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys))
    can_broadcast = fits_broadcast(keys_df, MAX_BROADCAST_BYTES // _NULL_SAFE_OVERHEAD)
    keys_df = (
        F.broadcast(keys_df) if can_broadcast else keys_df.distinct().hint("merge")
    )
    return rows.join(
        keys_df, F.expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in keys)), how
    )


def _estimate_row_bytes(num_columns: int) -> int:
    return 16 + 8 * num_columns


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a hash expression that casts the keys to their types in ``rows``, so hashes match across tables."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
