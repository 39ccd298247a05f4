"""Row numbers, ranks and exact quantiles within groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition
the rows into slices of about one task each, count each slice, and offset it by the counts of the
preceding slices. They are intended for a few large groups: the broadcast table of slice counts
has at most one row per shuffle partition plus one per group. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import with_columns, literal, aggregate_by
from duecast.operators.joins import MAX_BROADCAST_BYTES, HotKeys, fits_broadcast
from duecast.storage.scratch import materialize

_SLICE_COLUMNS = (
    "_slice",
    "_serial",
    "_first_serial",
    "_in_slice",
    "_before_slice",
    "_in_group",
)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted ascending by the ``order_by`` expressions."""
    sorted_df = _repartition_by_range(df, keys, order_by).sortWithinPartitions(
        *map(F.expr, [*keys, *order_by])
    )
    sliced_df = _with_slice_offsets(
        with_columns(sorted_df, _serial="monotonically_increasing_id()"),
        keys,
        "1",
        _first_serial="min(_serial)",
    )
    return with_columns(
        sliced_df, **{output_col: "_before_slice + _serial - _first_serial + 1"}
    ).drop(*_SLICE_COLUMNS)


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows in the group with a strictly higher, non-null ``value_col``.

    Only distinct values are ranked. They are range-partitioned unless they are small enough to broadcast.
    """
    df = materialize(df)
    counts_df = aggregate_by(df, [*keys, value_col], _ties="count(*)")
    if fits_broadcast(counts_df, max_bytes):
        cumulative_count = (
            f"sum(_ties) OVER ({_partition_by(keys)} ORDER BY {value_col} DESC)"
        )
        return df.join(
            F.broadcast(
                counts_df.selectExpr(
                    *keys, value_col, f"{cumulative_count} - _ties + 1 AS {output_col}"
                )
            ),
            [*keys, value_col],
        )
    sliced_df = _with_slice_offsets(
        _repartition_by_range(counts_df, keys, [f"-{value_col}"]), keys, "_ties"
    )
    ranks_df = sliced_df.selectExpr(
        *keys,
        value_col,
        f"{_cumulative_weight_expr(keys, f'-{value_col}', '_ties')} - _ties + 1 AS {output_col}",
    )
    return HotKeys.find(df, [*keys, value_col]).join(df, materialize(ranks_df))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return exact quantiles, with one row per group and one column per named probability.

    Quantile p of n sorted values is interpolated linearly at zero-based position p * (n - 1).
    Duplicate values are pre-aggregated before any shuffle, and only slices that contain a
    requested position are sorted.
    """
    counts_df = aggregate_by(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, value_col], _copies="count(*)"
    )
    positions = {
        name: f"({literal(p)} * (_in_group - 1))" for name, p in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"(ceil({position}) >= _before_slice AND floor({position}) < _before_slice + _in_slice)"
        for position in positions.values()
    )
    candidates_df = _with_slice_offsets(
        _repartition_by_range(counts_df, keys, [value_col]), keys, "_copies"
    ).filter(contains_quantile)
    cumulative_df = with_columns(
        candidates_df, _reached=_cumulative_weight_expr(keys, value_col, "_copies")
    )
    return aggregate_by(
        cumulative_df,
        keys,
        **{
            name: _interpolate(value_col, position)
            for name, position in positions.items()
        },
    )


def _repartition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*map(F.expr, [*keys, *order_by]))


def _with_slice_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], weight: str, **agg_exprs: str
) -> DataFrame:
    """Add each row's slice ID, slice weight, slice offset, group weight and any per-slice ``agg_exprs``."""
    # Range boundaries vary between evaluations, so materialize the partition IDs before counting.
    sliced_df = materialize(with_columns(partitioned_df, _slice="spark_partition_id()"))
    offsets_df = with_columns(
        aggregate_by(
            sliced_df, [*keys, "_slice"], _in_slice=f"sum({weight})", **agg_exprs
        ),
        _before_slice=f"sum(_in_slice) OVER ({_partition_by(keys)} ORDER BY _slice) - _in_slice",
        _in_group=f"sum(_in_slice) OVER ({_partition_by(keys)})",
    )
    return sliced_df.join(F.broadcast(offsets_df), [*keys, "_slice"])


def _cumulative_weight_expr(keys: Sequence[str], order_by: str, weight: str) -> str:
    window = f"{_partition_by([*keys, '_slice'])} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"_before_slice + sum({weight}) OVER ({window})"


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _interpolate(value_col: str, position: str) -> str:
    lower = f"min({value_col}) FILTER (WHERE _reached > floor({position}))"
    upper = f"min({value_col}) FILTER (WHERE _reached > ceil({position}))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
