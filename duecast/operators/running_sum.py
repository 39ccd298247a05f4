"""A distributed running sum of doubles that is bit-for-bit identical to a sequential sum.

Summing chunk totals rounds differently from summing row by row, which changes the result when
the sum is later rounded at a tie. However, doubles are evenly spaced within a binade (the range
between consecutive powers of two). A chunk whose running sum stays in one binade adds the same
amount regardless of its starting value, except that ties round to even. Summing it once from an
even significand and once from an odd one therefore reduces it to two equivalent addends. Only
chunks that cross a power of two, about one per doubling of the sum, must be replayed row by row.
"""

import sys

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, literal, aggregate_by
from duecast.operators.joins import join_lookup
from duecast.storage.scratch import materialize

# Spacing between adjacent doubles (one ULP), relative to the binade's lower bound.
_GRID_STEP = literal(sys.float_info.epsilon)

# Below this value, half a ULP is not representable as a double.
_SMALLEST_GRID = literal(2 * sys.float_info.min)


def with_seeded_chunks(
    df: DataFrame, key: str, position_col: str, value_expr: str, chunk_size: int
) -> DataFrame:
    """Split each key's rows by the 1-based ``position_col`` into chunks that can be summed independently.

    Adds ``run`` (the chunk index) and ``addend``. The addend is the non-negative ``value_expr``,
    except on a chunk's first row, where it is the running sum up to and including that row.
    """
    chunks_df = with_columns(
        df, run=f"({position_col} - 1) DIV {chunk_size}", addend=value_expr
    )
    offsets_df = _compute_chunk_offsets(
        chunks_df.selectExpr(key, "run", f"{position_col} AS position", "addend"), key
    )
    seeded_addend = (
        f"if(({position_col} - 1) % {chunk_size} = 0, carry + addend, addend)"
    )
    return with_columns(
        join_lookup(chunks_df, materialize(offsets_df), [key, "run"]),
        addend=seeded_addend,
    ).drop("carry")


def _compute_chunk_offsets(chunks_df: DataFrame, key: str) -> DataFrame:
    """Return each chunk's starting offset (``carry``), using one running sum over the chunks' equivalent addends."""

    def build_increment_expr(start: str) -> str:
        chunk_window = (
            f"PARTITION BY {key}, run ORDER BY position ROWS UNBOUNDED PRECEDING"
        )
        return f"sum(if(position = first_position, ({start}) + addend, addend)) OVER ({chunk_window}) - ({start})"

    increments_df = with_columns(
        join_lookup(
            chunks_df, materialize(_compute_chunk_binades(chunks_df, key)), [key, "run"]
        ),
        from_even=build_increment_expr("grid_start"),
        from_odd=build_increment_expr(f"grid_start * (1 + {_GRID_STEP})"),
    )
    # Half the difference is itself a rounding tie, so it adjusts an odd starting value just as the chunk's own ties do.
    addends_df = increments_df.filter(
        "grid_start IS NULL OR position = last_position"
    ).selectExpr(
        key,
        "run",
        "position",
        "posexplode(if(grid_start IS NULL, array(addend), array((from_odd - from_even) / 2, from_even))) AS (at, part)",
    )
    preceding_window = f"PARTITION BY {key} ORDER BY position, at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative_df = with_columns(
        addends_df, so_far=f"coalesce(sum(part) OVER ({preceding_window}), 0)"
    )
    return aggregate_by(
        cumulative_df.filter("at = 0"), [key, "run"], carry="min_by(so_far, position)"
    )


def _compute_chunk_binades(chunks_df: DataFrame, key: str) -> DataFrame:
    """Return the lower bound of the binade guaranteed to contain each chunk's running sums, or null if none is."""
    totals_df = aggregate_by(
        chunks_df,
        [key, "run"],
        total="sum(addend)",
        first_position="min(position)",
        last_position="max(position)",
    )
    preceding_window = f"PARTITION BY {key} ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bounds_df = with_columns(
        with_columns(totals_df, roughly=f"sum(total) OVER ({preceding_window})"),
        slack=f"4 * last_position * {_GRID_STEP}",
        low="roughly * (1 - slack)",
        high="(roughly + total) * (1 + slack)",
        below="pow(2, floor(log2(low)))",
        grid_start=f"if(below >= {_SMALLEST_GRID} AND below < low AND high < 2 * below, below, NULL)",
    )
    return bounds_df.selectExpr(
        key, "run", "first_position", "last_position", "grid_start"
    )
