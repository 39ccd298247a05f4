"""Equal-width histograms for multiple columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    named_struct,
    aggregate_by,
)
from duecast.functions.numeric import finite


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Return bin edges, ``row_count`` and ``density`` for each column and bin, including empty bins.

    Bins span each column's finite values, and the last bin includes the maximum. A constant column
    has a single bin with null density. ``df`` is scanned twice: once for the ranges, which are
    broadcast as one row per column, and once for the counts.
    """
    value_structs = (
        named_struct(column_name=literal(name), value=finite(f"double({name})"))
        for name in columns
    )
    values_df = df.selectExpr(inline_structs(value_structs)).filter("value IS NOT NULL")
    ranges_df = aggregate_by(
        values_df, ["column_name"], low="min(value)", high="max(value)"
    )
    bin_index_expr = f"floor((value - low) / (high - low) * {num_bins})"
    binned_df = with_columns(
        values_df.join(F.broadcast(ranges_df), "column_name"),
        bin=f"int(if(high = low, 0, least({bin_index_expr}, {num_bins - 1})))",
    )
    counts_df = aggregate_by(
        binned_df, ["column_name", "low", "high", "bin"], row_count="count(*)"
    )
    per_column_df = aggregate_by(
        counts_df,
        ["column_name", "low", "high"],
        counts="map_from_entries(collect_list(struct(bin, row_count)))",
        total="sum(row_count)",
    )
    all_bins_df = per_column_df.selectExpr(
        "*",
        f"(high - low) / {num_bins} AS width",
        f"explode(sequence(0, if(high = low, 0, {num_bins - 1}))) AS bin",
    )
    return all_bins_df.selectExpr(
        "column_name",
        "bin",
        "low + bin * width AS bin_start",
        f"if(bin = {num_bins - 1}, high, low + (bin + 1) * width) AS bin_end",
        "coalesce(counts[bin], 0L) AS row_count",
        "try_divide(row_count, total * width) AS density",
    )
