"""Small DataFrames built from driver-side values, such as model coefficients."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from ``records``; missing fields are null. Arrow avoids a Python worker per scan."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
