"""Embedding tables as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, *others: str) -> DataFrame:
    """``vec_id, v``: the vectors without null or non-finite components, as doubles, with ``others`` of their columns.

    Shorter vectors are filled up with zeros to the longest length; rows without
    an id take no part.
    """
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.select(F.col("vec_id").cast("bigint"), v.alias("v"), *others).where(F.col("vec_id").isNotNull() & fine)
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    return rows.withColumn("v", F.when(F.size("v") == longest, F.col("v"))
                           .otherwise(F.concat("v", F.array_repeat(F.lit(0.0), longest - F.size("v")))))


def matrix(table: pa.Table | pa.RecordBatch, name: str = "v") -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.asarray(table.column(name).to_numpy())
