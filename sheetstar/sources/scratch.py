"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sheetstar.session import checkpoint_root


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet under the shared folder and read it back.

    This cuts the lineage, survives lost executors, and lets the planner see
    the real size of the table when it chooses joins and tasks.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path, compression="zstd")
    return spark.read.schema(table.schema).parquet(path)
