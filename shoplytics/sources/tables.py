"""Locating stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stored table and, given a schema, bind its columns by name.

    Binding selects exactly the schema's columns, cast to its types, so extra
    stored columns are pruned at the scan and a type drift fails loudly.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
