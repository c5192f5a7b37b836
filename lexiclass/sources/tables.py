"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiclass.session import checkpoint_dir

# Declared schema of a pooled sentence table, by column name.
SENTENCE_COLUMNS = {
    "abstract_id": T.LongType(),
    "line_number": T.IntegerType(),
    "abstract_text": T.StringType(),
    "source_file": T.StringType(),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               min_partitions: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    A file written as one row group is read by one task. With
    ``min_partitions`` such a scan is spread out before per-row work; large
    inputs made of many files already have enough splits and are left alone.
    """
    df = spark.read.parquet(table_path(folder, name))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def stored(df: DataFrame, step: str, schema: T.StructType | None = None) -> DataFrame:
    """Write a step's result to the session's shared folder and read it back, as ``schema`` if given.

    Later steps then read columns from Parquet, and a lost executor costs one
    task's read instead of the steps before it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{step}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def cast_by_name(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Select and cast columns by name; a missing column becomes null."""
    present = set(df.columns)
    cols = []
    for name, dtype in columns.items():
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)
