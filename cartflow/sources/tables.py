"""Named Parquet tables in one folder, read in batch or as a stream.

A tables folder holds one ``<name>.parquet`` entry per table, either a single
file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartflow.sources import fs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch scan of one table; a fixed ``schema`` skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(rows: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``min_partitions`` tasks.

    A table stored as one large row group is read by a single task, which
    then does all the parsing alone. When the scan yields fewer partitions
    than the cluster's default parallelism (or ``min_partitions``), the rows
    are dealt round-robin before the expensive work; a well-split input is
    returned unchanged, so at scale this adds no shuffle.
    """
    spark = rows.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= wanted:
        return rows
    return rows.repartition(wanted)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream; new files become new rows.

    A path that names a single file is turned into an equivalent glob, since
    the file stream source needs a folder or a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, name), schema, max_files_per_trigger)
