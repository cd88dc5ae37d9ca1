"""Writers of marts, lake tables and one-row checkpoints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      mode: str = "overwrite") -> None:
    """Write Parquet partitioned by folders.

    Rows are first clustered on the partition columns so that each folder
    gets its files from few tasks instead of one small file per task. A folder
    with many rows is split over several tasks and files.
    """
    (df.hint("rebalance", *partition_by)
       .write.mode(mode)
       .partitionBy(*partition_by)
       .parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       emptied: Iterable[tuple] = ()) -> None:
    """Replace the partitions that ``df`` has rows for, and leave the ``emptied`` ones without rows."""
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
    for values in emptied:
        folder = partition_folder(path, dict(zip(partition_by, values)))
        df.limit(0).drop(*partition_by).write.mode("overwrite").parquet(folder)


def partition_folder(path: str, values: dict) -> str:
    """The folder of one partition."""
    return "/".join([path, *(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}"
                             for k, v in values.items())])


def _in_partitions(keys: list[str], values: list[tuple]) -> Column:
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for k, x in zip(keys, v):
            one = one & (F.col(k).isNull() if x is None else (F.col(k) == F.lit(x)))
        cond = cond | one
    return cond


def in_partitions(df: DataFrame, keys: list[str], values: list[tuple]) -> DataFrame:
    """Rows whose partition columns equal one of ``values`` (nulls match nulls).

    The condition is a disjunction of literals on partition columns, so the
    Parquet reader skips every other folder.
    """
    return df.where(_in_partitions(keys, values))


def outside_partitions(df: DataFrame, keys: list[str], values: list[tuple]) -> DataFrame:
    """All rows that ``in_partitions`` leaves out."""
    return df.where(~F.coalesce(_in_partitions(keys, values), F.lit(False)))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or None when the path does not exist.

    Any other failure (corrupt file, permission, schema clash) propagates:
    only a truly absent table may be treated as empty.
    """
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as e:
        if getattr(e, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(e):
            return None
        raise


def register_table(spark: SparkSession, name: str, schema: str, path: str,
                   partition_by: list[str] | None = None) -> None:
    """Declare a Parquet folder as a table if absent; then show exactly its present folders."""
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
