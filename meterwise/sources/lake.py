"""Tables in a lake folder.

A lake folder holds one table per name, stored as ``<folder>/<name>.<format>``
(a Parquet file or a folder of part files).  Jobs take the folder as an
argument and read only the columns and rows they need; filters and
projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               schema: "StructType | str | None" = None, **options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(folder, name, fmt))


def read_stream_table(spark: SparkSession, folder: str, name: str, schema,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      **options) -> DataFrame:
    """Tail a table as a file stream with a declared schema.

    A table stored as a folder is tailed directly; a table stored as a single
    file is tailed through its parent folder, restricted to that file name.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(folder, name, fmt)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.{fmt}").load(folder)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern."""
    fs, hpath = _fs_path(spark, pattern)
    return [str(f.getPath()) for f in fs.globStatus(hpath) or []]
