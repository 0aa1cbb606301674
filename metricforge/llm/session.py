"""What the operators of this package need from a session."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import metricforge
from metricforge.config import new_output_dir, shared_dir

PACKAGE = "metricforge-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Let executors import this package, once per application, whether or not it is installed there."""
    sc = spark.sparkContext
    if PACKAGE not in sc._python_includes:
        root = Path(metricforge.__file__).parent
        name = Path(tempfile.mkdtemp(prefix="metricforge-")) / PACKAGE.removesuffix(".zip")
        sc.addPyFile(shutil.make_archive(str(name), "zip", root.parent, root.name))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until `df` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, where a lost executor does not matter."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """`df` as a Parquet table in a new shared folder, and that folder; later reads take only the columns they need."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that `written` made earlier in this run and that nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
