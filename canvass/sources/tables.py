"""Reading the survey warehouse tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder the
caller names.  ``responses`` is always read with the explicit storage schema,
so a file with drifted types fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from canvass.schema import RESPONSES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path is there, on any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered submissions, typed by :data:`RESPONSES_SCHEMA`."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(tables_dir, "responses"))
