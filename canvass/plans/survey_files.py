"""Survey files as analysts hand them over: one CSV row per respondent, without the platform's own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canvass.schema import UPLOAD_FIELDS
from canvass.sources.csv_io import read_csv

FILE_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in UPLOAD_FIELDS])


def load_survey_file(spark: SparkSession, path: str) -> DataFrame:
    """The file as a typed table: missing-value tokens are null, and whole numbers may be written as decimals."""
    return read_csv(spark, path, FILE_SCHEMA, missing_tokens=True)
