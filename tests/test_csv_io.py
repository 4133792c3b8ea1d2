"""CSV export keeps every row and value through a write and read round trip."""

import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.plans import reports
from tests.oracle import rows_of


def test_export_survey_round_trip(spark, data_root):
    tables = f"{data_root}/odd"
    back = reports.export_raw_csv(spark, tables)
    survey = reports.latest_response_per_respondent(spark, tables)
    empty_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in survey.dtypes]
    assert back.columns == survey.columns
    assert rows_of(back) == rows_of(survey.select(*empty_to_null))
