"""The shared pipeline: delivered responses -> survey -> clean survey -> segment.

Each step is a lazy DataFrame; nothing is materialised unless a caller asks
for it (see :func:`materialize`), so a single report reads only the columns
and rows it needs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.codebook import INTENT_LEVELS, display_labels, scale_positions
from canvass.operators.clean import clean_survey, income_modes
from canvass.operators.ingest import (
    accepted_rows,
    collapse_whole_copies,
    ingest_responses,
    latest_response_per_respondent,
    merge_latest,
    quarantine_responses,
)
from canvass.operators.selection import filter_segments
from canvass.schema import CITY_TIER, INTENT, PERSONA
from canvass.sources.tables import exists, read_responses, read_table

# The dashboard's default selection: every persona and city tier (missing
# included) and the three listed subscription intents.
DEFAULT_SELECTION: dict[str, list | None] = {
    PERSONA: None,
    CITY_TIER: None,
    INTENT: list(INTENT_LEVELS),
}


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    return spark.sparkContext.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    base = shared_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for job output")
    return os.path.join(base, "canvass", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing to the shared folder; lazy when none is set."""
    if shared_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def added(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Add the rows of ``df`` whose keys the table at ``path`` lacks, and return the table.

    Nothing is rewritten, and adding the same rows again changes nothing.
    """
    spark = df.sparkSession
    if exists(spark, path):
        there = spark.read.schema(df.schema).parquet(path).select(*keys)
        df = df.join(there, list(keys), "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class Survey:
    """Lazily built stages of the pipeline for one warehouse folder."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def raw(self) -> DataFrame:
        return self._memo("raw", lambda: read_responses(self.spark, self.tables_dir))

    @property
    def accepted(self) -> DataFrame:
        """Accepted rows, one per response_id."""
        return self._memo("accepted", lambda: ingest_responses(self.raw))

    @property
    def whole_accepted(self) -> DataFrame:
        """The same rows as ``accepted``, for jobs that need all columns."""
        return self._memo("whole accepted", lambda: collapse_whole_copies(accepted_rows(self.raw)))

    @property
    def quarantine(self) -> DataFrame:
        return self._memo("quarantine", lambda: quarantine_responses(self.raw))

    @property
    def survey(self) -> DataFrame:
        """One current submission per respondent, before cleaning."""
        return self._memo("survey", lambda: latest_response_per_respondent(accepted_rows(self.raw)))

    @property
    def whole_survey(self) -> DataFrame:
        """The same rows as ``survey``, for jobs that need all columns."""
        return self._memo("whole", lambda: merge_latest(None, accepted_rows(self.raw)))

    @property
    def scales(self) -> Column:
        """Positions of the levels of scaled questions, as a lazy map."""
        return self._memo("scales", lambda: scale_positions(read_table(self.spark, self.tables_dir, "scale_levels")))

    def labels(self, family: str | None = None) -> Column:
        return self._memo(("labels", family), lambda: display_labels(
            read_table(self.spark, self.tables_dir, "option_labels"), family))

    @property
    def income_modes(self) -> Column:
        """Most frequent income per city tier over the whole survey, as a lazy map."""
        return self._memo("modes", lambda: income_modes(self.survey))

    @property
    def collectors(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "collectors")

    @property
    def clean(self) -> DataFrame:
        return self._memo("clean", lambda: clean_survey(self.survey, self.scales, self.income_modes))

    @property
    def whole_clean(self) -> DataFrame:
        """The same rows as ``clean``, for jobs that need all or most columns."""
        return self._memo("whole clean", lambda: clean_survey(self.whole_survey, self.scales, self.income_modes))

    @property
    def clean_and_before(self) -> DataFrame:
        """All accepted rows, cleaned like the survey, with their values before cleaning in the struct ``before``.

        The survey is still to be picked from them, which is cheaper once few columns are left.
        """
        rows = self._memo("candidates", lambda: accepted_rows(self.raw))
        return clean_survey(rows.withColumn("before", F.struct(*rows.columns)), self.scales, self.income_modes)

    def segment(self, selection: Mapping[str, Sequence | None] | None = None) -> DataFrame:
        sel = DEFAULT_SELECTION if selection is None else selection
        return filter_segments(self.clean, sel)

    def whole_segment(self, selection: Mapping[str, Sequence | None] | None = None) -> DataFrame:
        """The same rows as ``segment``, for jobs that need most columns."""
        return filter_segments(self.whole_clean, DEFAULT_SELECTION if selection is None else selection)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """Parquet in the shared folder, so each report reads only its columns; lazy when no folder is set."""
        return stored(df, new_output_dir(self.spark, name)) if shared_dir(self.spark) else df

    def pin(self) -> "Survey":
        """Materialise the survey and the clean survey for many reports in one run."""
        survey = self._stored("survey", self.whole_survey)
        self._cache["survey"] = self._cache["whole"] = self._cache["candidates"] = survey
        clean = self._stored("clean-survey", clean_survey(survey, self.scales, self.income_modes))
        self._cache["clean"] = self._cache["whole clean"] = clean
        return self


# Surveys pinned for the duration of a multi-report run, by (session, folder).
_PINNED: dict[tuple[int, str], Survey] = {}


@contextmanager
def pinned_survey(spark: SparkSession, tables_dir: str) -> Iterator[Survey]:
    """Within the block, every report on ``tables_dir`` reuses one materialised
    survey and clean survey instead of re-deriving them from the responses."""
    key = (id(spark), tables_dir)
    survey = Survey(spark, tables_dir).pin()
    _PINNED[key] = survey
    try:
        yield survey
    finally:
        _PINNED.pop(key, None)


def survey_for(spark: SparkSession, tables_dir: str) -> Survey:
    """The pinned survey of ``tables_dir`` if a run pinned one, else a fresh lazy one."""
    return _PINNED.get((id(spark), tables_dir)) or Survey(spark, tables_dir)
