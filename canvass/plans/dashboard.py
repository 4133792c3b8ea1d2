"""One dashboard refresh: validate, clean and write every report table.

The survey and the clean survey are materialised once (stored in the
shared folder), then each report reads them; report jobs are submitted from a
few driver threads so that small jobs overlap on the cluster.
"""

from __future__ import annotations

import inspect
import os
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import reports
from canvass.plans.survey import new_output_dir, pinned_survey

# Tables behind the dashboard's counters, charts and downloads, tab by tab.
DASHBOARD_REPORTS = [
    # sidebar and raw data
    "respondent_counts", "filter_options", "raw_counts", "raw_view", "raw_missing_top15",
    "raw_column_types", "export_raw_csv",
    # cleaning and quality
    "quarantine_responses", "missing_before_after", "noise_by_activity", "outliers_by_wtp",
    "off_scale_answers", "export_clean_csv",
    # demographics
    "age_distribution", "city_tier_composition", "income_distribution", "diet_frequency",
    "persona_share", "age_by_intent", "city_by_intent",
    # fitness and behaviour
    "goal_frequency", "activity_funnel", "workout_totals", "workout_rates_by_persona",
    "workout_heatmap_cells", "workout_time_composition", "motivation_type_frequency",
    "efficacy_box_by_persona", "efficacy_outliers_by_persona", "activity_by_intent",
    # spending and attitude
    "spend_distribution", "wtp_distribution", "wtp_by_persona", "wtp_by_intent",
    "barrier_frequency", "tech_funnel", "addon_totals", "data_comfort_distribution",
    # diagnostics
    "correlation_matrix", "intent_split", "intent_share_by_persona", "intent_share_by_barrier",
    "efficacy_income_sample", "activity_box_by_intent", "activity_outliers_by_intent",
    "motivation_box_by_intent", "motivation_outliers_by_intent", "motivation_density_by_intent",
    "intent_share_by_tradeoff", "persona_summary",
]

_EXPORTS = {"export_raw_csv", "export_clean_csv"}


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str,
                      selection: Mapping[str, Sequence | None] | None = None,
                      names: Sequence[str] = DASHBOARD_REPORTS, threads: int = 4,
                      raw_selection: Mapping[str, Sequence | None] | None = None) -> list[tuple[str, int, str]]:
    """Write each report of ``names`` to a new folder under ``out_dir``; returns (report, rows, path).

    Every refresh has its own folder, so tables that are still being read stay.
    The raw view has a filter of its own, ``raw_selection``.
    """
    folder = os.path.join(out_dir, f"refresh-{uuid.uuid4().hex}")
    with pinned_survey(spark, tables_dir):

        def run(name: str) -> tuple[str, int, str]:
            fn = getattr(reports, name)
            path = os.path.join(folder, name)
            kwargs = {}
            if name == "raw_view":
                kwargs["selection"] = raw_selection
            elif selection is not None and "selection" in inspect.signature(fn).parameters:
                kwargs["selection"] = selection
            if name in _EXPORTS:
                written = fn(spark, tables_dir, out_dir=path)
            else:
                fn(spark, tables_dir, **kwargs).write.parquet(path)
                written = spark.read.parquet(path)
            return name, written.count(), path

        with ThreadPoolExecutor(max_workers=threads) as pool:
            return list(pool.map(run, names))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      selection: Mapping[str, Sequence | None] | None = None,
                      raw_selection: Mapping[str, Sequence | None] | None = None) -> DataFrame:
    """Refresh every dashboard table for one selection; returns what was written."""
    target = out_dir or new_output_dir(spark, "dashboard")
    done = refresh_dashboard(spark, tables_dir, target, selection, raw_selection=raw_selection)
    return spark.createDataFrame(done, "report string, rows bigint, path string")
