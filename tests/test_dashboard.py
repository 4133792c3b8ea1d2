"""A dashboard refresh writes the same tables as the reports run one by one."""

import os

from canvass.plans import reports
from canvass.plans.dashboard import refresh_dashboard
from tests.oracle import rows_of


def test_refresh_matches_single_reports(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    selection = {"persona_label": ["Sedentary Skeptic", None], "q25_subscription_intent": ["Interested", "Undecided"]}
    names = ["persona_summary", "correlation_matrix", "workout_totals", "respondent_counts", "export_clean_csv"]
    out = os.path.join(scratch, "dash")
    done = {n: (rows, path) for n, rows, path in refresh_dashboard(spark, tables, out, selection, names, threads=2)}
    assert set(done) == set(names)
    for name in ["persona_summary", "correlation_matrix", "workout_totals", "respondent_counts"]:
        want = getattr(reports, name)(spark, tables, selection=selection)
        got = spark.read.parquet(done[name][1])
        assert rows_of(got, want.columns) == rows_of(want)
        assert done[name][0] == len(rows_of(want))
    assert done["export_clean_csv"][0] == reports.latest_response_per_respondent(spark, tables).count()


def test_refreshes_into_one_folder_keep_each_other_and_the_raw_view_has_its_own_filter(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    raw = {"q25_subscription_intent": ["Interested"]}
    run = lambda: refresh_dashboard(spark, tables, scratch, {"persona_label": []}, ["raw_view"], raw_selection=raw)
    (_, rows, first), (_, _, second) = *run(), *run()
    assert first != second and rows == reports.raw_view(spark, tables, raw).count() > 0
    assert spark.read.parquet(first).count() == spark.read.parquet(second).count() == rows
    assert reports.raw_view(spark, tables, columns=["comment"]).columns == ["comment"]
