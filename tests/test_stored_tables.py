"""Jobs that keep tables: what they store, and that running them again changes nothing."""

from canvass.plans import reports


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ingest_stores_accepted_and_rejected_rows(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    accepted = reports.ingest_responses(spark, tables, f"{scratch}/new")
    rejected = spark.read.parquet(f"{scratch}/new/quarantine")
    delivered = spark.read.parquet(f"{tables}/responses.parquet").select("response_id").distinct()
    assert same(accepted.select("response_id").union(rejected.select("response_id")), delivered)


def test_merging_a_batch_again_or_after_another_changes_nothing(spark, data_root, scratch):
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    once = reports.latest_response_per_respondent(spark, small, f"{scratch}/a")
    twice = reports.latest_response_per_respondent(spark, small, f"{scratch}/a")
    assert same(once, twice)
    one_way = reports.latest_response_per_respondent(spark, odd, f"{scratch}/a")
    reports.latest_response_per_respondent(spark, odd, f"{scratch}/b")
    other_way = reports.latest_response_per_respondent(spark, small, f"{scratch}/b")
    assert one_way.select("respondent_id", "submitted_at").distinct().count() == one_way.count()
    assert same(one_way.select("respondent_id", "submitted_at"), other_way.select("respondent_id", "submitted_at"))


def test_newest_answers_count_whichever_way_they_came(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    merged = reports.upload_survey_merge(spark, tables, scratch + "/new")
    rejected = spark.read.parquet(scratch + "/new/rejected").count()
    for folder in ("/new", "/other"):
        assert same(merged, reports.upload_survey_merge(spark, tables, scratch + folder))
        assert spark.read.parquet(scratch + folder + "/rejected").count() == rejected
    survey = reports.latest_response_per_respondent(spark, tables)
    assert merged.count() == merged.select("respondent_id").distinct().count()
    assert survey.join(merged, "respondent_id", "left_anti").isEmpty()
    both = survey.alias("s").join(merged.alias("m"), "respondent_id")
    assert both.where("m.submitted_at < s.submitted_at").isEmpty()
    assert not merged.where("upload_id is not null").isEmpty()


def test_loading_deliveries_again_adds_nothing(spark, data_root, scratch):
    once = reports.ingest_responses(spark, f"{data_root}/odd", scratch + "/t").count()
    both = reports.ingest_responses(spark, f"{data_root}/sf0.001", scratch + "/t").count()
    again = reports.ingest_responses(spark, f"{data_root}/odd", scratch + "/t")
    assert once < both == again.count() == again.select("response_id").distinct().count()
