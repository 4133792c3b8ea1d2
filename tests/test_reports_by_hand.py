"""Reports over a small made-up survey; every expected row is worked out by hand from the answers below."""

import datetime

import pytest

from canvass.plans import reports
from canvass.schema import RESPONSES_SCHEMA
from tests.oracle import norm

COLUMNS = {
    "persona": "persona_label", "age": "q1_age_group", "weeks": "q2_activity_last_4weeks", "tier": "q3_city_tier", "income": "q4_monthly_income",
    "goal": "q5_fitness_goal", "active": "q7_activity_level", "home": "q8_workout_home_workout", "gym": "q8_workout_gym_weights",
    "yoga": "q8_workout_yoga_pilates", "motivation": "q10_motivation_score", "efficacy": "q12_self_efficacy_score",
    "barrier": "q18_biggest_barrier", "spend": "q19_current_fitness_spend", "wtp": "q20_willingness_to_pay", "intent": "q25_subscription_intent",
}
SCALES = {
    "age": ["18-24", "25-34"], "weeks": ["0 times", "1-4 times", "5-8 times"], "income": ["Below 25000", "25000-50000", "50000-100000"],
    "active": ["Sedentary", "Active", "Athlete"], "spend": ["0", "1-500", "501-1500"], "wtp": ["0", "1-299", "1000+/month"],
}
ANSWERS = [
    # Respondent 1 says athlete, but did nothing for four weeks, and would pay most while spending nothing.
    ("Busy Bee", "18-24", "0 times", "Metro", "25000-50000", "Lose weight", "Athlete", 1, 1, 0, 5, 4, "Time", "0", "1000+/month", "Interested"),
    # Income missing: most of Metro say 25000-50000.
    ("Busy Bee", "25-34", "1-4 times", "Metro", "NA", "Lose weight", "Active", 1, 0, None, 3, 2, "Cost", "1-500", "1-299", "Undecided"),
    # Income missing, and nobody else in the tier gave any.
    ("Calm Cat", "25-34", "5-8 times", "Tier 2", None, "Gain muscle", "Active", 0, 1, 1, 2, 3, "Cost", "501-1500", "0", "Not Interested"),
    ("Busy Dog", None, "1-4 times", "Metro", "25000-50000", None, "Athlete", 1, 1, 0, 4, None, "", "501-1500", "1000+/month", "Interested"),
    ("null", "65+", "0 times", None, "Below 25000", "Lose weight", "Sedentary", None, None, None, None, 5, "Time", None, "1-299", "Interested"),
    # No listed intent, so outside the default segment.
    ("Calm Cat", "18-24", "0 times", "Metro", "Below 25000", "Gain muscle", "Sedentary", 1, 1, 1, 1, 1, "Time", "0", "0", "Maybe"),
]
SECONDS = {1: 30, 2: 1800, 3: 7200, 4: 2 * 86400, 5: 8 * 86400, 6: -5}
COLLECTORS = {1: 1, 2: 1, 3: 2, 4: None, 5: 9, 6: 2}


def _response(number, respondent, day, seconds, **answers):
    sent = day and datetime.datetime(2026, *day, 12, tzinfo=datetime.timezone.utc)
    row = dict.fromkeys(RESPONSES_SCHEMA.names) | {COLUMNS[k]: v for k, v in answers.items()}
    received = (sent or datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)) + datetime.timedelta(seconds=seconds)
    row |= {"response_id": number, "respondent_id": respondent, "collector_id": COLLECTORS.get(respondent), "submitted_at": sent, "received_at": received}
    return tuple(row.values())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("survey"))
    rows = [_response(10 * i, i, (1 if i < 4 else 2, i), SECONDS[i], **dict(zip(COLUMNS, a))) for i, a in enumerate(ANSWERS, 1)]
    rows += [rows[0]]  # delivered twice
    rows += [_response(99, 2, (1, 1), 30, persona="Calm Cat", intent="Interested", income="Below 25000", tier="Metro")]  # replaced later
    rows += [_response(71, 7, (1, 1), 1, motivation=9, intent="Interested"), _response(72, None, (1, 1), 1), _response(73, 7, None, 1), _response(74, 7, (1, 1), 1, gym=2)]
    save = lambda data, schema, name: spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    save(rows, RESPONSES_SCHEMA, "responses")
    save([(COLUMNS[q], v, i) for q, levels in SCALES.items() for i, v in enumerate(levels, 1)], "question string, level string, position int", "scale_levels")
    save([(COLUMNS[c], c.title(), "q8_workout_") for c in ("home", "gym", "yoga")], "column_name string, label string, family string", "option_labels")
    save([(1, "web"), (2, "app"), (3, "web")], "collector_id long, channel string", "collectors")
    return folder


ORDERED = {
    "age_distribution": [("18-24", 1, 1), ("25-34", 2, 2), ("65+", 1, None)],
    "income_distribution": [("Below 25000", 1, 1), ("25000-50000", 3, 2), ("50000-100000", 1, 3)],
    "spend_distribution": [("0", 1, 1), ("1-500", 1, 2), ("501-1500", 2, 3)],
    "wtp_distribution": [("0", 1, 1), ("1-299", 2, 2), ("1000+/month", 2, 3)],
    "activity_funnel": [("Sedentary", 1, 1), ("Active", 2, 2), ("Athlete", 2, 3)],
    "barrier_frequency": [("Cost", 2, 1), ("Time", 2, 2)],
    "goal_frequency": [("Lose weight", 3, 1), ("Gain muscle", 1, 2)],
    "age_by_intent": [("18-24", "Interested", 1, 1), ("25-34", "Not Interested", 1, 2), ("25-34", "Undecided", 1, 2), ("65+", "Interested", 1, None)],
    "wtp_by_persona": [("Calm Cat", "0", 1, 1), ("Busy Bee", "1-299", 1, 2), ("Busy Bee", "1000+/month", 1, 3), ("Busy Dog", "1000+/month", 1, 3)],
    "persona_summary": [
        ("Busy Bee", 1, 2, "50.0%", "2.50", "3.00", "4.00", "Cost", "Lose weight"), ("Calm Cat", 2, 1, "0.0%", "1.00", "3.00", "2.00", "Cost", "Gain muscle"),
        ("Busy Dog", 3, 1, "100.0%", "3.00", None, "4.00", None, None),
    ],
}
UNORDERED = {
    "respondent_counts": [(6, 5, 65)],
    "filter_options": [("persona_label", v) for v in ("Busy Bee", "Busy Dog", "Calm Cat", None)] + [("q3_city_tier", v) for v in ("Metro", "Tier 2", None)],
    "off_scale_answers": [("q1_age_group", "65+", 1)],
    "city_tier_composition": [("Metro", 3, 0.75), ("Tier 2", 1, 0.25)],
    "intent_split": [("Interested", 3, 0.6), ("Undecided", 1, 0.2), ("Not Interested", 1, 0.2)],
    # The respondent without a persona counts in the total.
    "persona_share": [("Busy Bee", 2, 40.0), ("Busy Dog", 1, 20.0), ("Calm Cat", 1, 20.0)],
    "city_by_intent": [("Metro", "Interested", 2), ("Metro", "Undecided", 1), ("Tier 2", "Not Interested", 1)],
    "intent_share_by_persona": [("Busy Bee", "Interested", 1, 50.0), ("Busy Bee", "Undecided", 1, 50.0), ("Busy Dog", "Interested", 1, 100.0), ("Calm Cat", "Not Interested", 1, 100.0)],
    "intent_share_by_barrier": [("Time", "Interested", 2, 100.0), ("Cost", "Undecided", 1, 50.0), ("Cost", "Not Interested", 1, 50.0)],
    "noise_by_activity": [("Athlete", "Noise (inconsistent)", 2), ("Active", "Clean", 2), ("Sedentary", "Clean", 2)],
    "outliers_by_wtp": [("1000+/month", "Outlier (aspirational)", 1), ("1000+/month", "Normal", 1), ("1-299", "Normal", 2), ("0", "Normal", 2)],
    # Columns: n, quartiles and whiskers.
    "motivation_box_by_intent": [("Interested", 2, 4.0, 4.5, 5.0, 4.0, 5.0), ("Undecided", 1, *[3.0] * 5), ("Not Interested", 1, *[2.0] * 5)],
    "monthly_intent_trend": [("2026-01", "Interested", 1, 33.3), ("2026-01", "Undecided", 1, 33.3), ("2026-01", "Not Interested", 1, 33.3), ("2026-02", "Interested", 2, 100.0)],
    # Columns: noise, outliers, missing income and interest in per cent, income before it was filled.
    "collector_quality_scorecard": [
        (1, "web", 2, 50.0, 50.0, 50.0, 50.0), (2, "app", 2, 0.0, 0.0, 50.0, 0.0), (9, None, 1, 0.0, 0.0, 0.0, 100.0), (None, None, 1, 100.0, 0.0, 0.0, 100.0)],
    "collector_channel_summary": [("web", 1, 2, 50.0, 50.0, 50.0, 50.0), ("app", 1, 2, 0.0, 0.0, 50.0, 0.0), (None, 1, 2, 50.0, 0.0, 0.0, 100.0)],
    "duplicate_submission_audit": [(2, 2, datetime.datetime(2026, 1, 1, 12), datetime.datetime(2026, 1, 2, 12), 20)],
    "late_arrival_profile": [(b, n, n / 7) for b, n in (("negative", 1), ("under_1m", 2), ("1m_to_1h", 1), ("1h_to_1d", 1), ("1d_to_7d", 1), ("over_7d", 1))],
}


@pytest.mark.parametrize("report", ORDERED)
def test_rows_and_their_order(spark, tables, report):
    assert [tuple(map(norm, r)) for r in getattr(reports, report)(spark, tables).collect()] == ORDERED[report]


@pytest.mark.parametrize("report", UNORDERED)
def test_rows(spark, tables, report):
    found = [tuple(map(norm, r)) for r in getattr(reports, report)(spark, tables).collect()]
    assert sorted(found, key=repr) == sorted([tuple(map(norm, r)) for r in UNORDERED[report]], key=repr)


def test_workouts(spark, tables):
    totals = [tuple(r) for r in reports.workout_totals(spark, tables).collect()]
    assert [r[2:] for r in totals] == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (1, 6), (3, 7), (3, 8)]
    assert [r[1] for r in totals[5:]] == ["Yoga", "Gym", "Home"]
    cells = {tuple(r)[:2]: r["pct_sum"] for r in reports.workout_heatmap_cells(spark, tables).collect()}
    # Busy Bee and Busy Dog share a first word, so their rates add up.
    assert {k: v for k, v in cells.items() if k[1]} == {
        ("Busy", "Home"): 200.0, ("Busy", "Gym"): 150.0, ("Busy", "Yoga"): 0.0, ("Calm", "Home"): 0.0, ("Calm", "Gym"): 100.0, ("Calm", "Yoga"): 100.0}
    pairs = {(r.option_a, r.option_b): (r.both, r.support, r.lift) for r in reports.workout_cooccurrence(spark, tables).collect()}
    assert pairs[COLUMNS["gym"], COLUMNS["home"]] == (2, 0.4, pytest.approx(0.4 / 0.36))


def test_rejected_rows_name_the_first_rule_they_break(spark, tables):
    found = {r["response_id"]: r["reason"] for r in reports.quarantine_responses(spark, tables).collect()}
    assert found == {71: "rating_out_of_range", 72: "no_respondent", 73: "no_submit_time", 74: "flag_not_binary"}


def test_another_segment(spark, tables):
    chosen = {"persona_label": ["Calm Cat", None], "q25_subscription_intent": None}
    found = [tuple(r) for r in reports.income_distribution(spark, tables, chosen).collect()]
    assert found == [("Below 25000", 2, 1), ("50000-100000", 1, 3)]
