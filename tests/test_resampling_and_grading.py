"""Exact resampling, guardrails per channel, filled curves, breaks and payouts on hand-built rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import types as T

from bankpulse.operators import changepoint as C
from bankpulse.operators import experiment as E
from bankpulse.operators import grading as G
from bankpulse.operators import retention as R
from bankpulse.operators.payouts import reconcile_payouts
from bankpulse.sources.tables import SchemaMismatch, check_schema


@pytest.mark.parametrize("bucket_rows", [50_000, 20])
def test_bootstrap_agrees_with_resampling_in_memory(spark, bucket_rows):
    rng = np.random.default_rng(1)
    for n1, n0 in ((4, 2), (150, 120)):
        y1, y0 = rng.normal(3, 5, n1), rng.normal(1, 4, n0)
        rows = [("x", i, "treatment", float(y)) for i, y in enumerate(y1)] + [("x", 1000 + i, "control", float(y)) for i, y in enumerate(y0)]
        got = E.bootstrap_ci(spark.createDataFrame(rows, "experiment_id string, user_id long, variant string, margin_60d_eur double"),
                             bucket_rows=bucket_rows).first()
        draws = rng.choice(y1, (100_000, n1)).mean(1) - rng.choice(y0, (100_000, n0)).mean(1)
        se = np.sqrt(y1.var(ddof=1) / n1 + y0.var(ddof=1) / n0)
        assert got.replicates == 10_000
        assert abs(got.ci_low - np.percentile(draws, 2.5)) < 0.15 * se
        assert abs(got.ci_high - np.percentile(draws, 97.5)) < 0.15 * se


def test_null_replays_keep_their_error_at_any_arm_size(spark):
    for size in (300, 2_000_000):
        rows = [(dt.date(2025, 1, 1 + d), arm, size, size // 2) for d in range(5) for arm in ("treatment", "control")]
        daily = spark.createDataFrame(rows, "assigned_date date, variant string, n_assigned long, n_converted_14d long")
        replays = E.null_replays(daily, 0.5, 4000)
        assert replays.count() == 20_000
        risk = [r.naive_fpr for r in E.peeking_risk(replays).orderBy("look").collect()]
        assert risk == sorted(risk)
        assert abs(risk[0] - 0.05) < 0.018 and abs(risk[4] - 0.142) < 0.03  # known rates of 1 and 5 even looks


def test_interval_without_spread_and_channels_with_one_arm(spark):
    rows = [("x", "a", v, 1) for v in ("treatment", "control") for _ in range(5)] + [("x", "b", "treatment", 0)]
    s = spark.createDataFrame(rows, "experiment_id string, channel string, variant string, conv_14d int")
    one = E.proportion_test(s.where("channel = 'a'")).first()
    assert (one.delta, one.ci_low, one.ci_high) == (0, 0, 0)
    assert E.segment_effects(s.where("channel = 'a'")).first().ci_low is None
    assert {r.channel for r in E.in_comparable_segments(s).collect()} == {"a"}


def test_filled_curve_keeps_empty_cohorts(spark):
    d = lambda m: dt.date(2026, m, 1)
    triangle = spark.createDataFrame([(d(1), "a", 0, 300, 300), (d(1), "a", 1, 300, 150), (d(2), "a", 0, 200, 200)],
                                     "activation_month date, channel string, months_since_activation long, cohort_size long, n_active long")
    cohorts = spark.createDataFrame([(d(1), "a", 300), (d(2), "a", 200), (d(1), "b", 10)], "activation_month date, channel string, cohort_size long")
    got = {r.k: (r.n_cohorts, r.active, r.total, r.retention) for r in R.retention_curve_filled(triangle, cohorts, end_month="2026-04-01").collect()}
    assert got == {0: (2, 500, 500, 1.0), 1: (2, 150, 500, 0.3), 2: (2, 0, 500, 0.0), 3: (1, 0, 300, 0.0)}


def test_all_breaks_of_a_series(spark):
    start = dt.date(2025, 1, 1)
    level = lambda i: 90 if i < 60 or i >= 120 else 60
    rows = [("android", None, start + dt.timedelta(i), i, 100, level(i)) for i in range(180)]
    rows += [("ios", "id", start + dt.timedelta(i), i, 100, 80) for i in range(180)]
    series = spark.createDataFrame(rows, "platform string, doc_type string, decision_date date, day_index long, n_decisions long, n_approved long")
    got = [(r.platform, (r.break_date - start).days, r.level_before, r.level_after, r.direction)
           for r in C.all_breaks(series).orderBy("break_date").collect()]
    assert got == [("android", 60, 0.9, 0.6, "drop"), ("android", 120, 0.6, 0.9, "rise")]


def test_incident_grading(spark):
    found = spark.createDataFrame([("a", None, dt.date(2025, 7, 10), dt.date(2025, 9, 3), 0.68, 0.9), ("b", "x", dt.date(2025, 1, 1), None, 0.5, None)],
                                  "platform string, doc_type string, break_date date, recovery_date date, level_during double, level_after double")
    known = spark.createDataFrame([("a", None, "2025-07-14", "2025-09-03", 0.67, 0.93), ("c", "x", "2025-07-14", "2025-09-03", 0.67, 0.93)],
                                  "platform string, doc_type string, start string, end string, level_during double, level_after double")
    got = {r.platform: (r.is_known, r.is_detected, r.break_gap_days, r.passed) for r in G.incident_recovery(found, known, max_gap=0.031).collect()}
    assert got == {"a": (True, True, -4, True), "b": (False, True, None, False), "c": (True, False, None, False)}


def test_payouts(spark):
    day = lambda n: dt.datetime(2025, 10, n)
    assigned = spark.createDataFrame([(i, "treatment" if i < 6 else "control", day(1)) for i in range(1, 8)], "user_id long, variant string, assigned_ts timestamp_ntz")
    topups = spark.createDataFrame([(1, 1, day(3), 25.0), (2, 2, day(3), 25.0), (3, 3, day(15), 25.0), (4, 4, day(2), 5.0), (5, 4, day(3), 50.0),
                                    (6, 5, day(2), 20.0), (7, 6, day(2), 20.0)], "topup_id long, user_id long, topup_ts timestamp_ntz, amount_eur double")
    paid = spark.createDataFrame([(1, 10.0), (3, 10.0), (5, 10.0), (5, 10.0), (6, 10.0), (99, 10.0)], "user_id long, amount_eur double")
    got = {r.user_id: (r.due_eur, r.paid_eur, r.status) for r in reconcile_payouts(assigned, topups, paid).collect()}
    assert got == {1: (10, 10, "settled"), 2: (10, 0, "unpaid"), 3: (0, 10, "not_due"), 5: (10, 20, "overpaid"), 6: (0, 10, "not_due"), 99: (0, 10, "not_due")}


def test_undeclared_columns_fail():
    declared = T.StructType([T.StructField("a", T.LongType())])
    check_schema(declared, declared, "t")
    with pytest.raises(SchemaMismatch, match="undeclared column b"):
        check_schema(T.StructType([*declared.fields, T.StructField("b", T.LongType())]), declared, "t")
