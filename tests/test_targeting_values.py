"""Covariate adjustment, uplift ranking, monitoring, grading and incident cost against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpulse.operators import changepoint, cuped, experiment, grading, uplift
from bankpulse.sources.tables import SCHEMAS, stage

T, D = dt.datetime, dt.date
SUBJECT = "user_id long, variant string, conv_14d int, redeemed boolean, channel string"


def arm(i: int) -> str:
    return "treatment" if i % 2 else "control"


def test_cuped_example(spark):
    rows = [(float(y), float(x), "treatment" if i >= 3 else "control") for i, (y, x) in enumerate(zip((1, 2, 4, 3, 5, 6), (1, 2, 3, 1, 2, 4)))]
    r = cuped.cuped(spark.createDataFrame(rows, "y double, x double, variant string"), "y", "x").first()
    assert (r.theta, r.delta_cuped, r.se_cuped) == pytest.approx((1.492683, 1.835772, 0.618421), abs=1e-6)
    assert r.delta_raw == pytest.approx(7 / 3) and r.ci_high - r.ci_low == pytest.approx(2 * 1.96 * 0.618421, abs=1e-4)
    assert r.variance_reduction == pytest.approx(1 - (r.se_cuped / r.se_raw) ** 2)
    constant = cuped.cuped(spark.createDataFrame([(y, 1.0, v) for y, _, v in rows], "y double, x double, variant string"), "y", "x").first()
    assert constant.theta == 0 and constant.delta_cuped == pytest.approx(constant.delta_raw)


def test_history_is_approved_before_the_experiment_and_unassigned(spark):
    profile = spark.createDataFrame([
        (1, True, T(2025, 1, 10), T(2025, 1, 23), None), (2, True, T(2025, 1, 10), T(2025, 1, 24), None),
        (3, True, T(2025, 5, 1), None, None), (4, True, T(2025, 1, 1), None, T(2025, 5, 1)), (5, False, None, None, None)],
        "user_id long, is_kyc_approved boolean, kyc_approved_ts timestamp_ntz, first_topup_ts timestamp_ntz, assigned_ts timestamp_ntz")
    profile = profile.selectExpr("*", "'a' channel", "'FR' country", "'ios' device", "'25-34' age_band")
    # 60 days from 10 January end on 11 March.
    ledger = spark.createDataFrame([(1, D(2024, 12, 1), 100.0), (1, D(2025, 1, 1), 1.0), (1, D(2025, 3, 1), 2.0), (1, D(2025, 4, 1), 100.0)],
                                   "user_id long, month date, contribution_margin_eur double")
    subjects = spark.createDataFrame([(4, T(2025, 5, 1))], "user_id long, assigned_ts timestamp_ntz")
    got = {r.user_id: (r.conv_14d, r.margin_60d_proxy) for r in cuped.pre_experiment_cohort(profile, ledger, subjects).collect()}
    assert got == {1: (True, 3.0), 2: (False, 0.0)}


def test_model_quality_examples(spark):
    scores = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, 0.1)], "y int, s double")
    assert cuped.auc_by_score(scores, "y", "s").first().auc == pytest.approx((1 + 2 + 0.5) / 6)
    values = spark.createDataFrame([(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)], "y double, p double")
    assert cuped.r_squared(values, "y", "p").first().r2 == pytest.approx(1 - 1.5 / 29.1875)
    split = cuped.holdout_split(spark.range(10).withColumnRenamed("id", "user_id"))
    assert split.where("is_test").count() == 3


def test_split_holds_out_half_of_every_stratum(spark):
    rows = [(i, "treatment" if i < 5 else "control", 0) for i in range(9)]
    held = lambda r: {x.user_id: x.is_eval for x in uplift.stratified_split(
        spark.createDataFrame(r, "user_id long, variant string, conv_14d int")).collect()}
    first = held(rows)
    assert sum(first.values()) == 5 and sum(first[i] for i in range(5)) == 3
    assert first == held(rows[::-1])


def test_two_models_find_the_channel_that_responds(spark):
    rows = [(c * 1000 + i, arm(i), int(i // 2 % 10 < (8 if i % 2 and c else 3)), "ab"[c]) for c in (0, 1) for i in range(400)]
    subjects = spark.createDataFrame(rows, "user_id long, variant string, conv_14d int, channel string").selectExpr(
        "*", "'FR' country", "'ios' device", "'25-34' age_band")
    split = subjects.selectExpr("user_id", "user_id % 1000 >= 200 is_eval")
    scores = uplift.t_learner(subjects, split).collect()
    assert len(scores) == 800
    for r in scores:
        assert r.tau_hat == pytest.approx(r.p1 - r.p0) and abs(r.tau_hat - (0.5 if r.user_id >= 1000 else 0)) < 0.1


def test_profit_and_incentive_per_channel(spark):
    subjects = spark.createDataFrame([(1, "treatment", 1, True, "a"), (2, "treatment", 0, False, "a"), (3, "control", 0, True, "a"),
                                      (4, "treatment", 0, True, "b")], SUBJECT)
    ltv = spark.createDataFrame([("a", 30.0), ("b", 90.0)], "channel string, ltv36_eur double")
    scores = spark.createDataFrame([(1, 0.5, True), (4, 0.1, False)], "user_id long, tau_hat double, is_eval boolean")
    assert {r.user_id: (r.expected_cost, r.profit_score) for r in uplift.profit_scores(scores, subjects, ltv).collect()} == {1: (5, 10), 4: (10, -1)}
    effects = spark.createDataFrame([("a", 0.25), ("b", -0.1)], "channel string, delta double")
    got = {r.channel: (r.cost_per_treated_eur, r.cost_per_incremental_eur, r.pays_back)
           for r in experiment.incentive_economics(subjects, effects, ltv).collect()}
    assert got == {"a": (5, 20, True), "b": (10, None, False)}


def test_groups_of_equal_scores_and_top_slice(spark):
    subjects = spark.createDataFrame([(i, arm(i), int(i == 1), i == 1, "b" if i < 3 else "a") for i in range(1, 24)], SUBJECT)
    scored = spark.createDataFrame([(i, 0.2, 40.0, True) for i in range(23, 0, -1)] + [(99, 9.0, 40.0, False)],
                                   "user_id long, tau_hat double, ltv36_eur double, is_eval boolean")
    groups = uplift.uplift_groups(scored, subjects, "tau_hat").orderBy("grp").collect()
    assert [g.n for g in groups] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    g = groups[0]
    assert (g.n_treatment, g.n_control, g.uplift, g.redemption, g.profit_per_user_eur, g.top_channel) == (2, 1, 0.5, 0.5, 15, "b")
    assert g.se == pytest.approx((0.25 / 2) ** 0.5)
    top, whole = uplift.top_slice_economics(scored, subjects).orderBy("n").collect()
    assert (top.slice, top.n, whole.slice, whole.n) == ("top", 7, "all", 23)
    assert (top.uplift, top.value_per_user_eur, top.cost_per_user_eur) == pytest.approx((1 / 4, 10, 2.5))
    assert (whole.uplift, whole.cost_per_user_eur) == pytest.approx((1 / 12, 10 / 12))


def test_qini_curve(spark):
    subjects = spark.createDataFrame([(i, arm(i), int(i % 2 and i <= 10), False, "a") for i in range(1, 21)], SUBJECT)
    scored = spark.createDataFrame([(i, -float(i), True) for i in range(1, 21)], "user_id long, tau_hat double, is_eval boolean")
    got = {r.m: r for r in uplift.qini(scored, subjects).collect()}
    gap = {m: m * min(1, 5 / ((m + 1) // 2)) - m / 2 for m in range(2, 21)}
    assert got[1].incremental is None and got[1].baseline == 0.5
    assert {m: got[m].gap for m in gap} == pytest.approx(gap)
    assert got[20].qini_area == pytest.approx(sum((gap[m] + gap[m - 1]) / 2 * 0.05 for m in range(3, 21)))


def test_best_prefix_of_groups(spark):
    rows = [("a", 1, 10, 2.0), ("a", 2, 10, None), ("a", 3, 10, 1.0), ("a", 4, 40, -1.0), ("a", 5, 40, 1.0), ("b", 1, 10, -1.0), ("b", 2, 5, 1.0)]
    got = {r.ranking: tuple(r)[1:] for r in uplift.best_policy(
        spark.createDataFrame(rows, "ranking string, grp int, n long, profit_per_user_eur double")).collect()}
    assert got == {"a": (0.3, 30.0, True), "b": (0.0, 0.0, True)}


def test_boundary_and_first_crossing(spark):
    replays = spark.createDataFrame([(i, 0, 2 + i / 100, 1.0) for i in range(40)] + [(0, 1, None, 1.0)],
                                    "replicate long, look long, z double, information double")
    limit = experiment.calibrate_boundary(replays)
    assert (limit.first().obf_constant, limit.first().final_error) == pytest.approx((2.37, 0.05))
    path = spark.createDataFrame([(0, D(2025, 1, 1), None, 0.1), (1, D(2025, 1, 2), -2.0, 0.25), (2, D(2025, 1, 3), 3.5, 0.5), (3, D(2025, 1, 4), 9.0, 1.0)],
                                 "look long, assigned_date date, z double, information double")
    r = experiment.first_crossing(path, limit).first()
    assert (r.first_naive_look, r.first_naive_date, r.first_boundary_look, r.first_boundary_date) == (1, D(2025, 1, 2), 2, D(2025, 1, 3))


def test_known_effects_are_graded(spark):
    truth = spark.createDataFrame([(1, 0.5, 0.3, True, "treatment"), (2, 0.5, 0.3, False, "control"), (3, 0.4, 0.4, False, "treatment"),
                                   (4, 0.4, 0.4, True, "control")],
                                  "user_id long, p_treatment double, p_control double, incremental_potential boolean, variant string")
    users = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b")], "user_id long, channel string")
    effects = spark.createDataFrame([("a", 0.21, 0.1, 0.3), ("b", 0.03, 0.01, 0.05), ("c", 0.0, -1.0, 1.0)],
                                    "channel string, delta double, ci_low double, ci_high double")
    assert {r.channel: r.passed for r in grading.effect_recovery(effects, truth, users).collect()} == {"a": True, "b": False, "c": False}
    traits = spark.createDataFrame([(1, 4.0), (2, 5.0), (3, 7.0), (4, 1.0)], "user_id long, lambda_effective double")
    r = grading.responder_contrast(truth, traits).first()
    assert (r.incremental_mean, r.rest_mean, r.passed) == (4, 6, True)
    scores = spark.createDataFrame([(1, 0.2, True), (3, 0.02, True), (2, 9.0, False)], "user_id long, tau_hat double, is_eval boolean")
    r = grading.uplift_calibration(scores, truth).first()
    assert (r.n, r.passed) == (2, True) and (r.mean_predicted, r.mean_true) == pytest.approx((0.11, 0.1))


def test_reconcile_rules(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k string, v double")
    actual, expected = table(("a", 1.0), ("b", 2.0), (None, None), ("c", 1.0)), table(("a", 1.05), ("b", 2.0), (None, None), ("d", 1.0))
    status = lambda **kw: {r.key_text: r.status for r in grading.reconcile(actual, expected, ["k"], "v", **kw).collect()}
    assert status() == {"a": "fail", "b": "pass", "": "pass", "c": "missing_expected", "d": "missing_actual"}
    assert status(rule="numeric", tolerance=0.1)["a"] == "pass"


def test_incident_cost(spark):
    short = spark.createDataFrame([("android", None, 100.0), ("ios", "id", 10.0)], "platform string, doc_type string, lost_approvals double")
    profile = spark.createDataFrame([("android", None, True, True, True), ("android", None, True, True, False), ("android", None, True, False, False),
                                     ("android", None, True, False, False), ("android", None, False, True, True), ("ios", "x", True, True, True)],
                                    "device string, doc_type string, is_kyc_approved boolean, has_topup boolean, is_activated boolean")
    got = {r.platform: r for r in changepoint.incident_impact(short, profile, spark.createDataFrame([(8.0,)], "margin_12m_eur double")).collect()}
    assert (got["android"].lost_activations, got["android"].lost_margin_eur) == (25, 200)
    assert got["ios"].p_topup is None and got["ios"].lost_margin_eur is None


def test_staged_rows_get_their_day_and_month(spark):
    row = (1, T(2025, 3, 31, 23, 59), "organic", "FR", "ios", "25-34")
    staged = stage(spark.createDataFrame([row, row], SCHEMAS["users"]), "users")
    added = [c for c in staged.columns if c not in SCHEMAS["users"].fieldNames()]
    assert staged.count() == 2 and added
    assert set(staged.first()[c] for c in added) <= {D(2025, 3, 31), D(2025, 3, 1)}


def test_campaign_marks_only_users_worth_the_bonus(spark):
    rows = [(c * 1000 + i, arm(i), int(i // 2 % 10 < (8 if i % 2 and c else 3)), i % 4 == 1, "ab"[c]) for c in (0, 1) for i in range(200)]
    more = ["*", "'FR' country", "'ios' device", "'25-34' age_band"]
    subjects = spark.createDataFrame(rows, SUBJECT).selectExpr(*more)
    arms = uplift.fit_arms(subjects, subjects.selectExpr("user_id", "false is_eval"))
    profile = spark.createDataFrame([(1, "a", True, False, None), (2, "b", True, False, None), (3, "b", True, True, None), (4, "b", False, False, None),
                                     (5, "b", True, False, T(2025, 1, 1)), (6, None, True, False, None)],
                                    "user_id long, channel string, is_kyc_approved boolean, has_topup boolean, assigned_ts timestamp_ntz").selectExpr(*more)
    ltv = spark.createDataFrame([("a", 40.0), ("b", 40.0)], "channel string, ltv36_eur double")
    targets = uplift.campaign_targets(profile, arms, subjects, ltv)
    got = {r.user_id: r for r in targets.collect()}
    assert {i: r.is_target for i, r in got.items()} == {1: False, 2: True, 6: False}
    assert got[2].expected_cost == 5 and got[2].profit_score == pytest.approx(40 * got[2].tau_hat - 5) and got[6].profit_score is None
    total = {r.channel: (r.n_candidates, r.n_targets, r.expected_cost_eur) for r in uplift.campaign_summary(targets).collect()}
    assert total == {"a": (1, 0, 0), "b": (1, 1, 5), None: (1, 0, 0)}
