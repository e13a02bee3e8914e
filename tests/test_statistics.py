"""Known answers and properties of the experiment statistics, checked against NumPy on rows the
tests build themselves."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankpulse.functions import stats
from bankpulse.operators import experiment as E


def _subjects(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, experiment_id string, variant string, channel string, "
                                       "device string, conv_14d boolean, margin_60d_eur double, bonus_cost_eur double")


def _random_rows(seed=3, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        arm = "treatment" if rng.random() < 0.5 else "control"
        ch = ["organic", "referral", "paid_social"][int(rng.integers(0, 3))]
        dev = ["ios", "android"][int(rng.integers(0, 2))]
        p = 0.4 + (0.1 if arm == "treatment" else 0.0) + (0.1 if ch == "referral" else 0.0)
        y = bool(rng.random() < p)
        m = float(rng.normal(5.0 if arm == "treatment" else 4.0, 3.0))
        rows.append((i, "exp1", arm, ch, dev, y, m, 10.0 if arm == "treatment" and y else 0.0))
    return rows


def test_two_proportion_known_answer(spark):
    rows = _random_rows()
    df = E.proportion_test(_subjects(spark, rows)).collect()[0]
    t = [r for r in rows if r[2] == "treatment"]
    c = [r for r in rows if r[2] == "control"]
    p1, p0 = sum(r[5] for r in t) / len(t), sum(r[5] for r in c) / len(c)
    pp = (sum(r[5] for r in t) + sum(r[5] for r in c)) / len(rows)
    z = (p1 - p0) / math.sqrt(pp * (1 - pp) * (1 / len(t) + 1 / len(c)))
    se = math.sqrt(p1 * (1 - p1) / len(t) + p0 * (1 - p0) / len(c))
    assert df["delta"] == pytest.approx(p1 - p0)
    assert df["z"] == pytest.approx(z)
    assert df["ci_low"] == pytest.approx(p1 - p0 - 1.96 * se)
    assert df["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_swapping_arms_flips_the_sign(spark):
    rows = _random_rows()
    swapped = [(r[0], r[1], "control" if r[2] == "treatment" else "treatment") + r[3:] for r in rows]
    a = E.proportion_test(_subjects(spark, rows)).collect()[0]
    b = E.proportion_test(_subjects(spark, swapped)).collect()[0]
    assert a["delta"] == pytest.approx(-b["delta"])
    assert a["p_value"] == pytest.approx(b["p_value"])


def test_sample_ratio_matches_chi_square(spark):
    rows = [(i, "e", "treatment" if i < 60 else "control", "organic", "ios", False, 0.0, 0.0) for i in range(100)]
    r = E.sample_ratio_test(_subjects(spark, rows)).collect()[0]
    assert (r["n_treatment"], r["n_control"]) == (60, 40)
    assert r["chi2"] == pytest.approx(4.0)
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(2.0)), rel=1e-9)


def test_welch_test_matches_hand_computation(spark):
    rows = _random_rows(seed=5)
    r = E.mean_test(_subjects(spark, rows)).collect()[0]
    t = np.array([x[6] for x in rows if x[2] == "treatment"])
    c = np.array([x[6] for x in rows if x[2] == "control"])
    a1, a0 = t.var(ddof=1) / len(t), c.var(ddof=1) / len(c)
    tstat = (t.mean() - c.mean()) / math.sqrt(a1 + a0)
    assert r["delta"] == pytest.approx(t.mean() - c.mean())
    # With hundreds of degrees of freedom the t tail is close to the normal tail.
    assert r["welch_p"] == pytest.approx(math.erfc(abs(tstat) / math.sqrt(2)), abs=2e-3)
    bonus = np.array([x[7] for x in rows if x[2] == "treatment"])
    assert r["delta_excl_bonus"] == pytest.approx((t + bonus).mean() - c.mean())


def test_adjusted_effect_raw_equals_difference_in_means(spark):
    rows = _random_rows(seed=8)
    out = {r["model"]: r for r in E.adjusted_effect(_subjects(spark, rows), covariates=("channel", "device")).collect()}
    t = [r[5] for r in rows if r[2] == "treatment"]
    c = [r[5] for r in rows if r[2] == "control"]
    assert out["raw"]["effect"] == pytest.approx(np.mean(t) - np.mean(c))
    assert out["adjusted"]["n"] == len(rows)
    assert out["adjusted"]["variance_reduction"] == pytest.approx(1 - (out["adjusted"]["se"] / out["raw"]["se"]) ** 2)


def test_bootstrap_is_repeatable_and_ignores_partitioning(spark):
    df = _subjects(spark, _random_rows(seed=2))
    a = E.bootstrap_ci(df, replicates=200, seed=1).collect()[0]
    b = E.bootstrap_ci(df.repartition(7), replicates=200, seed=1).collect()[0]
    assert (a["ci_low"], a["ci_high"]) == pytest.approx((b["ci_low"], b["ci_high"]))
    assert a["ci_low"] < a["ci_high"]


def test_wilson_bounds_and_tails(spark):
    lo, hi = stats.wilson_bounds(F.lit(8), F.lit(10))
    lo0, hi0 = stats.wilson_bounds(F.lit(0), F.lit(0))
    r = spark.range(1).select(lo.alias("lo"), hi.alias("hi"), lo0.alias("lo0"), hi0.alias("hi0"),
                              stats.chi2_upper(F.lit(3.841458820694124), F.lit(1.0)).alias("q"),
                              stats.student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("tp")).collect()[0]
    z, n, p = 1.96, 10, 0.8
    centre, half = p + z * z / (2 * n), z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    assert r["lo"] == pytest.approx((centre - half) / (1 + z * z / n))
    assert r["hi"] == pytest.approx((centre + half) / (1 + z * z / n))
    assert (r["lo0"], r["hi0"]) == (0.0, 1.0)
    assert r["q"] == pytest.approx(0.05, rel=1e-9)
    assert r["tp"] == pytest.approx(0.0733880347707, rel=1e-6)


def test_binomial_loglik_edges(spark):
    r = spark.range(1).select(stats.binomial_loglik(F.lit(0), F.lit(5)).alias("a"),
                              stats.binomial_loglik(F.lit(5), F.lit(5)).alias("b"),
                              stats.binomial_loglik(F.lit(0), F.lit(0)).alias("c"),
                              stats.binomial_loglik(F.lit(2), F.lit(4)).alias("d")).collect()[0]
    assert (r["a"], r["b"], r["c"]) == (0.0, 0.0, 0.0)
    assert r["d"] == pytest.approx(4 * math.log(0.5))


def test_adjusted_effect_worked_example(spark):
    rows = [(i, "e", "treatment", "organic", "ios", i < 70, 0.0, 0.0) for i in range(100)]
    rows += [(100 + i, "e", "control", "organic", "ios", i < 60, 0.0, 0.0) for i in range(100)]
    raw = {r["model"]: r for r in E.adjusted_effect(_subjects(spark, rows), covariates=("channel",)).collect()}["raw"]
    assert raw["n"] == 200
    assert raw["effect"] == pytest.approx(0.1)
    assert raw["se"] == pytest.approx(0.067420, abs=5e-7)


def test_interaction_test_is_quiet_without_interaction(spark):
    rows = []
    for ch in ("a", "b", "c"):
        for arm, k in (("treatment", 60), ("control", 50)):
            rows += [(len(rows) + i, "e", arm, ch, "ios", i < k, 0.0, 0.0) for i in range(100)]
    r = E.interaction_test(_subjects(spark, rows), covariates=("device",)).collect()[0]
    assert r["df"] == 2 and r["n"] == 600
    assert r["wald"] == pytest.approx(0.0, abs=1e-9) and r["p_value"] == pytest.approx(1.0)


def test_grouped_regression_equals_separate_runs(spark):
    a = _random_rows(seed=21, n=300)
    b = [(r[0] + 1000, "exp2") + r[2:] for r in _random_rows(seed=22, n=250)]
    both = _subjects(spark, a + b)
    grouped = {(r["experiment_id"], r["model"]): r for r in
               E.adjusted_effect(both, covariates=("channel", "device"), by=["experiment_id"]).collect()}
    for exp, rows in (("exp1", a), ("exp2", b)):
        alone = {r["model"]: r for r in E.adjusted_effect(_subjects(spark, rows), covariates=("channel", "device")).collect()}
        for model in ("raw", "adjusted"):
            assert grouped[(exp, model)]["effect"] == pytest.approx(alone[model]["effect"], rel=1e-12)
            assert grouped[(exp, model)]["se"] == pytest.approx(alone[model]["se"], rel=1e-12)
    inter = {r["experiment_id"]: r for r in E.interaction_test(both, covariates=("device",), by=["experiment_id"]).collect()}
    alone = E.interaction_test(_subjects(spark, a), covariates=("device",)).collect()[0]
    assert inter["exp1"]["wald"] == pytest.approx(alone["wald"], rel=1e-9)
