"""Retention and lifetime value on exact inputs: a geometric curve gives back its rate."""

from __future__ import annotations

import math

import pytest

from bankpulse.operators import retention as R


def test_churn_fit_recovers_geometric_rate(spark):
    rows = [("organic", k, 1000, 1000, 0.9 ** k) for k in range(0, 25)]
    rows += [("paid", k, 10, 10, 0.0 if k > 2 else 1.0) for k in range(0, 25)]
    curve = spark.createDataFrame(rows, "channel string, k int, active bigint, total bigint, retention double")
    got = {r["channel"]: r for r in R.churn_fit(curve).collect()}
    assert got["organic"]["monthly_survival"] == pytest.approx(0.9)
    assert got["organic"]["implied_monthly_churn"] == pytest.approx(0.1)
    assert got["paid"]["monthly_survival"] is None and got["paid"]["n_points"] == 0


def test_ltv_tail_and_payback(spark):
    rows = [("organic", k, 100, 100 * 2.0 * 0.8 ** k, 2.0 * 0.8 ** k, 3.0) for k in range(0, 25)]
    margins = spark.createDataFrame(rows, "channel string, months_since_activation int, n_observable bigint, "
                                          "margin_sum_eur double, avg_margin_eur double, cac_eur double")
    ltv = R.project_ltv(margins).collect()
    by_k = {r["k"]: r for r in ltv}
    assert len(by_k) == 37
    assert by_k[36]["margin_eur"] == pytest.approx(2.0 * 0.8 ** 36, rel=1e-9)
    assert by_k[36]["cum_margin_eur"] == pytest.approx(sum(2.0 * 0.8 ** k for k in range(37)), rel=1e-9)
    assert by_k[30]["is_projected"] and not by_k[24]["is_projected"]
    cpa = spark.createDataFrame([("organic", 5.0)], "channel string, cac_per_activated_eur double")
    pb = R.payback(R.project_ltv(margins), cpa).collect()[0]
    cum = 0.0
    for k in range(37):
        cum += 2.0 * 0.8 ** k
        if cum >= 5.0:
            break
    assert pb["payback_month"] == k
    never = spark.createDataFrame([("organic", 1e6)], "channel string, cac_per_activated_eur double")
    assert R.payback(R.project_ltv(margins), never).collect()[0]["payback_month"] is None


def test_tail_missing_with_one_fit_point(spark):
    rows = [("x", k, 10, 0.0, 0.0 if k != 7 else 1.0, 1.0) for k in range(0, 25)]
    margins = spark.createDataFrame(rows, "channel string, months_since_activation int, n_observable bigint, "
                                          "margin_sum_eur double, avg_margin_eur double, cac_eur double")
    by_k = {r["k"]: r for r in R.project_ltv(margins).collect()}
    assert by_k[24]["cum_margin_eur"] == pytest.approx(1.0)
    assert by_k[25]["margin_eur"] is None and by_k[36]["ltv_36m_eur"] is None
    assert not math.isnan(by_k[24]["cum_margin_eur"])
