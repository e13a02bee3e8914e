"""Boosted trees on weighted cells: tiny training sets fit, and weights stand for repeated rows."""

from __future__ import annotations

import pytest

from bankpulse.operators import models


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, channel string, country string, device string, "
                                       "age_band string, y int")


def test_fit_on_fewer_cells_than_levels(spark):
    train = _rows(spark, [(1, "a", "FR", "ios", "18-24", 1), (2, "b", "FR", "ios", "18-24", 0),
                          (3, "c", None, "ios", "18-24", 0)])
    clf = models.fit_classifier(train, "y", max_iter=5)
    got = {r["channel"]: r["p"] for r in models.predict_probability(clf, train, "p").collect()}
    assert all(0.0 < p < 1.0 for p in got.values())
    assert got["a"] > got["b"] and got["a"] > got["c"]
    reg = models.fit_regressor(train, "y", max_iter=5)
    assert models.predict_value(reg, train, "v").count() == 3


def test_repeated_rows_equal_weights(spark):
    base = [(i, "a" if i % 2 else "b", "FR", "ios", "25-34", int(i % 3 == 0)) for i in range(40)]
    doubled = base + [(100 + r[0],) + r[1:] for r in base]
    p1 = {r["user_id"]: r["p"] for r in
          models.predict_probability(models.fit_classifier(_rows(spark, base), "y", max_iter=5), _rows(spark, base), "p").collect()}
    p2 = {r["user_id"]: r["p"] for r in
          models.predict_probability(models.fit_classifier(_rows(spark, doubled), "y", max_iter=5), _rows(spark, base), "p").collect()}
    for k in p1:
        assert p1[k] == pytest.approx(p2[k], abs=1e-9)


def test_features_of_many_levels_are_fitted(spark):
    rows = [(f"level {i % 300}", i % 2 if i % 300 < 150 else 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "channel string, y int")
    model = models.fit_classifier(df, "y", ["channel"], max_iter=3)
    share = {r.channel: r.p for r in models.predict_probability(model, df.distinct(), "p", ["channel"]).collect()}
    assert min(p for c, p in share.items() if int(c.split()[1]) >= 150) > max(p for c, p in share.items() if c == "level 0")
