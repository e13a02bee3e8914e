"""Rules are counted while tables are written, and spare scans only of what no row breaks."""

from __future__ import annotations

from bankpulse.plans import quality
from bankpulse.plans.warehouse import Warehouse


def test_counts_while_writing_equal_those_of_the_checks(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, odd_dir)
    quality.watch(wh)
    for name in ("users", "experiment_assignments", "subscriptions"):
        wh.store_staged(name, str(tmp_path / name))
    wh.persisted("user_profile")
    rules = quality.row_rules()
    assert wh.broken == {name: Warehouse(spark, odd_dir).raw(t).where(rule).count() if t != "user_profile" else wh.user_profile.where(rule).count()
                         for t in ("users", "experiment_assignments", "subscriptions", "user_profile") for name, rule in rules[t].items()}
    assert any(wh.broken.values()) and not all(wh.broken.values())


def test_report_equals_that_of_the_single_checks(spark, odd_dir):
    report = {r.test_name: r.n_violations for r in quality.data_tests_job(spark, odd_dir).collect()}
    assert report == {name: rows.count() for name, rows in quality.violation_sets(Warehouse(spark, odd_dir))}
