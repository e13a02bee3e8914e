"""Whole runs: the nightly warehouse build and the analysis run, plus the raw sanity report.

Each step materialises its outputs under one shared run folder (fully replaced per run) and
reports (step, status, n_rows, path). A failing step stops the run; later steps are reported as
skipped. With ``strict=False`` data-test violations are recorded as a warning instead of a
failure, keeping the violating rows for inspection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import long_form
from ..operators.user_sets import activity_sets
from ..session import shared_dir
from . import experiment, incident, modelling, quality, retention
from ..sources.tables import RAW_TABLES, write_table
from .warehouse import MARTS, Warehouse

Step = tuple[str, Callable[..., DataFrame]]


def _run_steps(spark: SparkSession, root: str, steps: list[Step], raise_on_failure: bool,
               wh: Warehouse | None = None) -> DataFrame:
    """Run the steps in order, writing each result under ``root``; staging steps write theirs themselves. Marts of ``wh`` are served
    from their written copies once written, so later steps read them instead of re-deriving them."""
    marts = set(MARTS) if wh is not None else set()
    rows, failed = [], None
    for name, build in steps:
        if failed is not None:
            rows.append((name, "skipped", None, None, None))
            continue
        path = f"{root}/{name}"
        try:
            if name.startswith("staged_"):
                n = build(path).count()
            else:
                write = lambda df: spark.read.parquet(write_table(df, path))
                df = build()
                n = (wh.watched(name, df, write) if name in marts else write(df)).count()
            if name in marts:
                wh.adopt(name, path)
            broken = name == "data_tests" and not spark.read.parquet(path).where("not passed").isEmpty()
            rows.append((name, "warning" if broken else "ok", n, path, None))
        except Exception as exc:
            failed = name
            rows.append((name, "failed", None, path, str(exc)))
            if raise_on_failure:
                raise
    return spark.createDataFrame(rows, "step string, status string, n_rows bigint, path string, error string")


def _data_test_step(wh: Warehouse, root: str, strict: bool) -> Step:
    def build() -> DataFrame:
        report = quality.run_data_tests(wh, keep_dir=f"{root}/data_test_rows", fail=strict)
        return report
    return "data_tests", build


def build_steps(wh: Warehouse, root: str, strict: bool) -> list[Step]:
    quality.watch(wh)
    steps: list[Step] = [(f"staged_{name}", (lambda path, n=name: wh.store_staged(n, path))) for name in RAW_TABLES]
    steps += [(name, (lambda n=name: getattr(wh, n))) for name in MARTS]
    steps.append(("activity_sets", lambda: activity_sets(wh.activity_monthly)))
    steps += [("retention_cohorts", lambda: retention.Economics(wh).triangle), ("unit_economics", lambda: retention.Economics(wh).margins)]
    steps.append(_data_test_step(wh, root, strict))
    return steps


def warehouse_build_job(spark: SparkSession, source_dir: str, target_dir: str | None = None, strict: bool = True,
                        raise_on_failure: bool = False) -> DataFrame:
    """The nightly build: staged tables, marts and exports written afresh, then the data tests.

    Returns one row per step; the run stops at the first failure. In strict mode a data test
    with violations fails the build (its rows are kept under the run folder).
    """
    wh = Warehouse(spark, source_dir)
    root = target_dir or shared_dir(spark, "build")
    return _run_steps(spark, root, build_steps(wh, root, strict), raise_on_failure, wh)


def analysis_run_job(spark: SparkSession, source_dir: str, target_dir: str | None = None, strict: bool = True,
                     raise_on_failure: bool = False) -> DataFrame:
    """Build, then incident, retention economics, experiment, variance reduction, uplift,
    grading and export, in order, stopping at the first failure.

    A data test with violations is a failure; with ``strict=False`` it is a warning and the run goes on."""
    wh = Warehouse(spark, source_dir)
    root = target_dir or shared_dir(spark, "analysis")
    inc = incident.Incidents(wh)
    eco = retention.Economics(wh)
    ro = experiment.Readout(wh)
    mo = modelling.Modelling(wh)
    steps = build_steps(wh, root, strict)
    steps += [
        ("incident_report", lambda: incident.kyc_incident_report_job(spark, source_dir, inc)),
        ("weekly_approval_rates", lambda: incident.weekly_approval_rates_job(spark, source_dir, wh)),
        ("retention_curve", lambda: eco.curve),
        ("churn_fit", lambda: eco.churn),
        ("ltv_projection", lambda: eco.ltv),
        ("payback", lambda: eco.payback),
        ("experiment_segments", lambda: ro.segment_effects),
        ("sequential_z", lambda: ro.sequential),
        ("boundary", lambda: ro.boundary),
        ("covariate_scores", lambda: mo.covariates),
        ("estimator_comparison", lambda: modelling.estimator_comparison_job(spark, source_dir, mo)),
        ("uplift_groups", lambda: mo.groups),
        ("best_policy", lambda: mo.policy),
        ("truth_validation", lambda: modelling.truth_validation_job(spark, source_dir, mo)),
        ("dashboard_export", lambda: retention.dashboard_export_job(spark, source_dir, f"{root}/dashboard_json", eco)),
    ]
    return _run_steps(spark, root, steps, raise_on_failure, wh)


def raw_sanity_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quick checks on the raw tables, long form (section, label, metric, value): focus-segment
    approval by month, reject reasons, conversion by arm and channel, anchored retention and the
    revenue per user-month cross-check."""
    parts = [
        long_form(incident.last_attempt_approval_job(spark, source_dir), "last_attempt_approval", ["month"]),
        long_form(incident.rank_reject_reasons_job(spark, source_dir), "reject_reasons", ["reject_reason"]),
        long_form(experiment.conversion_cross_check_job(spark, source_dir), "conversion", ["channel", "variant"]),
        long_form(retention.anchored_retention_job(spark, source_dir), "anchored_retention", ["channel"]),
        long_form(retention.arpu_cross_check_job(spark, source_dir), "arpu", []),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
