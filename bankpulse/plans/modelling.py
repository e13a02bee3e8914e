"""Variance reduction, uplift targeting and grading jobs.

Model fits happen once per job on weighted feature cells; per-subject scores are written to the
shared checkpoint folder and read back, so later steps and reruns never refit or recompute them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import long_form, with_scalars
from ..operators import changepoint as C
from ..operators import cuped as V
from ..operators import experiment as E
from ..operators import grading as G
from ..operators import models
from ..operators import uplift as U
from ..session import shared_dir
from .experiment import COVARIATES, SEED, BONUS_EUR
from .incident import incident_recovery_job
from .retention import Economics
from .warehouse import Warehouse


def _persisted(df: DataFrame, spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    target = path or shared_dir(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


class Modelling:
    """Covariate models, uplift scores and targeting tables from one warehouse."""

    def __init__(self, wh: Warehouse, seed: int = SEED):
        self.wh, self.seed = wh, seed
        self._c: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._c:
            self._c[name] = build()
        return self._c[name]

    @property
    def subjects(self) -> DataFrame:
        return self.wh.persisted("experiment_subjects")

    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: _persisted(
            V.pre_experiment_cohort(self.wh.user_profile, self.wh.activity_monthly, self.subjects),
            self.wh.spark, "pre_experiment_cohort"))

    @property
    def covariates(self) -> DataFrame:
        return self._get("cov", lambda: _persisted(V.covariate_scores(self.history, self.subjects, seed=self.seed),
                                                   self.wh.spark, "covariate_scores"))

    @property
    def scored_subjects(self) -> DataFrame:
        return self.subjects.join(self.covariates, "user_id", "left")

    @property
    def split(self) -> DataFrame:
        return self._get("split", lambda: U.stratified_split(self.subjects, seed=self.seed))

    @property
    def t_scores(self) -> DataFrame:
        return self._get("t", lambda: _persisted(U.t_learner(self.subjects, self.split, seed=self.seed),
                                                 self.wh.spark, "uplift_scores"))

    @property
    def profit(self) -> DataFrame:
        return self._get("profit", lambda: _persisted(
            U.profit_scores(self.t_scores, self.subjects, Economics(self.wh).channel_ltv, BONUS_EUR),
            self.wh.spark, "profit_scores"))

    @property
    def groups(self) -> DataFrame:
        return self._get("groups", lambda: U.uplift_groups(self.profit, self.subjects, "tau_hat").unionByName(
            U.uplift_groups(self.profit, self.subjects, "profit_score")))

    @property
    def policy(self) -> DataFrame:
        return self._get("policy", lambda: U.best_policy(self.groups))


# Variance reduction ----------------------------------------------------------------------------

def pre_experiment_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unassigned users approved before the experiment, with conversion and a margin proxy."""
    return Modelling(Warehouse(spark, source_dir)).history


def covariate_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted conversion and margin per subject from models trained on the cohort."""
    return Modelling(Warehouse(spark, source_dir)).covariates


def covariate_model_quality_job(spark: SparkSession, source_dir: str, m: Modelling | None = None) -> DataFrame:
    """Held-out AUC and R-squared of the covariate models on a seeded quarter of the cohort."""
    m = m or Modelling(Warehouse(spark, source_dir))
    split = _persisted(V.holdout_split(m.history, seed=m.seed), spark, "covariate_holdout")
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    clf = models.fit_classifier(train, "conv_14d", seed=m.seed)
    reg = models.fit_regressor(train, "margin_60d_proxy", seed=m.seed)
    scored = models.predict_value(reg, models.predict_probability(clf, test, "x_conv"), "x_margin")
    counts = split.agg(F.sum((~F.col("is_test")).cast("int")).cast("bigint").alias("n_train"),
                       F.sum(F.col("is_test").cast("int")).cast("bigint").alias("n_test"))
    auc = V.auc_by_score(scored, "conv_14d", "x_conv").select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    r2 = V.r_squared(scored, "margin_60d_proxy", "x_margin").select(F.lit("r2").alias("metric"), F.col("r2").alias("value"))
    return with_scalars(auc.unionByName(r2), counts)


def cuped_effect_job(spark: SparkSession, source_dir: str, m: Modelling | None = None) -> DataFrame:
    """Control-variate adjusted effects on conversion and on 60-day margin."""
    s = (m or Modelling(Warehouse(spark, source_dir))).scored_subjects
    return V.cuped(s, "conv_14d", "x_conv", outcome="conv_14d").unionByName(
        V.cuped(s, "margin_60d_eur", "x_margin", outcome="margin_60d_eur"))


def estimator_comparison_job(spark: SparkSession, source_dir: str, m: Modelling | None = None) -> DataFrame:
    """Raw, regression-adjusted and control-variate conversion effects side by side."""
    m = m or Modelling(Warehouse(spark, source_dir))
    adj = E.adjusted_effect(m.subjects, covariates=COVARIATES)
    reg = adj.select(F.when(F.col("model") == "raw", F.lit("raw")).otherwise(F.lit("regression")).alias("estimator"),
                     "effect", "se", F.when(F.col("model") == "raw", F.lit(0.0)).otherwise(F.col("variance_reduction"))
                     .alias("variance_reduction"))
    cu = V.cuped(m.scored_subjects, "conv_14d", "x_conv").select(
        F.lit("cuped").alias("estimator"), F.col("delta_cuped").alias("effect"), F.col("se_cuped").alias("se"),
        "variance_reduction")
    return reg.unionByName(cu)


def variance_reduction_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort size, model quality, control-variate results and the three estimators side by side, long form."""
    m = Modelling(Warehouse(spark, source_dir))
    parts = [
        long_form(m.history.agg(F.count(F.lit(1)).alias("n_users")), "cohort"),
        long_form(covariate_model_quality_job(spark, source_dir, m), "model_quality", ["metric"]),
        long_form(cuped_effect_job(spark, source_dir, m), "cuped", ["outcome"]),
        long_form(estimator_comparison_job(spark, source_dir, m), "estimators", ["estimator"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# Uplift targeting -------------------------------------------------------------------------------

def stratified_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable half split of the subjects within arm and outcome."""
    return Modelling(Warehouse(spark, source_dir)).split


def t_learner_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-subject predicted uplift from one boosted model per arm (written score table)."""
    return Modelling(Warehouse(spark, source_dir)).t_scores


def profit_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-subject expected profit of treating (written score table)."""
    return Modelling(Warehouse(spark, source_dir)).profit


def slice_uplift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed lift and its standard error per channel and device."""
    return E.slice_uplift(Warehouse(spark, source_dir).experiment_subjects, ["channel", "device"])


def uplift_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten ranked groups of held-out subjects per ranking, with lift and profit."""
    return Modelling(Warehouse(spark, source_dir)).groups


def qini_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qini curve of held-out incremental conversions by predicted uplift, with its area."""
    m = Modelling(Warehouse(spark, source_dir))
    return U.qini(m.t_scores, m.subjects)


def best_policy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most profitable group prefix per ranking."""
    return Modelling(Warehouse(spark, source_dir)).policy


def top_slice_economics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economics of the top 30% by predicted uplift beside all held-out subjects."""
    m = Modelling(Warehouse(spark, source_dir))
    return U.top_slice_economics(m.profit, m.subjects, 0.3, BONUS_EUR)


def uplift_targeting_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole targeting run: scores are written; returns the ranked groups with the chosen policy of
    their ranking and the Qini area of the predicted uplift."""
    m = Modelling(Warehouse(spark, source_dir))
    area = U.qini(m.t_scores, m.subjects).agg(F.max("qini_area").alias("qini_area"))
    return with_scalars(m.groups.join(m.policy, "ranking", "left"), area)


# Grading ----------------------------------------------------------------------------------------

def _effect_recovery(m: Modelling) -> DataFrame:
    wh = m.wh
    return G.effect_recovery(E.segment_effects(m.subjects), wh.raw("assignment_truth"), wh.raw("users"))


def _churn_recovery(m: Modelling) -> DataFrame:
    wh = m.wh
    return G.churn_recovery(Economics(wh).churn, wh.raw("user_traits"), wh.raw("users"))


def _responder_contrast(m: Modelling) -> DataFrame:
    return G.responder_contrast(m.wh.raw("assignment_truth"), m.wh.raw("user_traits"))


def _uplift_calibration(m: Modelling) -> DataFrame:
    return G.uplift_calibration(m.t_scores, m.wh.raw("assignment_truth"))


def _best_case_profit(m: Modelling) -> DataFrame:
    return G.best_case_profit(m.profit, m.wh.raw("assignment_truth"), m.policy)


def _reconcile_results(m: Modelling) -> DataFrame:
    truth = m.wh.raw("assignment_truth")
    expected = truth.select("user_id", ((F.col("p_control") <= F.col("u_draw")) & (F.col("u_draw") < F.col("p_treatment")))
                            .alias("incremental_potential"))
    return G.reconcile(truth.select("user_id", "incremental_potential"), expected, ["user_id"], "incremental_potential")


def effect_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: does the estimated lift recover the true average effect?"""
    return _effect_recovery(Modelling(Warehouse(spark, source_dir)))


def churn_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: is the fitted churn within two points of the true base churn?"""
    return _churn_recovery(Modelling(Warehouse(spark, source_dir)))


def responder_contrast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Are bonus-only converters markedly less engaged than the rest?"""
    return _responder_contrast(Modelling(Warehouse(spark, source_dir)))


def uplift_calibration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Is the mean predicted uplift on held-out subjects close to the true mean effect?"""
    return _uplift_calibration(Modelling(Warehouse(spark, source_dir)))


def best_case_profit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oracle targeting curve from the true effects."""
    return _best_case_profit(Modelling(Warehouse(spark, source_dir)))


def reconcile_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the stored incremental-potential flag of every subject with the rule that
    defines it (p_control <= u_draw < p_treatment), exact comparison by user."""
    return _reconcile_results(Modelling(Warehouse(spark, source_dir)))


def truth_validation_job(spark: SparkSession, source_dir: str, m: Modelling | None = None) -> DataFrame:
    """Every grading check as (check, label, passed), all from one set of fitted models."""
    m = m or Modelling(Warehouse(spark, source_dir))
    label = F.col("channel").alias("label")
    none = F.lit(None).cast("string").alias("label")
    parts = [
        _effect_recovery(m).select(F.lit("effect_recovery").alias("check"), label, "passed"),
        _churn_recovery(m).select(F.lit("churn_recovery").alias("check"), label, "passed"),
        _responder_contrast(m).select(F.lit("responder_contrast").alias("check"), none, "passed"),
        _uplift_calibration(m).select(F.lit("uplift_calibration").alias("check"), none, "passed"),
        _best_case_profit(m).filter(F.col("frac") == 0).select(
            F.lit("best_case_agrees").alias("check"), none, F.col("agrees").alias("passed")),
        _reconcile_results(m).groupBy().agg(F.coalesce(F.bool_and(F.col("status") == "pass"), F.lit(True))
                                            .alias("passed")).select(
            F.lit("truth_table_consistent").alias("check"), none, "passed"),
        incident_recovery_job(spark, source_dir, m.wh).select(
            F.lit("incident_recovery").alias("check"), F.concat_ws("|", *C.SEGMENT).alias("label"), "passed"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Next campaign ----------------------------------------------------------------------------------

def campaign_target_list_job(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Candidates of the next bonus campaign with their expected profit; those worth treating are marked.

    The users to treat (``campaign_users``) and the totals per channel (``campaign_summary``) are written
    beside the list itself.
    """
    wh = Warehouse(spark, source_dir, table_dir=table_dir)
    m = Modelling(wh)
    arms = U.fit_arms(m.subjects, m.split, seed=m.seed)
    targets = wh.stored("campaign_target_list", lambda _: U.campaign_targets(
        wh.user_profile, arms, m.subjects, Economics(wh).channel_ltv, BONUS_EUR))
    wh.stored("campaign_users", lambda _: targets.where("is_target").select("user_id"))
    wh.stored("campaign_summary", lambda _: U.campaign_summary(targets))
    return targets
