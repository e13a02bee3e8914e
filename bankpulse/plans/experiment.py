"""Experiment read-out jobs over the subjects mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import long_form
from ..operators import experiment as E
from ..operators import subjects as S
from ..operators.payouts import reconcile_payouts
from ..session import cut_lineage
from .retention import Economics
from .warehouse import Warehouse

SEED = 7
BOOTSTRAP_REPLICATES = 10_000
NULL_REPLICATES = 4_000
BONUS_EUR = 10.0
COVARIATES = ("channel", "country", "device", "age_band")
LEAST_PER_ARM = 10  # subjects per channel and arm below which a robust error says nothing


class Readout:
    """Experiment tables derived from one warehouse."""

    def __init__(self, wh: Warehouse, null_replicates: int = NULL_REPLICATES, seed: int = SEED):
        self.wh, self.null_replicates, self.seed = wh, null_replicates, seed
        self._c: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._c:
            self._c[name] = build()
        return self._c[name]

    @property
    def subjects(self) -> DataFrame:
        return self.wh.persisted("experiment_subjects")

    @property
    def segment_effects(self) -> DataFrame:
        return self._get("seg", lambda: E.segment_effects(self.subjects))

    @property
    def sequential(self) -> DataFrame:
        return self._get("seq", lambda: E.sequential_z(self.wh.experiment_daily))

    @property
    def replays(self) -> DataFrame:
        """Null replays, written once to the shared checkpoint folder (they feed two results)."""
        def build():
            p_c = self.subjects.filter(F.col("variant") == E.CONTROL).agg(
                F.avg(F.col("conv_14d").cast("double")).alias("p")).first()["p"]
            return cut_lineage(E.null_replays(self.wh.experiment_daily, float(p_c or 0.0), self.null_replicates, self.seed))
        return self._get("replays", build)

    @property
    def boundary(self) -> DataFrame:
        return self._get("boundary", lambda: E.calibrate_boundary(self.replays))


def sample_ratio_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample ratio mismatch test per experiment."""
    return E.sample_ratio_test(Warehouse(spark, source_dir).experiment_subjects)


def conversion_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-proportion test of 14-day conversion per experiment."""
    return E.proportion_test(Warehouse(spark, source_dir).experiment_subjects)


def adjusted_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and covariate-adjusted least-squares effect with HC1 errors."""
    return E.adjusted_effect(Warehouse(spark, source_dir).experiment_subjects, covariates=COVARIATES)


def segment_effects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion effect per acquisition channel."""
    return Readout(Warehouse(spark, source_dir)).segment_effects


def interaction_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joint robust Wald test of equal effects across channels."""
    return E.interaction_test(Warehouse(spark, source_dir).experiment_subjects)


def margin_guardrail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """60-day margin by arm with Welch's test and the bonus added back."""
    return E.mean_test(Warehouse(spark, source_dir).experiment_subjects)


def bootstrap_margin_ci_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentile bootstrap interval of the margin difference."""
    return E.bootstrap_ci(Warehouse(spark, source_dir).experiment_subjects, replicates=BOOTSTRAP_REPLICATES, seed=SEED)


def incentive_economics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus cost per treated and per extra conversion against the channel's 36-month value."""
    wh = Warehouse(spark, source_dir)
    r = Readout(wh)
    return E.incentive_economics(r.subjects, r.segment_effects, Economics(wh).channel_ltv, BONUS_EUR)


def sequential_z_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily looks with cumulative counts, pooled z and information fraction."""
    return Readout(Warehouse(spark, source_dir)).sequential


def peeking_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """False-positive rate of daily peeking at 1.96, from null replays."""
    return E.peeking_risk(Readout(Warehouse(spark, source_dir)).replays)


def boundary_calibration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boundary constant holding the overall false-positive rate at 5%."""
    return Readout(Warehouse(spark, source_dir)).boundary


def first_crossing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First looks crossing 1.96 and the calibrated boundary."""
    r = Readout(Warehouse(spark, source_dir))
    return E.first_crossing(r.sequential, r.boundary)


def conversion_cross_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion by arm and by channel and arm from raw assignments and top-ups."""
    wh = Warehouse(spark, source_dir)
    return S.conversion_from_facts(wh.raw("experiment_assignments"), wh.raw("topups"), wh.raw("users"))


def margin_guardrail_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The margin guardrail within each channel, to trace a breach."""
    subjects = Warehouse(spark, source_dir).persisted("experiment_subjects").filter(F.col("variant").isin(E.TREATED, E.CONTROL))
    by = ["experiment_id", "channel"]
    sizes = E.comparable_segments(subjects.withColumn("_by", F.struct(*by)), "_by").select("_by.*", "n_treatment", "n_control")
    same = F.col("s.experiment_id").eqNullSafe(F.col("m.experiment_id")) & F.col("s.channel").eqNullSafe(F.col("m.channel"))
    return (sizes.alias("s").join(E.mean_test(subjects, by).alias("m"), same)
            .select("s.experiment_id", "s.channel", "n_treatment", "n_control", "mean_treatment", "mean_control", "delta", "welch_p",
                    "delta_excl_bonus"))


def experiment_readout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole read-out in long form: sample ratio, conversion test, adjusted effect,
    heterogeneity, margin guardrail, incentive economics and sequential monitoring.

    The test for equal effects leaves out channels with few subjects in an arm, and tells how many."""
    wh = Warehouse(spark, source_dir)
    r = Readout(wh)
    subj = r.subjects
    parts = [
        long_form(E.sample_ratio_test(subj), "sample_ratio", ["experiment_id"]),
        long_form(E.proportion_test(subj), "conversion", ["experiment_id"]),
        long_form(E.adjusted_effect(subj, covariates=COVARIATES), "adjusted_effect", ["model"]),
        long_form(r.segment_effects, "segment_effects", ["channel"]),
        long_form(E.interaction_test(E.in_comparable_segments(subj, least=LEAST_PER_ARM)), "interaction"),
        long_form(E.comparable_segments(subj, least=LEAST_PER_ARM).agg(F.count_if(~F.col("comparable")).alias("channels_left_out")), "interaction"),
        long_form(E.mean_test(subj), "margin_guardrail", ["experiment_id"]),
        long_form(E.incentive_economics(subj, r.segment_effects, Economics(wh).channel_ltv, BONUS_EUR),
                  "incentive_economics", ["channel"]),
        long_form(E.first_crossing(r.sequential, r.boundary), "sequential"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def enrolled_subjects(wh: Warehouse) -> DataFrame:
    """Subjects of all experiments in ``experiment_enrolments``, each with outcomes counted from that enrolment.

    A user in several experiments is a subject of each. Repeated enrolments count once; arms other than
    treatment and control are left out.
    """
    enrolments = (wh.raw("experiment_enrolments").where(F.col("variant").isin(E.TREATED, E.CONTROL))
                  .dropDuplicates(["experiment_id", "user_id"]))
    return S.subject_outcomes(enrolments, wh.persisted("user_profile"), wh.raw("card_transactions"), wh.raw("subscriptions"),
                              wh.raw("incentive_payouts"), rates=wh.rates, key=("user_id", "experiment_id"))


def _section(rows: DataFrame, name: str, estimate: str, low: str | None = None, high: str | None = None,
             p_value: str | None = None, segment: str | None = None) -> DataFrame:
    """Rows of one section of the read-out; figures that it doesn't have are NULL."""
    figure = lambda c: (F.lit(None) if c is None else F.col(c)).cast("double")
    return rows.select("experiment_id", F.lit(name).alias("section"),
                       (F.lit(None) if segment is None else F.col(segment)).cast("string").alias("segment"),
                       "n_treatment", "n_control", figure(estimate).alias("estimate"), figure(low).alias("ci_low"),
                       figure(high).alias("ci_high"), figure(p_value).alias("p_value"))


def readout_sections(subjects: DataFrame, channel_ltv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read-out of every experiment in ``subjects``: the main sections, and those that go deeper.

    Main: sample_ratio (treated share), conversion, adjusted, channel, margin, margin_excl_bonus, incentive (cost of an
    extra conversion) and sequential (first look at which the difference passes 1.96). Deeper: interaction (Wald
    statistic of equal effects in all channels), margin_interval (bootstrap), boundary (first look that passes the
    boundary with 5% false alarms) and pays_back (1 where an extra conversion costs less than the channel's value).
    """
    by = ["experiment_id"]
    arms = E.sample_ratio_test(subjects)
    sizes = arms.select(*by, "n_treatment", "n_control")
    effects = cut_lineage(E.segment_effects(subjects, by=by))
    margin = sizes.join(E.mean_test(subjects), by, "left")
    adjusted = sizes.select(*by).join(E.complete_case_effect(subjects, covariates=COVARIATES), by, "left").fillna(0, ["n_treatment", "n_control"])
    value = E.incentive_economics(subjects, effects, channel_ltv, BONUS_EUR, by=by)
    incentive = effects.drop("delta").join(value.withColumn("pays", F.col("pays_back").cast("int")), [*by, "channel"])
    path = cut_lineage(E.sequential_z(S.daily_enrolment(subjects, by), by=by))
    naive = sizes.join(path.groupBy(*by).agg(F.min(F.when(F.abs("z") >= 1.96, F.col("look"))).alias("look")), by)

    complete = subjects.dropna(subset=list(COVARIATES)).withColumn("_of", F.struct(*by, "channel"))
    comparable = E.in_comparable_segments(complete, "_of", least=LEAST_PER_ARM)
    equal = E.sample_ratio_test(comparable).select(*by, "n_treatment", "n_control").join(E.interaction_test(comparable, by=by), by)
    interval = margin.select(*by, "n_treatment", "n_control", "delta").join(
        E.bootstrap_ci(subjects, replicates=BOOTSTRAP_REPLICATES, seed=SEED), by)
    boundary = sizes.join(E.calibrated_crossings(path, by, NULL_REPLICATES, seed=SEED), by)

    main = [_section(arms.withColumn("share", F.col("n_treatment") / (F.col("n_treatment") + F.col("n_control"))),
                     "sample_ratio", "share", p_value="p_value"),
            _section(E.proportion_test(subjects), "conversion", "delta", "ci_low", "ci_high", "p_value"),
            _section(adjusted, "adjusted", "effect", "ci_low", "ci_high"),
            _section(effects, "channel", "delta", "ci_low", "ci_high", "p_value", "channel"),
            _section(margin, "margin", "delta", p_value="welch_p"),
            _section(margin, "margin_excl_bonus", "delta_excl_bonus"),
            _section(incentive, "incentive", "cost_per_incremental_eur", segment="channel"),
            _section(naive, "sequential", "look")]
    deeper = [_section(equal, "interaction", "wald", p_value="p_value"),
              _section(interval, "margin_interval", "delta", "ci_low", "ci_high"),
              _section(boundary, "boundary", "first_boundary_look"),
              _section(incentive, "pays_back", "pays", segment="channel")]
    return reduce(DataFrame.unionByName, main), reduce(DataFrame.unionByName, deeper)


def experiment_readout_by_experiment_job(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """The read-out of every experiment, for tables that hold several and users who may be in more than one.

    Returns the main sections. The deeper ones, whose figures partly come from random draws, are written beside the
    stored subjects as the table ``experiment_details``. Leaving out an experiment changes no row of the others.
    """
    wh = Warehouse(spark, source_dir, table_dir=table_dir)
    subjects = wh.stored("enrolled_subjects", enrolled_subjects)
    main, deeper = readout_sections(subjects, Economics(wh).channel_ltv)
    wh.stored("experiment_details", lambda _: deeper)
    return main


def payout_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonuses paid against bonuses due under the experiment's offer, per user."""
    wh = Warehouse(spark, source_dir)
    return reconcile_payouts(wh.raw("experiment_assignments"), wh.raw("topups"), wh.raw("incentive_payouts"), BONUS_EUR)
