"""A/B test read-out: sample ratio, proportion and mean tests, robust regression, bootstrap,
incentive economics, and sequential monitoring with null replays.

Test statistics are conditional aggregates over the subjects; p-values are applied to the
aggregated rows. Resampling draws exact binomial and multinomial numbers from generators seeded by
replicate and bucket, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import broadcast_if_small, with_scalars
from ..functions.regression import dummies, hc1_fit, partial_effect
from ..functions.stats import Z95, chi2_upper, normal_two_sided_p, student_t_two_sided_p

TREATED, CONTROL = "treatment", "control"


def _is(arm: str, value: str) -> Column:
    return F.col(arm) == F.lit(value)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def sample_ratio_test(subjects: DataFrame, by: Sequence[str] = ("experiment_id",), arm: str = "variant") -> DataFrame:
    """Chi-square test of the two arm sizes against an even split, one degree of freedom."""
    g = subjects.groupBy(*by).agg(_count_if(_is(arm, TREATED)).alias("n_treatment"),
                                  _count_if(_is(arm, CONTROL)).alias("n_control"))
    d = (F.col("n_treatment") - F.col("n_control")).cast("double")
    chi2 = F.try_divide(d * d, (F.col("n_treatment") + F.col("n_control")).cast("double"))
    return g.withColumn("chi2", chi2).withColumn("p_value", chi2_upper(F.col("chi2"), F.lit(1.0)))


def _arm_counts(subjects: DataFrame, by: Sequence[str], arm: str, y: str) -> DataFrame:
    yv = F.col(y).cast("int") == 1
    return subjects.groupBy(*by).agg(
        _count_if(_is(arm, TREATED)).alias("n_treatment"), _count_if(_is(arm, TREATED) & yv).alias("_k1"),
        _count_if(_is(arm, CONTROL)).alias("n_control"), _count_if(_is(arm, CONTROL) & yv).alias("_k0"))


def proportion_test(subjects: DataFrame, by: Sequence[str] = ("experiment_id",), arm: str = "variant",
                    y: str = "conv_14d", z: float = Z95) -> DataFrame:
    """Two-proportion test, treatment against control: difference, lift, unpooled CI, pooled z."""
    g = _arm_counts(subjects, by, arm, y)
    n1, n0 = F.col("n_treatment").cast("double"), F.col("n_control").cast("double")
    p1, p0 = F.try_divide(F.col("_k1").cast("double"), n1), F.try_divide(F.col("_k0").cast("double"), n0)
    delta = p1 - p0
    se_u = F.sqrt(F.try_divide(p1 * (1 - p1), n1) + F.try_divide(p0 * (1 - p0), n0))
    pp = F.try_divide((F.col("_k1") + F.col("_k0")).cast("double"), n1 + n0)
    se_p = F.sqrt(pp * (1 - pp) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n0)))
    zz = F.try_divide(delta, se_p)
    out = g.select(*by, "n_treatment", "n_control", p1.alias("conv_treatment"), p0.alias("conv_control"),
                   delta.alias("delta"), F.try_divide(delta, p0).alias("relative_lift"),
                   (delta - z * se_u).alias("ci_low"), (delta + z * se_u).alias("ci_high"),
                   zz.alias("z"))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z")))


def segment_effects(subjects: DataFrame, segment: str = "channel", arm: str = "variant", y: str = "conv_14d",
                    by: Sequence[str] = ()) -> DataFrame:
    """The proportion test within each segment value (NULL a segment of its own) of each group of ``by``."""
    t = proportion_test(subjects, [*by, segment], arm, y)
    wide = F.col("ci_high") > F.col("ci_low")  # an interval of no width says nothing about a small segment
    return t.select(*by, segment, "n_treatment", "n_control", "conv_control", "delta", F.when(wide, F.col("ci_low")).alias("ci_low"),
                    F.when(wide, F.col("ci_high")).alias("ci_high"), "p_value")


def comparable_segments(subjects: DataFrame, segment: str = "channel", arm: str = "variant", least: int = 1) -> DataFrame:
    """One row per segment value with its arm sizes and whether both arms have ``least`` subjects."""
    return subjects.groupBy(segment).agg(_count_if(_is(arm, TREATED)).alias("n_treatment"),
                                         _count_if(_is(arm, CONTROL)).alias("n_control")).withColumn(
        "comparable", (F.col("n_treatment") >= least) & (F.col("n_control") >= least))


def in_comparable_segments(subjects: DataFrame, segment: str = "channel", arm: str = "variant", least: int = 1) -> DataFrame:
    """Subjects of segments that have both arms: elsewhere an effect can't be told from the segment."""
    kept = comparable_segments(subjects, segment, arm, least).where("comparable").select(F.col(segment).alias("_segment"))
    return subjects.join(kept, F.col(segment).eqNullSafe(F.col("_segment")), "left_semi")


def slice_uplift(subjects: DataFrame, by: Sequence[str], arm: str = "variant", y: str = "conv_14d") -> DataFrame:
    """Observed lift with an unpooled standard error per slice; NULL when an arm is empty."""
    g = _arm_counts(subjects, by, arm, y)
    n1, n0 = F.col("n_treatment").cast("double"), F.col("n_control").cast("double")
    p1, p0 = F.try_divide(F.col("_k1").cast("double"), n1), F.try_divide(F.col("_k0").cast("double"), n0)
    both = (F.col("n_treatment") > 0) & (F.col("n_control") > 0)
    return g.select(*by, "n_treatment", "n_control", F.when(both, p1 - p0).alias("uplift"),
                    F.when(both, F.sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0)).alias("se"))


# Robust regression ------------------------------------------------------------------------------

def _cells(subjects: DataFrame, by: Sequence[str], arm: str, y: str, factors: Sequence[str], complete: bool,
           tag: str) -> DataFrame:
    """Cell table: per group, arm and covariate levels, the count, sum of y and sum of y^2."""
    rows = subjects
    if complete:
        for f in factors:
            rows = rows.filter(F.col(f).isNotNull())
    yv = F.col(y).cast("double")
    cells = rows.groupBy(*by, _is(arm, TREATED).cast("int").alias("_t"), *factors).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum(yv).alias("_sy"), F.sum(yv * yv).alias("_syy"))
    return cells.withColumn("_model", F.lit(tag))


def _treatment_fit(cells, factors: Sequence[str], interact: str | None = None):
    t = cells["_t"].to_numpy(dtype=float)
    x_f, names, levels = dummies(cells, factors)
    cols = [np.ones(len(cells)), t]
    names = ["const", "t"] + names
    inter_idx = []
    if interact is not None:
        vals = levels[interact]
        for v in vals[1:]:
            inter_idx.append(len(cols) + x_f.shape[1])
            cols.append(t * (cells[interact] == v).to_numpy(dtype=float))
            names.append(f"t:{interact}={v}")
    x = np.column_stack(cols[:2] + [x_f] + cols[2:]) if x_f.shape[1] else np.column_stack(cols)
    n = cells["_n"].to_numpy(dtype=float)
    beta, cov, total, rank = hc1_fit(x, n, cells["_sy"].to_numpy(dtype=float), cells["_syy"].to_numpy(dtype=float))
    return beta, cov, total, inter_idx, levels


def _by_schema(subjects: DataFrame, by: Sequence[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in subjects.schema.fields if f.name in by)


def _grouped(cells: DataFrame, by: Sequence[str], fit, schema: str) -> DataFrame:
    """Apply ``fit`` to each group's cell rows. Groups are experiments; their cells number at most
    the product of the covariate level counts, so each group is a few hundred rows at most."""
    if by:
        return cells.groupBy(*by).applyInPandas(fit, schema)
    return cells.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(fit, schema)


def adjusted_effect(subjects: DataFrame, arm: str = "variant", y: str = "conv_14d",
                    covariates: Sequence[str] = ("channel", "country", "device", "age_band"),
                    by: Sequence[str] = ()) -> DataFrame:
    """OLS treatment effect, raw and adjusted for categorical covariates, with HC1 errors, per
    group of ``by`` (one experiment when empty).

    Spark reduces subjects to cells; each group's least squares runs on its own cell rows inside
    a grouped pandas function, so no subject row and no cell table reaches the driver.
    """
    by, covariates = list(by), list(covariates)
    cells = _cells(subjects, by, arm, y, [], False, "raw").unionByName(
        _cells(subjects, by, arm, y, covariates, True, "adjusted"), allowMissingColumns=True)
    prefix = _by_schema(subjects, by)
    schema = (prefix + ", " if prefix else "") + "model string, n bigint, effect double, se double, variance_reduction double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for name, factors in (("raw", []), ("adjusted", covariates)):
            part = pdf[pdf["_model"] == name].reset_index(drop=True)
            if len(part) == 0:
                rows.append((name, 0, None, None))
                continue
            beta, cov, total, _, _ = _treatment_fit(part, factors)
            rows.append((name, total, float(beta[1]), float(np.sqrt(cov[1, 1])) if cov[1, 1] >= 0 else None))
        se_raw, se_adj = rows[0][3], rows[1][3]
        vr = 1.0 - (se_adj / se_raw) ** 2 if se_raw and se_adj is not None else None
        out = pd.DataFrame([(m, n, e, s_, vr) for m, n, e, s_ in rows],
                           columns=["model", "n", "effect", "se", "variance_reduction"])
        for c in reversed(by):
            out.insert(0, c, pdf[c].iloc[0])
        return out

    return _grouped(cells, by, fit, schema)


def interaction_test(subjects: DataFrame, arm: str = "variant", y: str = "conv_14d", segment: str = "channel",
                     covariates: Sequence[str] = ("country", "device", "age_band"),
                     by: Sequence[str] = ()) -> DataFrame:
    """Joint HC1 Wald test that the treatment effect is equal across segment levels, per group."""
    by = list(by)
    factors = [segment] + list(covariates)
    cells = _cells(subjects, by, arm, y, factors, True, "full")
    prefix = _by_schema(subjects, by)
    schema = (prefix + ", " if prefix else "") + "n bigint, df bigint, wald double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        beta, cov, total, idx, levels = _treatment_fit(pdf.reset_index(drop=True), factors, interact=segment)
        b = beta[idx]
        wald = float(b @ np.linalg.pinv(cov[np.ix_(idx, idx)]) @ b) if idx else None
        out = pd.DataFrame([(total, len(levels[segment]) - 1, wald)], columns=["n", "df", "wald"])
        for c in reversed(by):
            out.insert(0, c, pdf[c].iloc[0])
        return out

    out = _grouped(cells, by, fit, schema)
    return out.withColumn("p_value", chi2_upper(F.col("wald"), F.col("df").cast("double")))


def complete_case_effect(subjects: DataFrame, by: Sequence[str] = ("experiment_id",), arm: str = "variant",
                         y: str = "conv_14d", covariates: Sequence[str] = ("channel", "country", "device", "age_band"),
                         z: float = Z95) -> DataFrame:
    """Adjusted effect with its interval per group, over subjects whose covariates are all known.

    Works on small groups too: the effect is NULL where the arm can't be told from the covariates, or where there
    are no more subjects than independent columns. A group without such subjects has no row.
    """
    by, covariates = list(by), list(covariates)

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        t, n = cells["_t"].to_numpy(float), cells["_n"].to_numpy(float)
        others = np.column_stack([np.ones(len(cells)), dummies(cells, covariates)[0]])
        found = partial_effect(t, others, n, cells["_sy"].to_numpy(float), cells["_syy"].to_numpy(float))
        effect, se = found or (None, None)
        return pd.DataFrame({**{c: [cells[c].iloc[0]] for c in by}, "n_treatment": int(n @ t), "n_control": int(n @ (1 - t)),
                             "effect": effect, "ci_low": None if found is None else effect - z * se,
                             "ci_high": None if found is None else effect + z * se})

    return _grouped(_cells(subjects, by, arm, y, covariates, True, "adjusted"), by, fit,
                    _by_schema(subjects, by) + ", n_treatment bigint, n_control bigint, effect double, ci_low double, ci_high double")


# Means, bootstrap and economics ----------------------------------------------------------------

def mean_test(subjects: DataFrame, by: Sequence[str] = ("experiment_id",), arm: str = "variant",
              y: str = "margin_60d_eur", add_back: str = "bonus_cost_eur") -> DataFrame:
    """Arm means, Welch's t-test and the difference with the treated arm's ``add_back`` restored."""
    t, c = _is(arm, TREATED), _is(arm, CONTROL)
    g = subjects.groupBy(*by).agg(
        F.avg(F.when(t, F.col(y))).alias("mean_treatment"), F.avg(F.when(c, F.col(y))).alias("mean_control"),
        F.var_samp(F.when(t, F.col(y))).alias("_v1"), F.var_samp(F.when(c, F.col(y))).alias("_v0"),
        _count_if(t).alias("_n1"), _count_if(c).alias("_n0"),
        F.avg(F.when(t, F.col(y) + F.col(add_back))).alias("_m1x"))
    a1, a0 = F.try_divide(F.col("_v1"), F.col("_n1")), F.try_divide(F.col("_v0"), F.col("_n0"))
    delta = F.col("mean_treatment") - F.col("mean_control")
    tstat = F.try_divide(delta, F.sqrt(a1 + a0))
    dof = F.try_divide((a1 + a0) * (a1 + a0),
                       F.try_divide(a1 * a1, F.col("_n1") - 1) + F.try_divide(a0 * a0, F.col("_n0") - 1))
    return g.select(*by, "mean_treatment", "mean_control", delta.alias("delta"),
                    student_t_two_sided_p(tstat, dof).alias("welch_p"),
                    (F.col("_m1x") - F.col("mean_control")).alias("delta_excl_bonus"))


def bootstrap_ci(subjects: DataFrame, by: Sequence[str] = ("experiment_id",), key: str = "user_id",
                 arm: str = "variant", y: str = "margin_60d_eur", replicates: int = 10_000, seed: int = 7,
                 level: float = 0.95, bucket_rows: int = 50_000) -> DataFrame:
    """Percentile interval of the difference in arm means, each arm resampled on its own.

    A replicate draws as many subjects as the arm has, with replacement. The subjects lie in hash
    buckets of about ``bucket_rows``. An arm's draws are split in two again and again, down to single buckets:
    a bucket follows only its own branch, and both sides of a split derive the same binomial numbers from its
    seed. Then the draws are dealt over the subjects of the bucket, which returns one sum per replicate.
    """
    by = list(by)
    base = subjects.filter((_is(arm, TREATED) | _is(arm, CONTROL)) & F.col(y).isNotNull()).select(
        *by, _is(arm, TREATED).alias("_t"), F.col(key).alias("_key"), F.col(y).cast("double").alias("_y"))
    buckets = 1 + base.count() // bucket_rows
    base = base.withColumn("_b", F.pmod(F.xxhash64("_key"), F.lit(buckets)).cast("int"))
    upto: dict[tuple, np.ndarray] = {}  # subjects of an arm in the buckets before each one
    for row in base.groupBy(*by, "_t", "_b").count().collect():  # one row per bucket of an arm
        upto.setdefault(tuple(row[:-2]), np.zeros(buckets + 1, "int64"))[row["_b"] + 1] = row["count"]
    upto = {of: sizes.cumsum() for of, sizes in upto.items()}

    def resample(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        of, bucket = tuple(group[:-1]), int(group[-1])
        before, values = upto[of], np.sort(pdf["_y"].to_numpy())
        arm_seed, sums = zlib.crc32(repr(of).encode()), np.empty(replicates)
        dealt, low, high = np.full(replicates, before[-1]), 0, len(before) - 1
        while high - low > 1:
            middle = (low + high) // 2
            share = (before[middle] - before[low]) / (before[high] - before[low])
            left = np.random.default_rng([seed, arm_seed, low, high]).binomial(dealt, share)
            dealt, low, high = (left, low, middle) if bucket < middle else (dealt - left, middle, high)
        rng = np.random.default_rng([seed, arm_seed, bucket, 1])
        for r, n in enumerate(dealt):
            sums[r] = values[rng.integers(0, len(values), n)].sum()
        out = pd.DataFrame({"_t": bool(of[-1]), "_r": np.arange(replicates), "_s": sums, "_n": dealt})
        for c, v in zip(reversed(by), reversed(of[:-1])):
            out.insert(0, c, v)
        return out

    prefix = _by_schema(subjects, by)
    per = (base.groupBy(*by, "_t", "_b").applyInPandas(resample, (prefix + ", " if prefix else "") + "_t boolean, _r int, _s double, _n bigint")
           .groupBy(*by, "_r").agg(*[F.sum(F.when(F.col("_t") == t, F.col(c))).alias(f"{c}{int(t)}") for t in (True, False) for c in ("_s", "_n")]))
    diff = F.try_divide(F.col("_s1"), F.col("_n1")) - F.try_divide(F.col("_s0"), F.col("_n0"))
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    q = per.groupBy(*by).agg(F.percentile(diff, [lo, hi]).alias("_q"))
    return q.select(*by, F.lit(replicates).cast("bigint").alias("replicates"),
                    F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"))


def incentive_economics(subjects: DataFrame, effects: DataFrame, ltv: DataFrame, bonus: float = 10.0,
                        segment: str = "channel", arm: str = "variant", by: Sequence[str] = ()) -> DataFrame:
    """Cost per treated subject and per extra conversion, against the segment's 36-month value."""
    red = subjects.groupBy(*by, segment).agg(F.avg(F.when(_is(arm, TREATED), F.col("redeemed").cast("double")))
                                        .alias("redemption_rate"))
    out = effects.select(*by, segment, "delta").join(red, [*by, segment], "left").join(ltv.select(segment, "ltv36_eur"), segment, "left")
    cost = F.lit(bonus) * F.col("redemption_rate")
    per_inc = F.when(F.col("delta") > 0, F.try_divide(cost, F.col("delta")))
    return out.select(*by, segment, "redemption_rate", cost.alias("cost_per_treated_eur"), "delta",
                      per_inc.alias("cost_per_incremental_eur"), "ltv36_eur",
                      F.coalesce(per_inc.isNotNull() & (per_inc < F.col("ltv36_eur")), F.lit(False)).alias("pays_back"))


# Sequential monitoring --------------------------------------------------------------------------

def _z_path(df: DataFrame, part: Sequence[str]) -> DataFrame:
    """Cumulative counts per look (running sums over looks) and the pooled z statistic."""
    w = Window.partitionBy(*part).orderBy("look").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for c in ("n1", "k1", "n0", "k0"):
        out = out.withColumn(c, F.sum(f"_d{c}").over(w).cast("bigint"))
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    p = (F.col("k1") + F.col("k0")) / (n1 + n0)
    var = F.greatest(p * (1 - p), F.lit(1e-12)) * (1.0 / n1 + 1.0 / n0)
    z = F.when((F.col("n1") > 0) & (F.col("n0") > 0), (F.col("k1") / n1 - F.col("k0") / n0) / F.sqrt(var))
    return out.withColumn("z", z)


def sequential_z(daily: DataFrame, day: str = "assigned_date", arm: str = "variant", by: Sequence[str] = ()) -> DataFrame:
    """Replay of the enrolment as daily looks with the pooled z and the information fraction.

    One row per enrolment day of each group of ``by``: the window runs over days, a calendar-bounded table.
    """
    g = daily.groupBy(*by, day).agg(
        F.sum(F.when(_is(arm, TREATED), F.col("n_assigned")).otherwise(0)).alias("_dn1"),
        F.sum(F.when(_is(arm, TREATED), F.col("n_converted_14d")).otherwise(0)).alias("_dk1"),
        F.sum(F.when(_is(arm, CONTROL), F.col("n_assigned")).otherwise(0)).alias("_dn0"),
        F.sum(F.when(_is(arm, CONTROL), F.col("n_converted_14d")).otherwise(0)).alias("_dk0"))
    g = g.withColumn("look", (F.row_number().over(Window.partitionBy(*by).orderBy(day)) - 1).cast("bigint"))
    path = _z_path(g, by)
    total = F.sum(F.col("_dn1") + F.col("_dn0")).over(Window.partitionBy(*by))
    return path.select(*by, "look", day, "n1", "k1", "n0", "k0", "z",
                       ((F.col("n1") + F.col("n0")) / total).alias("information"))


def null_replays(daily: DataFrame, p_control: float, replicates: int = 4000, seed: int = 7,
                 day: str = "assigned_date", arm: str = "variant") -> DataFrame:
    """Replays of the real enrolment with both arms converting at ``p_control``.

    One row per (replicate, look): z and information. Each day's conversions per arm are one
    binomial draw, whatever the arm's size. The looks are calendar days, so their sizes go to every
    task, and the replicates are dealt over the tasks.
    """
    looks = sequential_z(daily, day, arm).select("look", day, "information", "n1", "n0").orderBy("look")
    sizes = looks.select("look", "n1", "n0").toPandas()
    look, n1, n0 = (sizes[c].to_numpy("int64") for c in ("look", "n1", "n0"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for replicate in (int(r) for batch in batches for r in batch["replicate"]):
            rng = np.random.default_rng([seed, replicate])
            k1, k0 = (rng.binomial(np.diff(n, prepend=0), p_control).cumsum() for n in (n1, n0))
            both = np.maximum(n1 + n0, 1)
            p = (k1 + k0) / both
            spread = np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / np.maximum(n1, 1) + 1 / np.maximum(n0, 1)))
            z = (k1 / np.maximum(n1, 1) - k0 / np.maximum(n0, 1)) / spread
            yield pd.DataFrame({"replicate": replicate, "look": look, "z": pd.Series(z).where((n1 > 0) & (n0 > 0))})

    spark = daily.sparkSession
    runs = spark.range(replicates, numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions"))).withColumnRenamed("id", "replicate")
    drawn = runs.mapInPandas(draw, "replicate bigint, look bigint, z double").withColumn("z", F.nanvl("z", F.lit(None)))
    return drawn.join(broadcast_if_small(looks.select("look", day, "information")), "look").select("replicate", "look", day, "information", "z")


def peeking_risk(replays: DataFrame, threshold: float = 1.96, day: str = "assigned_date") -> DataFrame:
    """Share of replicates whose abs(z) has reached ``threshold`` at or before each look."""
    w = Window.partitionBy("replicate").orderBy("look").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = F.max(F.coalesce(F.abs(F.col("z")) >= threshold, F.lit(False)).cast("int")).over(w)
    per = replays.withColumn("_c", crossed)
    return per.groupBy("look", day).agg(F.avg("_c").alias("naive_fpr"))


def calibrate_boundary(replays: DataFrame, alpha: float = 0.05, lo: float = 1.5, hi: float = 5.0) -> DataFrame:
    """Smallest C in [lo, hi] whose boundary C / sqrt(information) errs in at most ``alpha`` of
    the replays, and the error achieved.

    A replay errs for C iff max over looks of abs(z) sqrt(information) >= C, so the answer is just
    above the (floor(alpha R) + 1)-th largest of those maxima: one ranking of R values instead of
    a bisection.
    """
    per = replays.groupBy("replicate").agg(
        F.max(F.coalesce(F.abs(F.col("z")) * F.sqrt(F.col("information")), F.lit(0.0))).alias("_m"))
    n = per.count()
    target = int(np.floor(alpha * n)) + 1
    ranked = per.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("_m"))))
    pick = ranked.filter(F.col("_rank") == target).select((F.col("_m") + F.lit(1e-9)).alias("_c"))
    c = F.least(F.greatest(F.col("_c"), F.lit(lo)), F.lit(hi))
    chosen = pick.select(c.alias("obf_constant"))
    err = with_scalars(per, chosen).groupBy("obf_constant").agg(
        F.avg((F.col("_m") >= F.col("obf_constant")).cast("double")).alias("final_error"))
    return err


def first_crossing(path: DataFrame, constant: DataFrame, threshold: float = 1.96, day: str = "assigned_date") -> DataFrame:
    """The first look where abs(z) reaches ``threshold`` and where it reaches the boundary."""
    j = with_scalars(path, constant.select(F.col("obf_constant").alias("constant")))
    bound = F.col("constant") / F.sqrt(F.col("information"))
    az = F.abs(F.col("z"))
    naive = F.min(F.when(az >= threshold, F.struct("look", day)))
    bnd = F.min(F.when(az >= bound, F.struct("look", day)))
    g = j.groupBy("constant").agg(naive.alias("_a"), bnd.alias("_b"))
    return g.select("constant", F.col("_a.look").alias("first_naive_look"), F.col(f"_a.{day}").alias("first_naive_date"),
                    F.col("_b.look").alias("first_boundary_look"), F.col(f"_b.{day}").alias("first_boundary_date"))


def calibrated_crossings(path: DataFrame, by: Sequence[str] = ("experiment_id",), replicates: int = 4000, alpha: float = 0.05,
                         seed: int = 7, lo: float = 1.5, hi: float = 5.0) -> DataFrame:
    """Boundary constant and the first look that crosses the boundary, for every experiment of ``sequential_z``.

    Each experiment's enrolment is replayed with both arms converting at its control rate. A group is one row
    per day, so all of its replays fit in one task; seeds depend on the group alone.
    """
    by = list(by)

    def calibrate(looks: pd.DataFrame) -> pd.DataFrame:
        looks = looks.sort_values("look")
        n1, n0, k0 = (looks[c].to_numpy("int64") for c in ("n1", "n0", "k0"))
        root, both = np.sqrt(looks["information"].to_numpy(float)), (n1 > 0) & (n0 > 0)
        out = {c: [looks[c].iloc[0]] for c in by}
        if not both.any():
            return pd.DataFrame({**out, "constant": None, "first_boundary_look": None})
        rng = np.random.default_rng([seed, zlib.crc32(repr([x for x, in out.values()]).encode())])
        drawn = [rng.binomial(np.diff(n, prepend=0), k0[-1] / n0[-1], (replicates, len(looks))).cumsum(axis=1)[:, both]
                 for n in (n1, n0)]
        m1, m0 = n1[both], n0[both]
        p = (drawn[0] + drawn[1]) / (m1 + m0)
        z = (drawn[0] / m1 - drawn[1] / m0) / np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / m1 + 1 / m0))
        highest = np.sort((np.abs(z) * root[both]).max(axis=1))[::-1]
        constant = min(hi, max(lo, highest[int(alpha * replicates)] + 1e-9))
        crossed = looks["look"][looks["z"].abs().to_numpy(float) * root >= constant]
        return pd.DataFrame({**out, "constant": constant, "first_boundary_look": pd.array([crossed.min() if len(crossed) else None], "Int64")})

    return path.groupBy(*by).applyInPandas(calibrate, _by_schema(path, by) + ", constant double, first_boundary_look bigint")
