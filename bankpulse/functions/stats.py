"""Statistical column expressions: distribution tails, Wilson bounds, hash-based uniforms.

Tails call the special functions of Apache Commons Math, which ships with Spark, through
``reflect``. They are applied to aggregated rows only (one row per test), never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Critical value of a two-sided 95% interval, used as is.
Z95 = 1.96


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _reflect(cls: str, method: str, *args: Column) -> Column:
    call = F.call_function("reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return call.cast("double")


def erfc(x) -> Column:
    """Complementary error function; NULL for NULL input."""
    x = _col(x)
    return F.when(x.isNotNull(), _reflect("org.apache.commons.math3.special.Erf", "erfc", x))


def normal_two_sided_p(z) -> Column:
    """Two-sided standard-normal tail probability of ``z``: erfc(|z| / sqrt 2)."""
    z = _col(z)
    return erfc(F.abs(z) / F.lit(2.0 ** 0.5))


def chi2_upper(x, df) -> Column:
    """Upper tail of a chi-square with ``df`` degrees of freedom: Q(df / 2, x / 2)."""
    x, df = _col(x), _col(df)
    ok = x.isNotNull() & df.isNotNull() & (df > 0)
    q = _reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", df / 2.0, F.greatest(x, F.lit(0.0)) / 2.0)
    return F.when(ok, q)


def student_t_two_sided_p(t, df) -> Column:
    """Two-sided Student's t tail: I_{df / (df + t^2)}(df / 2, 1 / 2)."""
    t, df = _col(t), _col(df)
    ok = t.isNotNull() & df.isNotNull() & (df > 0)
    x = df / (df + t * t)
    p = _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5))
    return F.when(ok, p)


def wilson_bounds(k, n, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval of k successes in n trials; n = 0 gives (0, 1)."""
    k, n = _col(k).cast("double"), _col(n).cast("double")
    p = F.try_divide(k, n)
    z2 = z * z
    centre = p + F.lit(z2) / (2.0 * n)
    half = F.lit(z) * F.sqrt(p * (1.0 - p) / n + F.lit(z2) / (4.0 * n * n))
    den = 1.0 + F.lit(z2) / n
    lo = F.when(n > 0, (centre - half) / den).otherwise(F.lit(0.0))
    hi = F.when(n > 0, (centre + half) / den).otherwise(F.lit(1.0))
    return lo, hi


def binomial_loglik(k, n) -> Column:
    """K ln(K/N) + (N-K) ln(1 - K/N), and 0 when K is 0 or N, or N is 0."""
    k, n = _col(k).cast("double"), _col(n).cast("double")
    p = F.try_divide(k, n)
    inner = k * F.log(p) + (n - k) * F.log(1.0 - p)
    return F.when((n <= 0) | (k <= 0) | (k >= n), F.lit(0.0)).otherwise(inner)


def uniform(seed: int, *keys) -> Column:
    """A repeatable uniform in (0, 1) from a seed and key columns.

    Independent of partitioning and row order: it hashes the values themselves. The first eight
    hex digits of an MD5 digest give 32 bits; adding 0.5 keeps the draw strictly inside (0, 1).
    """
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (bits + 0.5) / F.lit(float(2 ** 32))


def fast_uniform(seed: int, *keys) -> Column:
    """A repeatable uniform in (0, 1) from xxhash64; cheaper than :func:`uniform` in hot loops."""
    h = F.xxhash64(F.lit(seed), *[_col(k) for k in keys])
    bits = F.pmod(h, F.lit(2 ** 31)).cast("double")
    return (bits + 0.5) / F.lit(float(2 ** 31))
