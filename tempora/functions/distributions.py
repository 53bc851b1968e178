"""Distribution functions for p-values and interval limits, in NumPy.

They run inside pandas UDFs on already aggregated rows (one per series or
test), never on raw data.  Incomplete beta and gamma follow the standard
continued-fraction and series expansions (Abramowitz and Stegun 6.5, 26.5).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD_NORMAL = NormalDist()

Z_975 = 1.959964  # two-sided 95% normal quantile, as used by the interval definitions
Z_995 = 2.575829  # two-sided 99% normal quantile


def norm_cdf(x):
    x = np.asarray(x, dtype=float)
    return 0.5 * (1.0 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2.0))) if x.size else x


def norm_ppf(p):
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    ok = (p > 0) & (p < 1)
    out[ok] = [_STD_NORMAL.inv_cdf(v) for v in p[ok]]
    return out


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if not (x > 0):
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def gammainc_upper_reg(s: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(s, x)."""
    if x <= 0:
        return 1.0
    if x < s + 1.0:
        term = total = 1.0 / s
        ap = s
        for _ in range(1000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + s * math.log(x) - math.lgamma(s)))
    tiny = 1e-300
    b = x + 1.0 - s
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - s)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + s * math.log(x) - math.lgamma(s)) * h


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided Student-t p-value."""
    if t is None or df is None or not np.isfinite(t) or not (df > 0):
        return float("nan")
    return betainc_reg(df / 2.0, 0.5, df / (df + t * t))


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F(d1, d2) distribution."""
    if not np.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc_reg(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, k: float) -> float:
    """Upper tail of the chi-square(k) distribution."""
    if not np.isfinite(x) or k <= 0:
        return float("nan")
    return gammainc_upper_reg(k / 2.0, x / 2.0)


# MacKinnon (1994) response surface for the constant-only ADF statistic:
# small-p and large-p polynomial coefficients, and the statistic range limits.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) constant-only critical values: b0 + b1/n + b2/n^2 + b3/n^3
ADF_CRIT = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def adf_pvalue(tau: float) -> float:
    if not np.isfinite(tau):
        return float("nan")
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    if tau <= ADF_TAU_STAR:
        c = ADF_SMALLP
        z = c[0] + c[1] * tau + c[2] * tau**2
    else:
        c = ADF_LARGEP
        z = c[0] + c[1] * tau + c[2] * tau**2 + c[3] * tau**3
    return float(0.5 * (1.0 + math.erf(z / math.sqrt(2.0))))


def adf_critical(nobs: int) -> dict:
    return {k: b[0] + b[1] / nobs + b[2] / nobs**2 + b[3] / nobs**3 for k, b in ADF_CRIT.items()}


# KPSS level-stationarity critical values (Kwiatkowski et al. 1992, table 1)
KPSS_CRIT = [(0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01)]


def kpss_pvalue(stat: float) -> float:
    xs = [c for c, _ in KPSS_CRIT]
    ps = [p for _, p in KPSS_CRIT]
    return float(np.interp(stat, xs, ps))
