"""Probability distribution functions used by the statistical tests."""

import math

# Beyond this many standard deviations, the tail probability is zero in double precision.
TAIL_CUTOFF = 40


def normal_tail(z: float) -> float:
    """Return the standard normal survival function, ``P(Z > z)``."""
    return math.erfc(z / math.sqrt(2)) / 2


def chi_square_cdf(x: float, degrees_of_freedom: float) -> float:
    """Compute the chi-squared CDF at ``x`` using the lower incomplete gamma series."""
    shape, half_x = degrees_of_freedom / 2, x / 2
    if half_x <= 0:
        return 0.0
    if half_x > shape + TAIL_CUTOFF * (1 + math.sqrt(shape) / 4):
        return 1.0
    term = total = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    while term > total * 1e-16:
        shape += 1
        term *= half_x / shape
        total += term
    return min(total, 1.0)


def chi_square_quantile(probability: float, degrees_of_freedom: float) -> float:
    """Compute the chi-squared quantile (inverse CDF) by bisection."""
    low = 0.0
    high = degrees_of_freedom + TAIL_CUTOFF * (2 + math.sqrt(degrees_of_freedom))
    for _ in range(60):
        mid = (low + high) / 2
        if chi_square_cdf(mid, degrees_of_freedom) < probability:
            low = mid
        else:
            high = mid
    return high
