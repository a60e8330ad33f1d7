"""Tail probabilities for significance tests."""

import itertools
import math

_MIN_P_VALUE = 1e-300


def student_t_two_sided_p_value(t_value: float, degrees_of_freedom: int) -> float:
    """Return P(|T| >= |t|) for Student's t distribution, or 0 if it is below 1e-300."""
    odds = t_value * t_value / degrees_of_freedom
    if odds == 0:
        return 1.0
    a = degrees_of_freedom / 2
    b = 0.5
    x = 1 / (1 + odds)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(b * math.log(odds) - (a + b) * math.log1p(odds) - log_beta)
    if x < (a + 1) / (a + b + 2):
        p_value = prefactor / (a * _beta_continued_fraction(a, b, x))
    else:
        p_value = 1 - prefactor / (b * _beta_continued_fraction(b, a, odds * x))
    return p_value if p_value >= _MIN_P_VALUE else 0.0


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    value, c, d = 1.0, 1.0, 0.0
    for term in itertools.count(1):
        m = term // 2
        numerator = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        coefficient = numerator * x / ((a + term - 1) * (a + term))
        d = 1 / (1 + coefficient * d)
        c = 1 + coefficient / c
        value *= c * d
        if term % 2 and not abs(c * d - 1) > 1e-14:
            return value
