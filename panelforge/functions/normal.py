"""Multipliers of the parametric (normal) value at risk and expected shortfall."""

from __future__ import annotations

from statistics import NormalDist


def normal_var_multiplier(confidence: float = 0.95) -> float:
    """``z`` such that ``VaR = z * sigma - mu`` with losses counted positive."""
    return NormalDist().inv_cdf(confidence)


def normal_cvar_multiplier(confidence: float = 0.95) -> float:
    """``phi(z) / (1 - confidence)`` such that ``CVaR = m * sigma - mu``."""
    z = NormalDist().inv_cdf(confidence)
    return NormalDist().pdf(z) / (1.0 - confidence)
