"""Column expressions used by the operators and factors."""

from panelforge.functions.columns import (
    absolute_gap,
    below_with_tolerance,
    clip_values,
    conditional_choice,
    fill_constant,
    normalise_code,
    null_smallest_less,
    report_round,
    row_max,
    safe_ratio,
)
from panelforge.functions.normal import normal_cvar_multiplier, normal_var_multiplier

__all__ = [
    "absolute_gap",
    "below_with_tolerance",
    "clip_values",
    "conditional_choice",
    "fill_constant",
    "normal_cvar_multiplier",
    "normal_var_multiplier",
    "normalise_code",
    "null_smallest_less",
    "report_round",
    "row_max",
    "safe_ratio",
]
