"""Column expressions: exact rounding, growth rates and response bands."""

from econpanel.functions.bands import BANDS, response_band
from econpanel.functions.numeric import (
    MONEY,
    exact,
    growth_gap_pct,
    growth_pct,
    mean_rounded,
    rr,
)

__all__ = [
    "BANDS",
    "MONEY",
    "exact",
    "growth_gap_pct",
    "growth_pct",
    "mean_rounded",
    "response_band",
    "rr",
]
