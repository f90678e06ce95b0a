"""Column builders: every scalar rule of the workload as a native expression."""

from hoopcast.functions.dates import date_range, lookback_dates, parse_game_date
from hoopcast.functions.gaussian import (confidence_score, gaussian_nll,
                                         normal_upper_tail, sigma_from_log_var,
                                         threshold_probability)
from hoopcast.functions.minutes import parse_minutes
from hoopcast.functions.risk import risk_label

__all__ = ["confidence_score", "date_range", "gaussian_nll", "lookback_dates",
           "normal_upper_tail", "parse_game_date", "parse_minutes", "risk_label",
           "sigma_from_log_var", "threshold_probability"]
