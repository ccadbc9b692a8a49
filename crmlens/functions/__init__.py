"""Column expressions used by the operators: channel taxonomy, rounding,
safe ratios, date labels, text clean-up and taxpayer-id checks.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from crmlens.functions.channels import channel, is_digital, is_store
from crmlens.functions.dates import en_month_label, en_short_month_label, month_start, pt_month_label
from crmlens.functions.numeric import pct_change, r2, ratio_or_zero, safe_ratio

__all__ = [
    "channel",
    "en_month_label",
    "en_short_month_label",
    "is_digital",
    "is_store",
    "month_start",
    "pct_change",
    "pt_month_label",
    "r2",
    "ratio_or_zero",
    "safe_ratio",
]
