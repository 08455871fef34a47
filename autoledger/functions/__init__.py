"""Column expressions: text cleansing and exact decimal arithmetic."""

from autoledger.functions.money import (
    base_price,
    discount_applied,
    exact_mean,
    exact_sum,
    final_from_base,
    mean_of,
    percentage,
)
from autoledger.functions.text import (
    brand_of,
    clean_country,
    color_of,
    model_of,
    phone_digits,
    trim_spaces,
)

__all__ = [
    "base_price",
    "brand_of",
    "clean_country",
    "color_of",
    "discount_applied",
    "exact_mean",
    "exact_sum",
    "final_from_base",
    "mean_of",
    "model_of",
    "percentage",
    "phone_digits",
    "trim_spaces",
]
