"""Price expressions: cents rounding, validity, premium flag, platform names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens import config


def cents(price: Column) -> Column:
    """Round a double price half up to two decimals from its shortest decimal
    text, as decimal(10,2); null when it does not fit (NaN, infinite, >= 1e8).

    Going through the text keeps 1.005 at 1.01 and 0.004 at 0.00, where
    rounding the binary double would give 1.00.
    """
    exact = price.cast("string").try_cast("decimal(38,25)")
    return F.round(exact, 2).try_cast("decimal(10,2)")


def is_valid_price(price: Column, rounded: Column) -> Column:
    """Finite, above zero, and below the upper bound once rounded to cents."""
    return (price.isNotNull() & ~F.isnan(price) & (price > 0) & rounded.isNotNull()
            & (rounded < F.lit(config.PRICE_UPPER_BOUND)))


def is_premium(price: Column, threshold: float = config.PREMIUM_THRESHOLD) -> Column:
    """The unrounded price is strictly above the threshold."""
    return price > F.lit(float(threshold))


def platform_name(platform: Column, rules=config.PLATFORM_RULES) -> Column:
    """Canonical platform: the first rule whose fragment occurs in the
    lower-cased text, else the text without outer U+0020 spaces, upper-cased
    with full Unicode rules (tabs and no-break spaces are kept)."""
    lowered = F.lower(platform)
    out = None
    for fragment, name in rules:
        cond = lowered.contains(fragment)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    fallback = F.upper(F.trim(platform))
    return fallback if out is None else out.otherwise(fallback)
