"""Rate parsing and saving arithmetic as column expressions.

The saving is computed in doubles and rounded once at the end: the difference
``order amount - quote amount * rate`` is cast to ``DECIMAL(38,2)``, which
rounds the double's shortest decimal text half away from zero (1.005 becomes
1.01).  Exact decimal arithmetic would give a different cent on some rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxsavings.config import SAVING_TYPE

# A rate text, once trimmed: optional sign, digits, optional point and
# digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Reasons a row with a matched rate is excluded from the savings.
BAD_RATE = "bad_rate"
NULL_AMOUNT = "null_amount"
NON_FINITE_SAVING = "non_finite_saving"


def trimmed(text: Column) -> Column:
    """Text without leading or trailing whitespace."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def rate_value(text: Column) -> Column:
    """The rate as a double, or null when the trimmed text is not a number."""
    t = trimmed(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def round_saving(saving: Column) -> Column:
    """Round a double saving to the published scale; null when not finite."""
    return F.when(is_finite(saving), saving.try_cast(SAVING_TYPE))
