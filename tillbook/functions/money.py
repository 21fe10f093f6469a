"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal from input to result, so totals do not depend on Spark's summation order, and
half a cent always rounds away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.schema import MONEY_TYPE


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to cents. Casting to a smaller scale rounds half away from zero."""
    return amount.cast(MONEY_TYPE.simpleString())


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum the non-null amounts in rows matching `condition`, returning 0 if there are none."""
    return total(F.when(condition, amount))


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Return `amount / divisor` rounded to cents, or null if the divisor is zero.

    Decimal division keeps six places, so 0.0049996 would round to 0.005 and then up to a cent.
    Subtracting the remainder first makes the quotient exact at three places, which avoids this
    double rounding.
    """
    remainder = F.try_mod(amount, divisor * F.lit(Decimal("0.001")))
    return round_to_cents(F.try_divide(amount - remainder, divisor))


def mean_amount(amount: Column | str) -> Column:
    """Return the mean of the non-null amounts rounded to cents, or null if there are none."""
    return divide_to_cents(F.sum(amount), F.count(amount))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Intended for final results passed to consumers."""
    # Reference columns by position: ad hoc results may have duplicate names or special characters.
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    select_exprs = [
        f"double({alias})" if isinstance(field.dataType, DecimalType) else alias
        for alias, field in zip(aliases, df.schema)
    ]
    return df.toDF(*aliases).selectExpr(*select_exprs).toDF(*df.columns)
