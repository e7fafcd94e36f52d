"""Rounding and sign rules for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, when

MONEY_TYPE = "decimal(18,2)"
# Transaction types that affect the spendable credit balance. All others affect the prize wallet.
CREDIT_TYPES = ("top-up", "cloud-cost")


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, treating null (such as a sum over no rows) as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def charge(billable: Column) -> Column:
    """Round a billable amount up to cents.

    It is first rounded to nine decimals, so that floating-point error in a sum (1.1000000000000001)
    doesn't add a cent, and the order of summation doesn't matter.
    """
    return ceil(billable.try_cast("decimal(24,9)"), 2).cast(MONEY_TYPE)


def prize(share: Column, pool: Column) -> Column:
    """Compute a share of the prize pool, rounded once to cents (half away from zero)."""
    # These precisions keep the product within 38 digits, beyond which Spark would round it early.
    return F.round(share.cast("decimal(26,14)") * pool.cast("decimal(11,2)"), 2).cast(
        MONEY_TYPE
    )


def signed_amount() -> Column:
    """Return a ledger row's signed amount, positive if it is in the user's favour."""
    return when(col("transaction_side"), col("amount")).otherwise(-col("amount"))


def moves_credits() -> Column:
    return col("transaction_type").isin(*CREDIT_TYPES)


def credits_change() -> Column:
    return when(moves_credits(), signed_amount())


def wallet_change() -> Column:
    return when(~moves_credits(), signed_amount())
