"""Pricing of metered usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    zeroifnull,
)

from blendbook.functions.tariff import sandbox_units, usage_units
from blendbook.functions.times import month_start
from blendbook.operators.joins import lookup_join, union_all


def _with_amounts(priced_usage: DataFrame, units: Column) -> DataFrame:
    return priced_usage.withColumns(
        {
            "cloud_cost": units * col("cost_per_unit"),
            "cloud_billable": units * col("bill_per_unit"),
        }
    )


def price_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Add currency, cloud_cost (paid by the platform) and cloud_billable (paid by the user) to run usage.

    Prices are joined on resource and zone. Unmatched rows are kept, with nulls in the added columns.
    """
    priced_usage = _with_amounts(
        usage.join(prices, ["resource_id", "zone"], "left"), usage_units()
    )
    return priced_usage.select(
        *usage.columns, "currency", "cloud_cost", "cloud_billable"
    )


def price_sandbox_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Price sandbox usage by joining on resource only, producing one row per matching price in any zone."""
    priced_usage = usage.join(
        prices.withColumnRenamed("zone", "price_zone"), "resource_id", "left"
    )
    return _with_amounts(priced_usage, sandbox_units()).select(
        *usage.columns, "price_zone", "currency", "cloud_cost", "cloud_billable"
    )


def with_user_ids(df: DataFrame, users: DataFrame) -> DataFrame:
    """Look up user_id by email, returning one row per matching account or a null user_id if none matches."""
    return lookup_join(df, users.select("user_email", "user_id"), ["user_email"])


def rollup_margins(priced_usage: DataFrame) -> DataFrame:
    """Roll up cost and billable amounts from month, resource and zone (depth 3) to the grand total (depth 0)."""
    rollup_cols = ["month_start", "resource_id", "zone"]
    # Grouping sets replicate their input rows, so pre-aggregate the raw usage per user.
    user_totals = priced_usage.groupBy(
        month_start("registry_timestamp").alias("month_start"),
        "resource_id",
        "zone",
        "user_id",
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("cloud_billable").isNull()).alias("n_unpriced"),
        F.sum("cloud_cost").alias("cloud_cost"),
        F.sum("cloud_billable").alias("cloud_billable"),
    )
    agg_exprs = [
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        zeroifnull(F.sum("n_unpriced")).alias("n_unpriced"),
        count_distinct("user_id").alias("n_users"),
        zeroifnull(F.sum("cloud_cost")).alias("cloud_cost"),
        zeroifnull(F.sum("cloud_billable")).alias("cloud_billable"),
    ]
    depth = (len(rollup_cols) - bit_count(grouping_id())).alias("depth")
    subtotals = user_totals.groupingSets(
        [rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols
    ).agg(depth, *agg_exprs)
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    report = union_all([subtotals, user_totals.agg(lit(0).alias("depth"), *agg_exprs)])
    return report.select(
        "depth", *(column for column in report.columns if column != "depth")
    )
