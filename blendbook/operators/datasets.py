"""Build the inference dataset, and profile tables to detect differences between a copy and its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnan,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from blendbook.functions.logic import is_finite, all_not_null
from blendbook.functions.parsing import parse_date
from blendbook.operators.joins import lookup_join, union_all
from blendbook.session import create_literal_df, materialize
from blendbook.sources.csv_text import select_csv_columns
from blendbook.sources.objects import PLATFORM_BUCKET, named
from blendbook.sources.schemas import FEATURES
from blendbook.sources.shards import SHARD_SEPARATOR


def read_raw_table(objects: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns as strings from a vendor table delivered as CSV shards."""
    shards = named(objects, f"raw/{name}{SHARD_SEPARATOR}<shard>.csv", PLATFORM_BUCKET)
    return select_csv_columns(shards.select("shard", "content"), columns).drop("shard")


def build_signal_features(objects: DataFrame, panel: DataFrame) -> DataFrame:
    """Join each (date, signal ticker) to be predicted to the features of its price ticker.

    The vendor and the price feed use different ticker symbols, linked by a mapping table. Signals that are
    unmapped or have no features on their date are kept with null features. Rows from the vendor's files
    are deduplicated.
    """
    signals = (
        read_raw_table(objects, "p_signals", ("Obs_Date", "Ticker"))
        .select(
            parse_date(col("Obs_Date")).alias("signal_date"),
            col("Ticker").alias("signal_ticker"),
        )
        .filter(all_not_null("signal_date", "signal_ticker"))
        .distinct()
    )
    ticker_map = (
        read_raw_table(objects, "ticker_map", ("price_ticker", "signal_ticker"))
        .dropna()
        .distinct()
    )
    join_key = ["signal_date", "price_ticker"]
    mapped_signals = materialize(signals.join(ticker_map, "signal_ticker", "left"))
    features = panel.withColumns(
        {"signal_date": col("obs_date"), "price_ticker": col("ticker")}
    )
    # Use inner + anti joins: an outer join could neither broadcast the signals nor split a skewed panel key.
    unmatched_signals = lookup_join(
        mapped_signals, features.select(*join_key).dropna().distinct(), join_key, "anti"
    )
    return union_all(
        [
            lookup_join(features, mapped_signals.dropna(), join_key, "inner"),
            unmatched_signals,
        ]
    ).select("signal_date", "signal_ticker", "obs_date", "ticker", *FEATURES)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, missing count (null, NaN or empty) and, if numeric, sum of absolute values."""
    numeric_flags = [isinstance(field.dataType, NumericType) for field in df.schema]
    # Unpivot to run one small aggregation, since hundreds of aggregate expressions would fail to compile.
    value_exprs = ", ".join(
        f"double(`{name}`)" if is_numeric else f"if(string(`{name}`) <> '', 0D, NULL)"
        for name, is_numeric in zip(df.columns, numeric_flags)
    )
    column_stats = (
        df.selectExpr(f"posexplode(array({value_exprs})) AS (position, value)")
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value").isNull() | isnan("value")).alias("n_missing"),
            F.sum(when(is_finite("value"), F.abs("value"))).alias("abs_sum"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        zip(range(len(numeric_flags)), df.columns, numeric_flags),
        "position int, column_name string, is_number boolean",
    )
    return column_metadata.join(column_stats, "position", "left").select(
        "column_name",
        zeroifnull("n_rows").alias("n_rows"),
        zeroifnull("n_missing").alias("n_missing"),
        when(col("is_number"), zeroifnull("abs_sum")).alias("abs_sum"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column, null value and distinct ticker counts."""
    null_count = expr(" + ".join(f"bigint(`{name}` IS NULL)" for name in df.columns))
    ticker = col("ticker") if "ticker" in df.columns else lit(None).cast("string")
    return df.select(null_count.alias("nulls"), ticker.alias("ticker")).agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        zeroifnull(F.sum("nulls")).alias("n_null_cells"),
        count_distinct("ticker").alias("n_tickers"),
    )


def union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding a `table_name` column to each."""
    return union_all(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
