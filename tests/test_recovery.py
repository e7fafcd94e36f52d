"""Test that ledger, running total and ranking jobs return correct results after executor loss."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blendbook.plans import billing, billing_sql, scores, scores_sql
from tests.outages import losing_executors
from tests.support import (
    assert_same_rows,
    rows,
    sample_dir,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def test_simulated_executor_loss_triggers_recomputation(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    counts_df = (
        spark.range(100).mapInArrow(count_rows, "id long").withColumn("n", lit(1))
    )
    for modulus in 64, 32, 16, 8, 4, 2:
        counts_df = counts_df.groupBy((col("id") % modulus).alias("id")).agg(
            F.sum("n").alias("n")
        )
    with losing_executors(spark):
        assert collect_sorted_tuples(counts_df) == [(0, 50), (1, 50)]
    assert rows_processed.value > 100


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            billing.ledger_update, billing_sql.LEDGER_UPDATE, id="ledger_update"
        ),
        pytest.param(
            billing.account_statement,
            billing_sql.ACCOUNT_STATEMENT,
            id="account_statement",
        ),
        pytest.param(scores.round_scores, scores_sql.ROUND_SCORES, id="round_scores"),
    ],
)
def test_executor_loss_does_not_change_results(
    spark, many_partitions, no_broadcasts, job, sql
):
    with losing_executors(spark):
        actual = rows(job(spark, sample_dir("sf0.01")))
    assert_same_rows(actual, run_duckdb_sql(sql, sample_dir("sf0.01")))
