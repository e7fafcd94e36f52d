"""Test that jobs with a shuffle return the same rows after executor loss."""

import pytest

from blendbook.llm import jobs
from tests.outages import losing_executors
from tests.support import assert_same_rows, rows, sample_dir

SHUFFLING_JOBS = [
    jobs.exact_dedup,
    jobs.best_fit_packing,
    jobs.suffix_array_dedup,
    jobs.lm_scoring,
    jobs.nearest_neighbours,
    jobs.line_dedup,
    jobs.quality_classifier,
    jobs.token_binary_output,
    jobs.minhash_near_dedup,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_executor_loss_does_not_change_results(spark, many_partitions, job):
    expected = rows(job(spark, sample_dir("sf0.001")))
    with losing_executors(spark):
        actual = rows(job(spark, sample_dir("sf0.001")))
    assert_same_rows(actual, expected)
