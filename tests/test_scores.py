import math

import pytest

from blendbook.operators import scoring
from blendbook.plans import ensembles, scores, scores_sql
from blendbook.sources.schemas import PREDICTIONS, TARGETS
from tests.support import (
    assert_same_rows,
    day,
    holdout_prediction,
    live_prediction,
    rows,
    share,
    run_duckdb_sql,
    target_row,
    collect_sorted_tuples,
)

ROUND = day("2024-06-14")
WORST_LOSS = -math.log(1e-15)


def test_log_loss_counts_duplicates_on_both_join_sides_and_keeps_unmatched_users(
    data, run
):
    preds_by_user = {
        "ann": [("A", 0.5), ("A", 0.5), ("B", 1.5), ("A", math.nan)],
        "bob": [(None, 0.5), ("a", 0.5), ("C", 0.5)],
    }
    data.add(
        targets=[
            target_row("A", 1),
            target_row("A", 0),
            target_row("B", 0),
            target_row("C", 2),
            target_row(None, 1),
        ],
        predictions=[
            holdout_prediction(user, *row)
            for user in preds_by_user
            for row in preds_by_user[user]
        ],
    )
    assert collect_sorted_tuples(run(scores.eval_log_loss).drop("challenge")) == [
        ("ann", 5, pytest.approx((4 * math.log(2) + WORST_LOSS) / 5)),
        ("bob", 0, None),
    ]


def test_mape_divides_by_epsilon_for_zero_target(data, run):
    forecasts = [("ann", "A", 12.0), ("ann", "Z", 0.0), ("bob", "Z", 1.0)]
    data.add(
        targets=[
            target_row("A", 8, challenge="demand"),
            target_row("Z", 0, challenge="demand"),
        ],
        predictions=[holdout_prediction(*row, challenge="demand") for row in forecasts],
    )
    assert collect_sorted_tuples(run(scores.eval_mape)) == [
        ("ann", 2, 1, 0.25),
        ("bob", 1, 1, 2.0**52),
    ]


def test_mape_avoids_join_explosion_for_key_with_many_distinct_targets(
    data, run, warehouse, many_partitions
):
    targets = [
        *(("hot", value) for value in [*range(-20, 300), 0, 7, 7, None]),
        ("calm", 4),
        ("calm", 5),
    ]
    forecasts = [(f"u{n % 50}", "hot", n * 1.5 - 30) for n in range(300)] + [
        ("zero", "hot", 0.0),
        ("u1", "calm", 3.0),
    ]
    data.add(
        targets=[target_row(*target, challenge="demand") for target in targets]
        + [target_row("no zero", value, challenge="demand") for value in range(1, 40)],
        predictions=[holdout_prediction(*row, challenge="demand") for row in forecasts]
        + [
            holdout_prediction(f"v{n}", "no zero", n * 2.5 - 5, challenge="demand")
            for n in range(20)
        ],
    )
    assert_same_rows(
        rows(run(scores.eval_mape)), run_duckdb_sql(scores_sql.EVAL_MAPE, data.path)
    )
    assert (
        scoring.percentage_pairs(
            warehouse.table(PREDICTIONS), warehouse.table(TARGETS)
        ).count()
        <= 4 * 322
    )


def test_roc_auc_counts_ties_as_half_and_is_scale_invariant(data, run, many_partitions):
    preds_by_user = {
        "ann": [0.9, 0.4, 0.4, 0.1],
        "scaled": [9.0, 0.0, -0.0, -7.0],
        "flat": [0.3] * 4,
        "one class": [0.1, 0.2],
    }
    data.add(
        targets=[target_row(ticker, int(ticker < "C")) for ticker in "ABCD"],
        predictions=[
            holdout_prediction(user, *row)
            for user in preds_by_user
            for row in zip("ABCD", preds_by_user[user])
        ],
    )
    auc_by_user = dict(
        collect_sorted_tuples(run(scores.plugin_metric_auc), "user_id", "auc")
    )
    assert auc_by_user == {
        "ann": 0.875,
        "scaled": 0.875,
        "flat": 0.5,
        "one class": None,
    }


def test_losses_equal_to_nine_decimals_share_rank(data, run):
    preds_by_user = {"ann": 0.8, "bob": 0.8 + 1e-12, "cyd": 0.8 - 1e-6}
    data.add(
        targets=[target_row("A", 1, ROUND)],
        predictions=[
            live_prediction(u, "A", preds_by_user[u], ROUND) for u in preds_by_user
        ],
    )
    assert collect_sorted_tuples(run(scores.round_scores), "user_id", "place") == [
        ("ann", 1),
        ("bob", 1),
        ("cyd", 3),
    ]


def test_metamodel_metrics_are_stable_when_all_users_assign_zero_probability_to_true_label(
    data, run
):
    preds_by_user = {"ann": [0.0, 0.9], "bob": [0.0, 0.3]}
    data.add(
        targets=[target_row(ticker, 1, ROUND) for ticker in "AB"],
        predictions=[
            live_prediction(user, *row, ROUND)
            for user in preds_by_user
            for row in zip("AB", preds_by_user[user])
        ],
        prize_assignment=[share("ann", "0.5"), share("bob", "0.5")],
    )
    blend_loss = (WORST_LOSS - math.log(0.6)) / 2
    assert collect_sorted_tuples(
        run(ensembles.metamodel_optimality_gap), "blend_loss", "best_ratio"
    ) == [pytest.approx((blend_loss, 0.9 / 0.6 / 2))]
    assert collect_sorted_tuples(
        run(ensembles.metamodel_contribution), "user_id", "loss_without"
    ) == [
        ("ann", pytest.approx(-math.log(0.25 * 0.4) / 2)),
        ("bob", pytest.approx(-math.log(0.25 * 0.7) / 2)),
    ]
