"""Entity resolution for customer accounts, with match weights fitted on clerical reviews.

Each field agreement or disagreement has a weight, and the weights sum to the log odds that two
accounts belong to the same person (Fellegi and Sunter, 1969). Spark aggregates the reviews into
counts per evidence pattern. The number of patterns is bounded, so the fit is small at any scale.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs
from tallyline.operators.components import connected_components
from tallyline.operators.groups import SkewAwareGroups, group_aggregate
from tallyline.operators.linkage import (
    PAIR_KEYS,
    can_exceed_threshold,
    generate_candidate_pairs,
    compare_accounts,
)
from tallyline.storage import materialize

# Prior log-odds weight for each kind of evidence. `base` is the intercept, applied to every pair.
PRIOR_WEIGHTS = {
    "base": -4.0,
    **{"name:same": 4.0, "name:close": 3.5, "name:similar": 3.0, "name:loose": 1.0},
    **{
        "name:initial": 2.0,
        "name:one_word": 0.0,
        "name:unknown": -2.0,
        "name:other": -6.0,
    },
    **{"zone:same": 0.0, "zone:other": -2.0, "town:same": 1.0, "town:other": -1.5},
    **{"practice:same": 2.0, "practice:close": 1.5, "practice:other": -1.0},
    **{
        "speciality:same": 1.0,
        "speciality:other": -2.5,
        "phone:same": 2.5,
        "phone:other": -0.5,
    },
}

# Variance of the Gaussian prior on each weight, and the assumed reviewer error rate.
_PRIOR_VARIANCE, _REVIEW_ERROR = 2.0, 0.02
_FITTING_STEPS = 100


def aggregate_reviewed_pairs(reviews: DataFrame, test_start_date: date) -> DataFrame:
    """Aggregate reviews into one row per pair of distinct accounts, with the smaller id first.

    `yes` and `no` count the labels given before `test_start_date`. Pairs with no review before
    that date get a `test_label` if all their later reviews agree.
    """
    is_train = f"reviewed_at < TIMESTAMP_NTZ '{test_start_date}'"
    id_cols = ", ".join(PAIR_KEYS)
    pairs = reviews.filter(" <> ".join(PAIR_KEYS)).groupBy(
        *exprs(
            f"least({id_cols}) AS {PAIR_KEYS[0]}",
            f"greatest({id_cols}) AS {PAIR_KEYS[1]}",
        )
    )
    is_test_pair = f"NOT any({is_train}) AND min(same_person) = max(same_person)"
    return pairs.agg(
        *exprs(
            f"count_if({is_train} AND same_person) AS yes",
            f"count_if({is_train} AND NOT same_person) AS no",
            f"IF({is_test_pair}, max(same_person), NULL) AS test_label",
        )
    )


def fit_match_weights(pairs: DataFrame, profiles: DataFrame) -> dict[str, float]:
    """Fit maximum a posteriori match weights on the output of `aggregate_reviewed_pairs`.

    With few reviews, the weights stay close to the priors. The first phase treats every label as
    correct. The second models label noise under the current weights, so that a reviewer's error
    on an obvious pair does not attenuate them.
    """
    comparisons = compare_accounts(pairs.filter("yes + no > 0"), profiles)
    patterns = sorted(comparisons.groupBy("evidence").sum("yes", "no").collect())
    indicators = [
        [name in ("base", *row.evidence) for name in PRIOR_WEIGHTS] for row in patterns
    ]
    design = np.array(indicators, float).reshape(-1, len(PRIOR_WEIGHTS))
    positives, negatives = (
        np.array([row[1:] for row in patterns], float).reshape(-1, 2).T
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    for label_log_odds in np.repeat(
        [np.inf, np.log((1 - _REVIEW_ERROR) / _REVIEW_ERROR)], _FITTING_STEPS
    ):
        log_odds = design @ weights
        prob = _sigmoid(log_odds)
        matches = positives * _sigmoid(
            log_odds + label_log_odds
        ) + negatives * _sigmoid(log_odds - label_log_odds)
        gradient = (
            design.T @ (matches - (positives + negatives) * prob)
            - (weights - prior) / _PRIOR_VARIANCE
        )
        hessian = (design.T * (positives + negatives) * prob * (1 - prob)) @ design
        step = np.linalg.solve(hessian + np.eye(len(prior)) / _PRIOR_VARIANCE, gradient)
        weights = weights + step / max(1, np.abs(design @ step).max(initial=0))
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def find_matching_pairs(profiles: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return the candidate pairs whose match probability exceeds 0.5, with their `log_odds`."""
    map_entries = ", ".join(f"'{name}', {weight}D" for name, weight in weights.items())
    log_odds = f"aggregate(evidence, {weights['base']}D, (sum, item) -> sum + map({map_entries})[item])"
    candidates = generate_candidate_pairs(
        profiles, condition=can_exceed_threshold(weights, -weights["base"])
    )
    comparisons = materialize(compare_accounts(candidates, profiles))
    return comparisons.selectExpr("*", f"{log_odds} AS log_odds").filter("log_odds > 0")


def assign_person_ids(accounts: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each account a `person_id` (the smallest id in its connected component) and `group_size`."""
    components = materialize(
        connected_components(matches.select(*PAIR_KEYS).toDF("node", "other"))
    )
    groups = SkewAwareGroups(components, ["leader"], ["node"]).with_columns(
        components,
        person_id=group_aggregate("min", "node"),
        group_size=group_aggregate("sum", "1L"),
    )
    return accounts.join(groups, accounts.account_id == groups.node, "left").selectExpr(
        *("account_id", "customer_code"),
        *(
            "coalesce(person_id, account_id) AS person_id",
            "coalesce(group_size, 1L) AS group_size",
        ),
    )


def evaluate_test_pairs(pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the reviewed pairs of known accounts that have a `test_label`.

    `pairs` comes from `aggregate_reviewed_pairs`. `is_grouped` marks pairs sharing a `person_id`.
    """
    pairs = pairs.filter("test_label IS NOT NULL")
    for join_key, person_col in zip(PAIR_KEYS, ("one", "other")):
        person_ids = assignments.selectExpr(
            f"account_id AS {join_key}", f"person_id AS {person_col}"
        )
        pairs = pairs.join(person_ids, join_key)
    return pairs.selectExpr(*PAIR_KEYS, "test_label", "one = other AS is_grouped")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
