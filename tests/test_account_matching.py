"""Tests for account entity resolution. All names, places and phone numbers are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from tallyline.jobs.accounts import run_account_matching
from tallyline.models.accounts import (
    PRIOR_WEIGHTS,
    fit_match_weights,
    find_matching_pairs,
    aggregate_reviewed_pairs,
)
from tallyline.operators import linkage
from tallyline.operators.linkage import (
    ACCOUNT_DETAILS,
    normalize_accounts,
    generate_candidate_pairs,
)
from tallyline.plans.predictions import customer_account_matching
from tallyline.storage import materialize
from tests.builders import make_df, values
from tests.task_metrics import make_no_broadcast_session, measure_shuffle

CUT_OFF = date(2026, 6, 1)
EARLY = datetime(2026, 5, 31, 23, 59)
LATE = datetime(2026, 6, 1)
DEFAULT_ACCOUNT = dict(
    zip(
        ACCOUNT_DETAILS,
        ("Dr Marta Lindqvist", "ZN1", "Elm", "Oak Clinic", "Skin", "5550001111"),
    )
)
OTHER_PRACTICE = {
    "town": "Fir",
    "practice": "Yew Hospital",
    "speciality": "Eyes",
    "phone": "5559998888",
}


def make_accounts(spark, *accounts: dict):
    columns = ", ".join(
        f"{name} string" for name in ("customer_code", *ACCOUNT_DETAILS)
    )
    rows = (
        {"account_id": n, **DEFAULT_ACCOUNT, **account}
        for n, account in enumerate(accounts, 1)
    )
    return make_df(spark, rows, f"account_id bigint, {columns}")


def make_reviews(spark, *rows: tuple):
    columns = "account_id bigint, other_account_id bigint, same_person boolean"
    return make_df(spark, rows, f"reviewed_at timestamp_ntz, {columns}")


def test_groups_variants_but_not_relatives_colleagues_or_namesakes(spark, output):
    same_person_accounts = [
        {},
        {
            "customer_name": " LINDQVIST, Márta (MD)",
            "practice": "oak cl.",
            "phone": "0",
        },
        {"customer_name": "Prof M. Lindqvist", "phone": "(555) 000-1111", "town": None},
        {"customer_name": "Matra K. Lindquist\nc/o Block 2", "phone": "05550001111"},
        {**OTHER_PRACTICE, "speciality": "Skin", "phone": DEFAULT_ACCOUNT["phone"]},
    ]
    other_accounts = [
        {"customer_name": "Dr Henrik Lindqvist"},
        {"customer_name": "Dr Marta Okafor"},
        OTHER_PRACTICE,
        *[dict.fromkeys(ACCOUNT_DETAILS) | {"phone": "0", "town": " "}] * 2,
    ]
    reviews = make_reviews(
        spark, (LATE, 2, 1, True), (LATE, 1, 8, True), (LATE, 1, 99, True)
    )

    result = run_account_matching(
        make_accounts(spark, *same_person_accounts, *other_accounts),
        reviews,
        output,
        CUT_OFF,
    )

    actual = [
        row[1:] for row in values(result.rows, "account_id", "person_id", "group_size")
    ]
    assert actual == [(1, 5)] * 5 + [(n, 1) for n in range(6, 11)]
    assert result.figures == {
        **{"accounts": 10, "persons": 6},
        **{"test_pairs": 2, "test_precision": 1.0, "test_recall": 0.5},
    }


def test_holds_out_only_unseen_pairs_with_consistent_labels(spark):
    reviews = make_reviews(
        spark,
        *((EARLY, 1, 2, True), (EARLY, 2, 1, False), (LATE, 1, 2, True)),
        *(
            (EARLY, 1, 3, None),
            (LATE, 1, 3, True),
            (LATE, 1, 4, True),
            (LATE, 4, 1, False),
        ),
        *(
            (LATE, 5, 1, False),
            (LATE, 1, 5, None),
            (LATE, 1, 6, None),
            (LATE, 7, 7, True),
        ),
    )
    assert values(aggregate_reviewed_pairs(reviews, CUT_OFF)) == [
        *((1, 2, 1, 1, None), (1, 3, 0, 0, None), (1, 4, 0, 0, None)),
        *((1, 5, 0, 0, False), (1, 6, 0, 0, None)),
    ]


def test_fit_uses_only_reviews_before_cutoff_and_tolerates_label_noise(spark):
    profiles = normalize_accounts(make_accounts(spark, *[{}, OTHER_PRACTICE] * 60))
    labelled_pairs = [(2 * n - 1, 2 * n, n % 20 > 0) for n in range(1, 61)]
    features = [
        "base",
        "name:same",
        "zone:same",
        *(f"{field}:other" for field in OTHER_PRACTICE),
    ]

    def fit_weights(reviewed_at: datetime) -> dict[str, float]:
        reviews = make_reviews(
            spark, *((reviewed_at, *pair) for pair in labelled_pairs)
        )
        return fit_match_weights(aggregate_reviewed_pairs(reviews, CUT_OFF), profiles)

    assert fit_weights(LATE) == PRIOR_WEIGHTS
    assert (
        sum(map(PRIOR_WEIGHTS.get, features))
        < 0
        < sum(map(fit_weights(EARLY).get, features))
    )


def test_skewed_block_yields_linear_pair_count_and_one_person(splitting_spark, output):
    accounts = make_accounts(splitting_spark, *[{}] * 400)
    pairs = values(generate_candidate_pairs(normalize_accounts(accounts), window=3))
    assert pairs == [
        (n, m) for n in range(1, 401) for m in range(n + 1, min(n + 3, 400) + 1)
    ]
    result = run_account_matching(
        accounts, make_reviews(splitting_spark), output, CUT_OFF
    )
    assert set(values(result.rows, "person_id", "group_size")) == {(1, 400)}
    assert result.figures["test_precision"] is None


@pytest.mark.parametrize(
    ("scale", "precision", "recall"), [("sf0.01", 0.8, 0.8), ("sf0.1", 0.93, 0.88)]
)
def test_sample_data_meets_held_out_precision_and_recall(
    spark, data_root, scale, precision, recall
):
    rows = customer_account_matching(spark, str(data_root / scale)).collect()
    group_sizes = Counter(row.person_id for row in rows)
    assert rows[0].test_precision >= precision and rows[0].test_recall >= recall
    assert (
        0.78 <= len(group_sizes) / len(rows) <= 0.85
        and max(group_sizes.values()) <= 100
    )
    assert all(row.group_size == group_sizes[row.person_id] for row in rows)


def test_pairs_that_cannot_reach_match_threshold_are_pruned_before_shuffle(spark):
    same_name_accounts = (
        {"practice": f"p{n}x{n}", "speciality": f"s{n}", "phone": "0"}
        for n in range(400)
    )
    accounts = make_accounts(
        make_no_broadcast_session(spark),
        {},
        {"customer_name": "M. Lindqvist"},
        *same_name_accounts,
    )
    profiles = materialize(normalize_accounts(accounts))

    metrics = measure_shuffle(
        spark,
        lambda: values(
            find_matching_pairs(profiles, PRIOR_WEIGHTS), *linkage.PAIR_KEYS
        ),
    )

    assert metrics.result == [(1, 2)]
    # Each account is shuffled to its six blocks, plus once for each side of the comparison.
    assert metrics.rows < 8 * 402 + 100


def test_candidate_pairs_span_chunk_boundaries_within_a_block(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_STRETCH_ROWS", 5)
    profiles = materialize(normalize_accounts(make_accounts(spark, *[{}] * 30)))
    pairs_in_window = [
        (a, b) for a in range(1, 31) for b in range(a + 1, min(a + 8, 30) + 1)
    ]
    assert values(generate_candidate_pairs(profiles)) == pairs_in_window
