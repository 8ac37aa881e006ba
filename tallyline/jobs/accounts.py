"""Entity resolution for customer accounts, trained on manually reviewed pairs."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.models.accounts import (
    fit_match_weights,
    evaluate_test_pairs,
    find_matching_pairs,
    assign_person_ids,
    aggregate_reviewed_pairs,
)
from tallyline.operators.linkage import ACCOUNT_DETAILS, PAIR_KEYS, normalize_accounts
from tallyline.schema import require_columns
from tallyline.storage import materialize, write_table

logger = logging.getLogger(__name__)


def run_account_matching(
    accounts: DataFrame, reviews: DataFrame, output: str, cut_off: date
) -> JobResult:
    """Cluster accounts by person, training on the reviews before the cut-off.

    Later reviews are held out for evaluation. The result's tables are the fitted `weights` and
    the `matches` with their supporting evidence.
    """
    require_columns(
        accounts, ["account_id", "customer_code", *ACCOUNT_DETAILS], "the register"
    )
    require_columns(
        reviews, [*PAIR_KEYS, "reviewed_at", "same_person"], "the review table"
    )
    profiles = materialize(normalize_accounts(accounts))
    reviewed_pairs = materialize(aggregate_reviewed_pairs(reviews, cut_off))
    weights = fit_match_weights(reviewed_pairs, profiles)
    values_sql = ", ".join(f"('{name}', {weight}D)" for name, weight in weights.items())
    weights_df = accounts.sparkSession.sql(
        f"VALUES {values_sql} AS weights(evidence, weight)"
    )
    tables = {
        "weights": write_table(weights_df.coalesce(1), output, "match_weights"),
        "matches": write_table(
            find_matching_pairs(profiles, weights), output, "account_matches"
        ),
    }
    codes = accounts.select("account_id", "customer_code")
    clusters = write_table(
        assign_person_ids(codes, tables["matches"]), output, "account_persons"
    )

    true_positives = "count_if(test_label AND is_grouped)"
    metrics = collect_metrics(
        clusters, accounts="count(*)", persons="count_if(person_id = account_id)"
    )
    metrics |= collect_metrics(
        evaluate_test_pairs(reviewed_pairs, clusters),
        test_pairs="count(*)",
        test_precision=f"try_divide({true_positives}, count_if(is_grouped))",
        test_recall=f"try_divide({true_positives}, count_if(test_label))",
    )
    logger.info("account matching: %s", metrics)
    return JobResult(clusters, metrics, tables)
