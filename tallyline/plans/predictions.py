"""Predictions from models trained at run time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs import learning
from tallyline.jobs.accounts import run_account_matching
from tallyline.plans import inputs
from tallyline.sources.tables import read_tables

# Requests dispatched before this date form the training set; later requests are scored.
CUT_OFF = date(2026, 5, 15)


def return_risk_model(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the probability that each recently dispatched request is returned undelivered."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    return learning.run_return_risk(lines, rules, inputs.output(spark), cut_off).rows


def transit_days_model(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the days in transit for each recently dispatched request."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    return learning.run_transit_days(lines, rules, inputs.output(spark), cut_off).rows


def return_reason_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely class for each free-text return reason."""
    lines = inputs.load_tracker(spark, data_dir)
    return learning.run_reason_classifier(lines, inputs.output(spark)).rows


def area_funnel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas by their funnel stage distribution."""
    lines, rules = inputs.load_tracker_and_rules(spark, data_dir)
    return learning.run_area_segments(lines, rules, inputs.output(spark)).rows


def customer_account_matching(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2026, 6, 1)
) -> DataFrame:
    """Resolve each account to a person and add evaluation metrics from held-out reviews."""
    customer_tables = read_tables(
        spark, data_dir, "customer_accounts", "customer_reviews"
    )
    result = run_account_matching(
        *customer_tables, inputs.output(spark), first_test_day
    )
    metric_types = {
        "test_pairs": "bigint",
        "test_precision": "double",
        "test_recall": "double",
    }
    return result.rows.withColumns(
        {
            name: F.lit(result.figures[name]).cast(dtype)
            for name, dtype in metric_types.items()
        }
    )
