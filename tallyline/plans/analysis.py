"""Plans for service quality metrics, customer reach and entity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.refresh import run_reach
from tallyline.operators import identities, namesakes, supply, timeline
from tallyline.plans import inputs
from tallyline.plans.inputs import RUN_AT
from tallyline.settings import DEFAULT_SETTINGS, Settings


def request_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per request with its owners, carrier, milestone dates and stage."""
    return timeline.request_timeline(
        *inputs.load_tracker_and_rules(spark, data_dir), settings
    )


def monthly_division_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate funnel counts and return rate by division and month."""
    return timeline.monthly_division_funnel(request_timeline(spark, data_dir, settings))


def transporter_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute volume, return rate and transit time statistics for each carrier."""
    return timeline.transporter_scorecard(request_timeline(spark, data_dir, settings))


def open_request_aging(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count open requests per aging bucket, by zone and stage."""
    return timeline.open_request_aging(
        request_timeline(spark, data_dir, settings), run_at.date()
    )


def repeat_return_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find customers with multiple returned requests."""
    return timeline.repeat_return_customers(request_timeline(spark, data_dir, settings))


def item_shortage_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the top five items by out-of-stock request count for each division and month."""
    lines = inputs.load_tracker(spark, data_dir)
    return supply.item_shortage_ranking(lines, date_shapes=settings.date_shapes)


def lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute invoicing, dispatch and delivery lead time percentiles per division, in days."""
    return supply.lead_times(inputs.load_tracker(spark, data_dir), settings.date_shapes)


def cumulative_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store monthly customer sketches and estimate each owner's monthly and cumulative reach."""
    return run_reach(
        inputs.load_tracker(spark, data_dir), inputs.output(spark), settings
    ).rows


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve old and new customer codes to one identity per customer."""
    return identities.customer_identity_groups(inputs.load_tracker(spark, data_dir))


def linked_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of areas linked by shared requests."""
    return identities.linked_area_groups(inputs.load_tracker(spark, data_dir))


def customer_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customers by name to find likely duplicates with unrelated codes."""
    return namesakes.customer_name_matches(inputs.load_tracker(spark, data_dir))
