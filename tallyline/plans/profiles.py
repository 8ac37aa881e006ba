"""Owner directories and tracker data profiles."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import directories, profiles
from tallyline.plans import inputs


def zone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's manager name and email, resolved separately for summaries and extracts."""
    return directories.zone_directory(inputs.load_tracker(spark, data_dir))


def area_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email, HQ town and label for each area and manager pair."""
    return directories.area_directory(inputs.load_tracker(spark, data_dir))


def division_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one affiliate and name per division, flagging conflicting tracker values."""
    return directories.division_directory(inputs.load_tracker(spark, data_dir))


def tracker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracker counts before and after each cleaning or deduplication step."""
    return profiles.tracker_profile(inputs.load_tracker(spark, data_dir))


def owner_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, area and request counts for each zone and division report."""
    return profiles.owner_overview(inputs.load_tracker(spark, data_dir))


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent return reasons, rep HQ towns and division codes."""
    return profiles.top_column_values(inputs.load_tracker(spark, data_dir))


def top_reasons_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent free-text return reasons in each extract."""
    return profiles.top_reasons_per_owner(inputs.load_tracker(spark, data_dir))
