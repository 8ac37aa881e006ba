"""Jobs that train, save and apply a model, then evaluate it on held-out data."""

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from tallyline.jobs.result import JobResult, collect_metrics
from tallyline.models import reasons, segments, shipments
from tallyline.operators.cleaning import conform_tracker
from tallyline.operators.facts import FACT_KEYS, resolve_request_facts
from tallyline.operators.rules import DecisionTable
from tallyline.operators.summaries import FUNNEL_VALUES, area_funnel
from tallyline.operators.timeline import TIMELINE_COLUMNS, request_timeline
from tallyline.session import run_concurrently
from tallyline.settings import DEFAULT_SETTINGS, Settings
from tallyline.storage import materialize, write_table

logger = logging.getLogger(__name__)


def run_return_risk(
    lines: DataFrame,
    rules: DecisionTable,
    output: str,
    cut_off: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobResult:
    """Train on requests dispatched before the cut-off and predict return risk for later ones."""
    train_df, test_df = _train_test_split(lines, rules, cut_off, settings)
    model = shipments.fit_return_risk(train_df)
    scored = shipments.score_return_risk(model, test_df)
    predictions = _save_model_and_predictions(
        model, scored.select("request_id", "returned", "return_risk"), output, "returns"
    )

    labelled = predictions.filter("returned IS NOT NULL").selectExpr(
        "*", "double(returned) AS label"
    )
    metrics = collect_metrics(
        labelled, closed="count(*)", returned="avg(label)", mean_risk="avg(return_risk)"
    )
    if metrics["returned"] not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="return_risk")
        metrics["area_under_roc"] = evaluator.evaluate(labelled)
    logger.info("return risk on the scored requests: %s", metrics)
    return JobResult(predictions, metrics)


def run_transit_days(
    lines: DataFrame,
    rules: DecisionTable,
    output: str,
    cut_off: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobResult:
    """Train on requests dispatched before the cut-off and predict transit days for later ones."""
    train_df, test_df = _train_test_split(lines, rules, cut_off, settings)
    model = shipments.fit_transit_days(train_df)
    scored = shipments.score_transit_days(model, test_df)
    columns = ("request_id", "transit_days", "predicted_days")
    predictions = _save_model_and_predictions(
        model, scored.select(*columns), output, "transit"
    )
    mae_expr = "avg(abs(predicted_days - transit_days))"
    metrics = collect_metrics(
        predictions, timed="count(transit_days)", mean_absolute_error=mae_expr
    )
    logger.info("transit days on the scored requests: %s", metrics)
    return JobResult(predictions, metrics)


def run_reason_classifier(
    lines: DataFrame, output: str, settings: Settings = DEFAULT_SETTINGS
) -> JobResult:
    """Train on return reasons that match a known phrase and classify those that do not."""
    lines = conform_tracker(lines, ["rto_reason"])
    vocabulary = settings.terms
    texts = materialize(reasons.reason_texts(lines, vocabulary))
    model = write_table(
        reasons.fit_reason_classifier(texts, vocabulary), output, "reasons_model"
    )
    classified = reasons.classify_reasons(
        texts, model, trained_on=True, vocabulary=vocabulary
    )
    predictions = write_table(classified, output, "reasons_predicted")
    accuracy_expr = "avg(int(predicted_class = rule_class))"
    metrics = collect_metrics(
        predictions, labelled="count(rule_class)", accuracy=accuracy_expr
    )
    logger.info("reason classes on held-out texts: %s", metrics)
    return JobResult(predictions, metrics, {"model": model})


def run_area_segments(
    lines: DataFrame,
    rules: DecisionTable,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobResult:
    """Cluster areas by funnel shape and save each segment's size and profile."""
    lines = conform_tracker(lines, (*FACT_KEYS, *FUNNEL_VALUES, "request_status"))
    facts = resolve_request_facts(lines, rules, FUNNEL_VALUES)
    segmented = segments.segment_areas(area_funnel(facts, settings.terms))
    profiles = write_table(
        segments.segment_profiles(segmented), output, "segment_profiles"
    )
    area_segments = write_table(
        segments.add_centroid_distances(segmented, profiles), output, "area_segments"
    )
    return JobResult(area_segments, tables={"segments": profiles})


def _train_test_split(
    lines: DataFrame, rules: DecisionTable, cut_off: date, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    timeline = request_timeline(
        conform_tracker(lines, TIMELINE_COLUMNS), rules, settings
    )
    features = materialize(shipments.build_shipment_features(timeline, cut_off))
    return features.filter("is_past"), features.filter("NOT is_past")


def _save_model_and_predictions(
    model: DataFrame, predictions: DataFrame, output: str, name: str
) -> DataFrame:
    """Write ``<name>_model`` and ``<name>_predicted``, and return the saved predictions."""
    saved_predictions, _ = run_concurrently(
        predictions.sparkSession,
        lambda: write_table(predictions, output, f"{name}_predicted"),
        lambda: write_table(model, output, f"{name}_model"),
    )
    return saved_predictions
