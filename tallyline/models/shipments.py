"""Predict return risk and transit time for newly dispatched requests.

Both models use only features known at dispatch: the carrier and the destination. A model is a
table with an `effect` for each `feature` and `code`, and a request's score is the sum of the
effects for its codes. This supports high-cardinality features such as area, and unseen codes
contribute zero.
"""

import math
from datetime import date

from pyspark.sql import DataFrame

from tallyline.functions.sql import exprs
from tallyline.operators.groups import join_lookup
from tallyline.storage import materialize

# Ordered from coarse to fine: each feature is fitted to the residuals of the preceding ones.
FEATURES = ("transporter", "division_code", "zone_code", "area_code")

_BASELINE = "baseline"
_PROBABILITY_EXPR = "(1 / (1 + exp(-score)))"

# Round predictions to remove floating-point differences caused by task completion order.
_ROUND_DIGITS = 6


def build_shipment_features(timeline: DataFrame, cutoff_date: date) -> DataFrame:
    """Return features and labels for dispatched requests, setting `is_past` before the cutoff."""
    return timeline.filter("dispatched_on IS NOT NULL").selectExpr(
        "request_id",
        *FEATURES,
        f"dispatched_on < DATE '{cutoff_date}' AS is_past",
        "CASE stage WHEN 'rto' THEN true WHEN 'delivered' THEN false END AS returned",
        "transit_days",
    )


def fit_return_risk(train_df: DataFrame, shrinkage: float = 10.0) -> DataFrame:
    """Fit additive effects on the log odds of `returned`.

    `shrinkage` regularises the effects of rare codes towards zero.
    """
    labelled_df = train_df.filter("returned IS NOT NULL").selectExpr(
        *FEATURES, "double(returned) AS label"
    )
    total_count, return_count = labelled_df.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).first()
    log_odds = math.log((return_count + 1) / (total_count - return_count + 1))
    return _fit_effects(
        labelled_df,
        log_odds,
        _PROBABILITY_EXPR,
        f"{_PROBABILITY_EXPR} * (1 - {_PROBABILITY_EXPR})",
        shrinkage,
    )


def score_return_risk(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `return_risk`, the predicted probability of a return."""
    risk_expr = f"round({_PROBABILITY_EXPR}, {_ROUND_DIGITS}) AS return_risk"
    return _score(model, requests).selectExpr(*requests.columns, risk_expr)


def fit_transit_days(train_df: DataFrame, shrinkage: float = 2.0) -> DataFrame:
    """Fit additive effects on `transit_days`.

    Mistyped dates produce extreme outliers, so durations are capped at Tukey's upper outer fence.
    """
    valid_df = train_df.filter("transit_days IS NOT NULL")
    (quartiles,) = valid_df.selectExpr(
        "percentile(transit_days, array(0.25, 0.5, 0.75))"
    ).first()
    q1, median, q3 = quartiles or (0, 0, 0)
    upper_fence = q3 + 3 * max(q3 - q1, 1)
    labelled_df = valid_df.selectExpr(
        *FEATURES, f"least(transit_days, {upper_fence}D) AS label"
    )
    return _fit_effects(labelled_df, median, "score", "1", shrinkage)


def score_transit_days(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `predicted_days`, the expected days in transit."""
    prediction_expr = f"round(greatest(score, 0), {_ROUND_DIGITS}) AS predicted_days"
    return _score(model, requests).selectExpr(*requests.columns, prediction_expr)


def _fit_effects(
    labelled_df: DataFrame,
    baseline: float,
    prediction_expr: str,
    hessian_expr: str,
    shrinkage: float,
) -> DataFrame:
    """Fit effects with one regularised Newton step per feature.

    `prediction_expr` and `hessian_expr` are SQL expressions over `score`.
    """
    label_stats = labelled_df.groupBy(*FEATURES).agg(
        *exprs("count(*) AS weight", "sum(label) AS total")
    )
    scored_df = materialize(label_stats).selectExpr("*", f"{baseline}D AS score")
    model = labelled_df.sparkSession.range(1).selectExpr(
        f"'{_BASELINE}' AS feature", "'' AS code", f"{baseline}D AS effect"
    )
    newton_step = f"sum(total - weight * {prediction_expr}) / (sum(weight * {hessian_expr}) + {shrinkage}D)"
    for feature in FEATURES:
        by_code = scored_df.groupBy(
            *exprs(f"'{feature}' AS feature", _null_safe_code(feature))
        )
        effects = materialize(by_code.agg(*exprs(f"{newton_step} AS effect")))
        scored_df = _add_effects(scored_df, effects, feature)
        model = model.union(effects)
    return model


def _score(model: DataFrame, requests: DataFrame) -> DataFrame:
    baseline = model.filter(f"feature = '{_BASELINE}'").first().effect
    scored_df = requests.selectExpr("*", f"{baseline}D AS score")
    for feature in FEATURES:
        scored_df = _add_effects(scored_df, model, feature)
    return scored_df


def _add_effects(df: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    effects = model.filter(f"feature = '{feature}'").select("code", "effect")
    passthrough_columns = df.drop("score").columns
    joined_df = join_lookup(
        df.selectExpr("*", _null_safe_code(feature)),
        effects,
        "code",
        passthrough_columns,
    )
    return joined_df.selectExpr(
        *passthrough_columns, "score + coalesce(effect, 0) AS score"
    )


def _null_safe_code(feature: str) -> str:
    """Return SQL that maps a null code to an empty string, so it is fitted as its own category."""
    return f"coalesce({feature}, '') AS code"
