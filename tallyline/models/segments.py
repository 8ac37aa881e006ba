"""Cluster areas by the distribution of their requests across funnel stages."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.errors import JobError
from tallyline.functions.funnel import STAGES
from tallyline.functions.sql import exprs
from tallyline.operators.facts import AREA_KEYS
from tallyline.storage import materialize

NUM_SEGMENTS = 5

# Stop restarting k-means once the fraction of unexplained variance is at or below this threshold.
_EARLY_STOP_THRESHOLD = 0.55
_MAX_STARTS = 8


def segment_areas(funnel: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster areas with k-means and return each area's profile and `segment`.

    A profile is the fraction of the area's requests in each stage, so it is independent of
    request volume. The number of segments is capped at the number of distinct profiles.
    """
    share_exprs = (f"{stage} / requests_raised AS {stage}" for stage in STAGES)
    areas = materialize(funnel.selectExpr(*AREA_KEYS, "requests_raised", *share_exprs))
    weighted_profiles = materialize(
        areas.groupBy(*STAGES).agg(*exprs("count(*) AS weight"))
    )
    sum_squares_exprs = (
        f"sum(weight * {s} * {s}) - pow(sum(weight * {s}), 2) / sum(weight)"
        for s in STAGES
    )
    num_profiles, total_sum_squares = weighted_profiles.selectExpr(
        "count(*)", " + ".join(sum_squares_exprs)
    ).first()
    if min(num_profiles, num_segments) < 2:
        return areas.selectExpr("*", "1 AS segment")
    assembler = VectorAssembler(inputCols=STAGES, outputCol="features")
    model = _fit_best_kmeans(
        assembler.transform(weighted_profiles),
        min(num_profiles, num_segments),
        total_sum_squares,
    )
    predictions = model.transform(assembler.transform(areas))
    return predictions.selectExpr(*areas.columns, "prediction + 1 AS segment")


def segment_profiles(segmented_areas: DataFrame) -> DataFrame:
    """Return one row per segment with its number of `areas` and mean share of each stage."""
    mean_exprs = (f"avg({stage}) AS mean_{stage}" for stage in STAGES)
    return segmented_areas.groupBy("segment").agg(
        *exprs("count(*) AS areas", *mean_exprs)
    )


def add_centroid_distances(
    segmented_areas: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each area's Euclidean `distance` from its segment centroid.

    `profiles` is broadcast because there are only a few segments.
    """
    squared_distance = " + ".join(f"pow({stage} - mean_{stage}, 2)" for stage in STAGES)
    return segmented_areas.join(F.broadcast(profiles), "segment").selectExpr(
        *AREA_KEYS,
        "requests_raised",
        "segment",
        f"sqrt({squared_distance}) AS distance",
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, total_sum_squares: float
) -> KMeansModel:
    """Fit k-means with multiple seeds and return the lowest-cost model with no empty clusters.

    A single run can converge to a poor local optimum or leave a cluster empty.
    """
    best_model = None
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, weightCol="weight", seed=seed, maxIter=60, tol=1e-3
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) < num_clusters:
            continue
        if (
            best_model is None
            or model.summary.trainingCost < best_model.summary.trainingCost
        ):
            best_model = model
        if best_model.summary.trainingCost <= _EARLY_STOP_THRESHOLD * total_sum_squares:
            break
    if best_model is None:
        raise JobError(f"k-means found no {num_clusters} non-empty segments")
    return best_model
