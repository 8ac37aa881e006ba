"""Credential detection and redaction, using a random forest to filter out false positives.

The forest is trained with Spark ML and then compiled to SQL. A scan is therefore a single
projection: no shuffle, no Python UDFs, and no join of the findings back to their documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import bind, prefix_sums, text_or_empty
from tallyline.llm.sampling import balanced_sample
from tallyline.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    candidates_with_context,
    feature_expressions,
)
from tallyline.storage import materialize

REDACTION = "[REDACTED]"
_FINDING_FIELDS = ("value", "before", "after", "path")
_TRAINING_TASKS = 4
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with a random forest compiled to SQL.

    `trees` holds one expression per tree, which votes 0 or 1 on an array named ``features``.
    """

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 100_000,
        num_trees: int = 25,
        max_depth: int = 8,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on `find_candidates` rows labelled with a boolean `is_secret` column.

        Uses a class-balanced sample of at most `max_findings` rows. Null strings are treated as
        empty and null labels are ignored. With no labelled rows, every candidate is a secret.
        """
        columns = ("id", "double(is_secret) AS label", "features")
        with_features = add_feature_vectors(findings).selectExpr(*columns)
        sample = materialize(
            balanced_sample(materialize(with_features), max_findings, seed)
        )
        if sample.isEmpty():
            return cls(("1",))
        # Bootstrap sampling depends on partitioning and row order, so pin both for reproducibility.
        ordered = sample.repartition(_TRAINING_TASKS, "id").sortWithinPartitions(
            "id", "label"
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        vectors = ordered.withColumn("features", array_to_vector("features"))
        return cls.from_forest(classifier.fit(vectors))

    @classmethod
    def from_forest(cls, forest: RandomForestClassificationModel) -> "SecretScanner":
        """Build a scanner from a forest trained on the output of `add_feature_vectors`."""
        return cls(
            tuple(
                _tree_sql(_TREE_NODE_PATTERN.finditer(t.toDebugString))
                for t in forest.trees
            )
        )

    @property
    def votes(self) -> str:
        """SQL for the fraction of trees that classify the ``features`` array as a secret."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}"

    def scan(
        self,
        docs: DataFrame,
        text_col: str = "text",
        path: str | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add `n_candidates`, `secrets` and `redacted`, overwriting columns with those names.

        `secrets` lists every candidate whose `score` (the fraction of trees voting for it) is at
        least `threshold`, with `start` and `end` offsets (zero-based code points, end exclusive).
        In `redacted` each is replaced by ``[REDACTED]``. Null text has no secrets and stays null;
        a null `path` is treated as empty. All rows are kept, and duplicates get identical results.
        Runtime is linear in text length, and empty input produces empty output.
        """
        scanned = self._scan(docs, text_col, path, threshold)
        result_cols = scanned.drop("row").columns
        input_cols = (
            F.col("row")[name].alias(name) for name in docs.drop(*result_cols).columns
        )
        return scanned.select(*input_cols, *result_cols)

    def redact(
        self,
        docs: DataFrame,
        text_col: str = "text",
        path: str | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Redact secrets in `text_col` as `scan` does, keeping the same rows and columns."""
        redacted_row = F.col("row").withField(text_col, F.col("redacted")).alias("row")
        return (
            self._scan(docs, text_col, path, threshold)
            .select(redacted_row)
            .select("row.*")
        )

    def _scan(
        self, docs: DataFrame, text_col: str, path: str | None, threshold: float
    ) -> DataFrame:
        """Return scan results, nesting input columns in a `row` struct to avoid name collisions."""
        features = f"array({', '.join(feature_expressions('found').values())})"
        scores = f"transform(transform(candidates, found -> {features}), features -> {self.votes})"
        scored = _split_on_candidates(docs, text_col, path).selectExpr(
            "*", f"{scores} AS scores"
        )
        return scored.select(
            "row",
            F.size("values").alias("n_candidates"),
            F.filter(_candidate_spans(), lambda span: span["score"] >= threshold).alias(
                "secrets"
            ),
            F.when(F.col("row")[text_col].isNotNull(), _redact_text(threshold)).alias(
                "redacted"
            ),
        )


def find_candidates(
    docs: DataFrame, text_col: str = "text", path: str | None = None
) -> DataFrame:
    """Return one row per candidate for labelling: `doc_id`, `value`, `before`, `after`, `path`."""
    return _split_on_candidates(docs, text_col, path).selectExpr(
        "row.doc_id", "inline(candidates)"
    )


def add_feature_vectors(findings: DataFrame) -> DataFrame:
    """Add a `features` array and an `id` hashed from each finding's text fields."""
    finding = F.struct(*(text_or_empty(name).alias(name) for name in _FINDING_FIELDS))
    features = F.expr(f"array({', '.join(feature_expressions('finding').values())})")
    new_cols = {"id": F.xxhash64("finding"), "features": features}
    return findings.withColumn("finding", finding).withColumns(new_cols).drop("finding")


def _split_on_candidates(docs: DataFrame, text_col: str, path: str | None) -> DataFrame:
    """Split the text of each `row` into candidate `values` and surrounding `gaps`, with context."""
    content = text_or_empty(text_col)
    with_matches = docs.select(
        F.struct("*").alias("row"),
        content.alias("text"),
        (text_or_empty(path) if path else F.lit("")).alias("path"),
        F.regexp_extract_all(content, F.lit(CANDIDATE_PATTERN), 0).alias("matches"),
    )
    has_matches = F.size("matches") > 0
    prefixes = F.when(
        has_matches, F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 1)
    )
    segments = F.when(has_matches, F.split("text", CANDIDATE_PATTERN)).otherwise(
        F.array("text")
    )
    gaps = F.zip_with(
        segments, "leads", lambda gap, prefix: F.concat_ws("", gap, prefix)
    )
    values = F.zip_with(
        "matches", "leads", lambda m, prefix: F.substr(m, F.length(prefix) + 1)
    )
    with_prefixes = with_matches.withColumn(
        "leads", prefixes.otherwise(F.col("matches"))
    )
    segmented = with_prefixes.withColumns({"gaps": gaps, "values": values})
    candidates = candidates_with_context(F.col("gaps"), F.col("values"), F.col("path"))
    return segmented.withColumn("candidates", candidates)


def _candidate_spans() -> Column:
    """Return the start offset, end offset and score of each candidate in `values`."""
    gaps, values = F.col("gaps"), F.col("values")

    def build_spans(end_offsets: Column) -> Column:
        def build_span(score: Column, index: Column) -> Column:
            start = end_offsets[index] - F.length(values[index])
            end = end_offsets[index]
            return F.struct(
                start.alias("start"), end.alias("end"), score.alias("score")
            )

        return F.transform("scores", build_span)

    lengths = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return bind(prefix_sums(lengths), build_spans)


def _redact_text(threshold: float) -> Column:
    """Reassemble the split text, redacting the `values` whose `scores` are at least `threshold`."""

    def redact_value(value: Column, score: Column) -> Column:
        return F.when(score >= threshold, REDACTION).otherwise(value)

    # If referenced inside a lambda, `scores` could be inlined and recomputed for every gap.
    redacted_values = F.zip_with("values", "scores", redact_value)
    segments = F.zip_with(
        "gaps", redacted_values, lambda gap, value: F.concat_ws("", gap, value)
    )
    return F.array_join(segments, "")


def _tree_sql(nodes: Iterator[re.Match]) -> str:
    """Compile the next subtree to SQL, consuming `nodes` in pre-order."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return str(round(float(prediction)))
    return f"IF(features[{feature}] <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"
