"""Quality classification with a byte-level convolutional network over the full document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import text_or_empty
from tallyline.llm.sampling import balanced_sample, sample_training_spans
from tallyline.llm.tasks.byte_texts import ByteTexts
from tallyline.llm.tasks.convnet import ByteConvNet

# Below 0.5 because dropping a high-quality document costs more than keeping a low-quality one.
KEEP_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text is labelled high quality."""

    network: ByteConvNet

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        filters: int = 48,
        steps: int = 700,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on `text` to predict `quality` (1 high, 0 low), joining `labels` on `doc_id`.

        Training uses spans from anywhere in a class-balanced sample of at most `max_documents`
        documents. The predicted odds are then corrected for the true class priors. Other label
        values and labels with no matching document are ignored. With no training data, every text
        scores 0.5.
        """
        texts = docs.select(
            F.col("doc_id").alias("id"), text_or_empty("text").alias("text")
        )
        valid_labels = labels.selectExpr(
            "doc_id AS id", "int(quality) AS label"
        ).filter("label IN (0, 1)")
        sampled_labels = balanced_sample(
            valid_labels.join(texts, "id", "left_semi"), max_documents, seed
        )
        train_df = texts.join(F.broadcast(sampled_labels), "id").orderBy(
            "id", "label", "text"
        )
        num_spans = steps * ByteConvNet.stretches_per_step
        span_bytes = ByteConvNet.stretch_bytes
        sample, spans = sample_training_spans(
            train_df.limit(max_documents), num_spans, span_bytes
        )
        rng = np.random.default_rng(seed)
        network = ByteConvNet(filters, rng)
        if sample.num_rows:
            targets = sample["label"].to_numpy()
            network.fit(spans, targets, steps, rng)
            class_weights = dict(zip(targets, sample["weight"].to_numpy()))
            network.scale_odds(class_weights.get(1, 1.0) / class_weights.get(0, 1.0))
        return cls(network)

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        network = self.network

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(ByteTexts(texts)))

        return quality_score(text_or_empty(text_col))

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Return rows scoring at least `threshold`, unchanged. Duplicates get the same score."""
        return docs.filter(self.score(text_col) >= threshold)
