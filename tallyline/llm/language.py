"""Language identification with a byte-level bidirectional recurrent network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.columns import text_or_empty
from tallyline.llm.sampling import balanced_sample, sample_training_spans
from tallyline.llm.tasks.byte_texts import ByteTexts
from tallyline.llm.tasks.gru import ByteGru

UNDETERMINED = "und"
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: the trained `network` and its class labels, `languages`."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 12_000,
        units: int = 16,
        steps: int = 400,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on `text` and `lang`, skipping rows where either is null or `text` has no letters.

        Training uses at most `max_documents` rows, sampled evenly across languages by a hash of
        `doc_id`, with spans taken from anywhere in each text. With no training data, every text is
        classified as `und`.
        """
        labeled_df = docs.selectExpr("doc_id AS id", "string(lang) AS label", "text")
        train_df = balanced_sample(labeled_df, max_documents, seed).filter(
            F.col("text").rlike(_LETTER)
        )
        sample, spans = sample_training_spans(
            train_df, steps * ByteGru.stretches_per_step, ByteGru.stretch_bytes
        )
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(seed)
        network = ByteGru(max(len(languages), 1), units, rng)
        if len(languages) > 1:
            network.fit(spans, labels, steps, rng)
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, `score` and `lang_shares`, overwriting columns with the same names.

        The network predicts language probabilities for every byte; long texts are processed in
        overlapping chunks. `lang_pred` is the language with the highest mean probability, and
        `score` is that mean; ties are broken by code point order. `lang_shares` maps each language
        to the fraction of bytes assigned to it, which helps detect mixed-language documents. A
        text that is null or has no letters gets `und`, score 0 and an empty map. Duplicate rows
        get the same prediction.
        """
        network = self.network
        is_trained = bool(self.languages)
        languages = np.array(self.languages or [UNDETERMINED], object)

        @F.arrow_udf("lang_pred string, score double, lang_shares map<string,double>")
        def predict(texts: pa.Array) -> pa.Array:
            is_classifiable = (
                np.asarray(pc.match_substring_regex(texts, _LETTER)) & is_trained
            )
            mean_probs, shares = network.pool(ByteTexts(texts))
            lang_pred = np.where(
                is_classifiable, languages[mean_probs.argmax(axis=1)], UNDETERMINED
            )
            lang_shares = pa.MapArray.from_arrays(
                np.append(0, np.cumsum(is_classifiable) * len(languages)).astype(
                    np.int32
                ),
                pa.array(np.tile(languages, is_classifiable.sum()), pa.string()),
                pa.array(shares[is_classifiable].ravel()),
            )
            return pa.StructArray.from_arrays(
                [
                    pa.array(lang_pred, pa.string()),
                    pa.array(mean_probs.max(axis=1) * is_classifiable),
                    lang_shares,
                ],
                ["lang_pred", "score", "lang_shares"],
            )

        prediction = predict(text_or_empty(text_col))
        return docs.withColumns(
            {name: prediction[name] for name in predict.returnType.names}
        )
