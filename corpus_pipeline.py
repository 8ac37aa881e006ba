"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes a SparkSession, the output of the previous stage, and the data directory.
All but the last preserve the input columns, whatever their names. Texts are never truncated,
duplicate rows are handled consistently, and empty input produces empty output.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import bpe, mixing
from tallyline.llm.columns import text_or_empty, word_count
from tallyline.llm.memory import release_unused_resources, limit_plan_string_length
from tallyline.llm.quality import QualityClassifier
from tallyline.llm.queries import SOURCE_WEIGHTS
from tallyline.llm.secret_examples import generate_synthetic_findings
from tallyline.llm.secret_scan import SecretScanner
from tallyline.llm.simhash import SimHash
from tallyline.llm.vocabulary import Vocabulary
from tallyline.sources.tables import read_table, read_tables
from tallyline.storage import materialize, temporary_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_cleanup(work: Stage) -> Stage:
    """Release unused resources before a stage runs. Safe because its input is materialized."""

    @wraps(work)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_unused_resources(spark)
        return work(spark, docs, sf_dir)

    return wrapper


@_with_cleanup
def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `sf_dir` labels. Null text counts as empty."""
    classifier = QualityClassifier.fit(
        *read_tables(spark, sf_dir, "documents", "labels")
    )
    return classifier.keep_good(docs)


@_with_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id. Null and empty texts form one group."""
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


@_with_cleanup
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute `n_chars`. Null texts stay null."""
    redacted = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, path="source"
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


@_with_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target word share. Copies keep their id."""
    rates = mixing.compute_sampling_rates(
        docs, word_count("text"), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    return mixing.mix(docs, rates)


@_with_cleanup
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with BPE `token_ids` and a round-trip flag. Null text yields no tokens.

    Existing `token_ids`, `n_tokens` and `round_trips` columns are overwritten.
    """
    vocabulary = Vocabulary.load()
    limit_plan_string_length(spark)
    encoded = bpe.encode(docs, vocabulary)
    release_unused_resources(spark)
    round_trips = bpe.decode("token_ids", vocabulary) == text_or_empty("text").cast(
        "binary"
    )
    new_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": round_trips,
    }
    return encoded.withColumns(new_columns).drop("text")


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each output is materialized in shared storage and released once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_cleanup = ExitStack()
    for _, stage in STAGES[:-1]:
        with input_cleanup.pop_all():
            docs = input_cleanup.enter_context(
                temporary_table(stage(spark, docs, sf_dir))
            )
    with input_cleanup:
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
