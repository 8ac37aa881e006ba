"""Queries that run the corpus operators on full tables in a data directory with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import bpe, mixing, url_filter
from tallyline.llm.columns import nested_literal, word_count
from tallyline.llm.infilling import FillInMiddle
from tallyline.llm.language import LanguageIdentifier
from tallyline.llm.line_dedup import deduplicate_lines
from tallyline.llm.memory import release_unused_resources, limit_plan_string_length
from tallyline.llm.neighbours import nearest_neighbours
from tallyline.llm.quality import KEEP_THRESHOLD, QualityClassifier
from tallyline.llm.secret_examples import generate_synthetic_findings
from tallyline.llm.secret_scan import SecretScanner
from tallyline.llm.simhash import SimHash
from tallyline.llm.spotsigs import SpotSigs
from tallyline.llm.vocabulary import Vocabulary
from tallyline.llm.whitening import FixedPointFormat, Whitening
from tallyline.sources.tables import read_table, read_tables

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
EMBEDDING_GRID = FixedPointFormat(scale=64, zero_point=1_000_000)
WHITENED_COMPONENTS = 32


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text.

    The ids are hashed as little-endian 32-bit integers, the format that training jobs read.
    """
    vocabulary = Vocabulary.load()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    packed_ids = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces()))
    ]
    limit_plan_string_length(spark)
    encoded = bpe.encode(docs, vocabulary)
    release_unused_resources(spark)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.concatenate_pieces("token_ids", packed_ids), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `size` in words, its source's size and `target`, and words `taken`."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_report(
        docs, word_count("text"), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the rule matching its URL or an alias."""
    rules = url_filter.build_rule_table(spark, block=BLOCKED_URLS, allow=ALLOWED_URLS)
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`. A fifth are `held_out` of training for evaluation."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    classifier = QualityClassifier.fit(docs, labels.filter(_assign_fold(5) != 0))
    held_out = (_assign_fold(5) == 0).alias("held_out")
    scored = docs.select("doc_id", held_out, classifier.score().alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and the smallest id in its similarity group."""
    return SpotSigs().groups(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and redacted text."""
    scanner = SecretScanner.fit(generate_synthetic_findings(spark))
    scanned = scanner.scan(read_table(spark, data_dir, "documents"), path="source")
    return scanned.selectExpr(
        "doc_id", "n_candidates", "size(secrets) AS n_secrets", "secrets", "redacted"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `whitened` value and `explained` variance per embedding and principal `component`.

    Each row also has the training set size `n`, the vector's exact `deviation` from the training
    mean, and the `identity_error` measured over all whitened vectors.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = Whitening.fit(embeddings, WHITENED_COMPONENTS, EMBEDDING_GRID)
    whitened = model.whiten(embeddings)
    vectors = whitened.select(
        "vec_id", model.deviation().alias("deviation"), "whitened"
    )
    return vectors.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        nested_literal(model.explained.tolist(), "array<double>")[F.col("place")].alias(
            "explained"
        ),
        F.lit(model.identity_error(whitened)).alias("identity_error"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how each document's `n` lines were split, and hashes of output and restored text."""
    infilling = FillInMiddle()
    examples = infilling.examples(read_table(spark, data_dir, "documents"))
    return examples.withColumn("sha256", infilling.digests()).selectExpr(
        *("doc_id", "n_lines AS n", "form", "prefix_chars", "middle_chars"),
        *("sha256.output AS output_sha256", "sha256.restored AS restored_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of the remaining text.

    A duplicate line is kept only in the document with the smallest id.
    """
    deduped = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
