"""Byte-level BPE, with all merges applied by Spark's higher-order functions.

Most words repeat, so merges are applied to distinct words: once per corpus for common words and
once per document for the rest. Each task loads the common words' tokens as a lookup table,
because joining every occurrence to a word table would shuffle several times the corpus size.
Each merge step scans the whole word, so long words are first split at points no token can span.

During merging, each token is one four-byte character. A token pair is then a fixed-width slice
of the word's bytes, characters sort by rank, and ``replace`` applies a merge from left to right.
"""

import base64
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyline.llm.columns import bind, nested_literal, text_or_empty
from tallyline.llm.tasks.heap import release_unused_memory
from tallyline.llm.tasks.words import (
    encode_known_words,
    iter_text_batches,
    split_words,
    build_merge_ngrams,
)
from tallyline.llm.vocabulary import Vocabulary
from tallyline.session import shuffle_partitions
from tallyline.sinks import file_tasks
from tallyline.storage import materialize
from tallyline.workers import register_modules_by_value

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
# Map lookups in Spark are linear scans, so the rank map is split into this many hash buckets.
_RANK_BUCKETS = 2**14
# Together with `max_common_words`, this bounds the size of the lookup table each task reads.
_MAX_COMMON_WORD_BYTES = 32


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    max_common_words: int = 1_000_000,
    sample_bytes: int = 2**28,
) -> DataFrame:
    """Tokenize the full text into `token_ids`, replacing any existing column of that name.

    Rows are encoded independently, including duplicates. Null and empty texts produce no tokens,
    and special token strings are treated as plain text. Up to `max_common_words` from a sample of
    about `sample_bytes` are pre-encoded, which saves work without affecting the result. Empty input
    gives empty output. The rank map is a large literal; see `memory` if driver memory is limited.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    encode_word = partial(_apply_merges, vocabulary, _rank_map(vocabulary))
    # Materialize separately: each shuffle stage rebuilds the plan description, rank map included.
    common_words = materialize(_common_words(texts, max_common_words, sample_bytes))
    read_lookup = _make_table_reader(
        materialize(common_words.withColumn("token_ids", encode_word(F.col("word"))))
    )
    merge_ngrams = build_merge_ngrams(vocabulary.ranks)

    @F.arrow_udf("runs array<array<int>>, new_words array<binary>, gaps array<int>")
    def encode_common_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_lookup = cache(read_lookup)
        for batch in batches:
            yield from (
                encode_known_words(chunk, get_lookup(), merge_ngrams)
                for chunk in iter_text_batches(batch)
            )
        get_lookup.cache_clear()

    def encode_remaining_words(doc: Column) -> Column:
        def interleave(new_tokens: Column) -> Column:
            def append_word_tokens(run: Column, word_index: Column) -> Column:
                return F.when(word_index.isNull(), F.array(run)).otherwise(
                    F.array(run, new_tokens[word_index])
                )

            return F.zip_with(doc["runs"], doc["gaps"], append_word_tokens)

        encoded_words = F.transform(doc["new_words"], lambda word: encode_word(word))
        return bind(encoded_words, interleave)

    nested_token_ids = bind(
        encode_common_words(text_or_empty(text_column)), encode_remaining_words
    )
    return docs.withColumn("token_ids", F.flatten(F.flatten(nested_token_ids)))


def _apply_merges(vocabulary: Vocabulary, rank_map: Column, word: Column) -> Column:
    """Apply BPE merges to a non-empty binary `word` and return its token ids.

    Each step applies the lowest-ranked merge at every match, so even a very long run of one
    character takes only a few steps.
    """

    def with_next_merge(symbols: Column) -> Column:
        def lookup_merge(offset: Column) -> Column:
            pair = F.substring(symbols, offset, 2 * _SYMBOL_BYTES)
            return rank_map[F.crc32(pair).bitwiseAND(_RANK_BUCKETS - 1)][pair]

        best_merge = F.array_min(F.transform(_symbol_offsets(symbols), lookup_merge))
        return F.struct(symbols.alias("symbols"), best_merge.alias("merge"))

    def apply_next_merge(state: Column, _: Column) -> Column:
        token = F.substring(state["merge"], 1, _SYMBOL_BYTES).cast("string")
        pair = F.substring(state["merge"], 1 + _SYMBOL_BYTES, 2 * _SYMBOL_BYTES).cast(
            "string"
        )
        merged = F.replace(state["symbols"].cast("string"), pair, token).cast("binary")
        return F.when(state["merge"].isNull(), state).otherwise(
            bind(merged, with_next_merge)
        )

    def to_token_ids(state: Column) -> Column:
        def get_token_id(offset: Column) -> Column:
            symbol = F.substring(state["symbols"], offset, _SYMBOL_BYTES).cast("string")
            return F.ascii(symbol) - _FIRST_SYMBOL

        return F.transform(_symbol_offsets(state["symbols"]), get_token_id)

    all_bytes = bytes(range(256))
    byte_symbols = _ids_to_symbols(
        *(vocabulary.ranks[bytes([byte])] for byte in all_bytes)
    )
    word_symbols = F.translate(
        F.decode(word, "ISO-8859-1"), all_bytes.decode("latin-1"), byte_symbols
    )
    initial_state = F.struct(
        word_symbols.cast("binary").alias("symbols"), F.lit(b"").alias("merge")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(word)),
        initial_state,
        apply_next_merge,
        to_token_ids,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null stays null; unknown ids decode to U+FFFD."""
    return concatenate_pieces(token_ids, vocabulary.pieces())


def concatenate_pieces(ids: Column | str, pieces: Sequence[bytes | None]) -> Column:
    """Look up each id in `pieces` and concatenate the resulting bytes in order."""
    base64_pieces = [piece and base64.b64encode(piece).decode() for piece in pieces]
    # Only strings can be joined in one pass. The casts preserve the bytes, even for invalid UTF-8.
    lookup = nested_literal(base64_pieces, "array<binary>").cast("array<string>")
    selected = F.transform(ids, lambda index: F.get(lookup, index))
    return F.array_join(selected, "", "\ufffd").cast("binary")


def _common_words(texts: DataFrame, max_words: int, sample_bytes: int) -> DataFrame:
    """Return up to `max_words` distinct short words that occur in the most batches of a sample."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_batches(batch["text"]):
                yield pa.record_batch({"word": split_words(chunk)[0]})

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sample = texts.sample(min(1.0, sample_bytes / total_bytes), seed=0)
    words = sample.mapInArrow(extract_distinct_words, "word binary")
    counts = (
        words.where(F.length("word") <= _MAX_COMMON_WORD_BYTES).groupBy("word").count()
    )
    top_words = counts.orderBy(F.desc("count"), F.length("word"), "word").limit(
        max_words
    )
    return top_words.select("word").repartition(shuffle_partitions(texts.sparkSession))


def _make_table_reader(materialized_df: DataFrame) -> Callable[[], pa.Table]:
    """Return a function that tasks call to read a small table directly from shared storage."""
    register_modules_by_value(file_tasks)
    uris = list(map(unquote, materialized_df.inputFiles()))
    schema = to_arrow_schema(materialized_df.schema)
    open_location = file_tasks.open_location

    def read_table() -> pa.Table:
        parts = [schema.empty_table()]
        for filesystem, path in map(open_location, uris):
            with parquet.ParquetFile(path, filesystem=filesystem) as file:
                parts.append(file.read(use_threads=False).cast(schema))
        table = pa.concat_tables(parts).combine_chunks()
        parts.clear()
        release_unused_memory()
        return table

    return read_table


def _rank_map(vocabulary: Vocabulary) -> Column:
    """Build a bucketed map literal from each pair to its merged token followed by the pair."""
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for pair, rank in vocabulary.merges().items():
        key = _ids_to_symbols(*pair)
        buckets[zlib.crc32(key.encode()) % _RANK_BUCKETS][key] = _ids_to_symbols(
            rank, *pair
        )
    return nested_literal(buckets, "array<map<string,string>>").cast(
        "array<map<binary,binary>>"
    )


def _ids_to_symbols(*token_ids: int) -> str:
    return "".join(chr(_FIRST_SYMBOL + token_id) for token_id in token_ids)


def _symbol_offsets(symbols: Column) -> Column:
    return F.sequence(F.lit(1), F.length(symbols), F.lit(_SYMBOL_BYTES))
