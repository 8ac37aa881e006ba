"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet

from tallyline.llm import bpe, queries
from tallyline.llm.tasks.words import SPLIT_PATTERN, split_words, build_merge_ngrams
from tallyline.llm.vocabulary import Vocabulary
from tests.builders import make_df, values
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

TRICKY_CHARACTERS = " \t\n\r\x1c\x85\xa0 　\0'sStdl1٣aé中😀́.-€"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(deadline=None)
@given(st.lists(st.text(TRICKY_CHARACTERS), min_size=1))
def test_split_words_matches_regex_pattern(texts):
    words, word_indices = split_words(pa.array(["sliced off", *texts])[1:])
    actual = [
        [words[i].as_py().decode() for i in indices]
        for indices in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("max_common_words", [0, 50, 10**6])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, max_common_words
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "it's  I'LL\n\n  go <|endoftext|>",
        "aaa aaaa aaaaa",
        "twice",
        "twice",
    ]
    texts += [
        "a" * 50_001,
        " " * 5_000,
        generate_text(1, 50_000),
        generate_text(2, 300).replace(" ", ""),
    ]
    texts += ["".join(rng.choices(TRICKY_CHARACTERS, k=60)) for _ in range(40)]

    encoded_df = bpe.encode(
        make_documents(spark, texts), vocabulary, max_common_words=max_common_words
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))

    assert values(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_long_words_are_split_without_changing_tokens(spark, vocabulary, expected_ids):
    rng = random.Random(2)
    ideographs = [chr(code) for code in range(0x4E00, 0x5A00)]
    alphabets = (
        string.ascii_lowercase,
        string.ascii_letters,
        ideographs,
        "абвгдежзиклмнопрстуфх",
    )
    texts = [
        "".join(rng.choices(letters, k=50_000)) + " and so on" for letters in alphabets
    ]

    pieces, _ = split_words(pa.array(texts), build_merge_ngrams(vocabulary.ranks))
    encoded_df = bpe.encode(make_documents(spark, texts), vocabulary)

    assert max(map(len, pieces.to_pylist())) < 1000
    assert values(encoded_df, "doc_id", "token_ids") == list(
        enumerate(map(expected_ids, texts))
    )


def test_encode_preserves_columns_and_handles_empty_input(spark, vocabulary):
    docs_df = with_conflicting_columns(
        make_documents(spark, []), "token_ids", "word", "runs"
    )
    encoded_df = bpe.encode(docs_df, vocabulary)
    assert encoded_df.columns == docs_df.columns and encoded_df.collect() == []
    assert dict(encoded_df.dtypes)["token_ids"] == "array<int>"


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = make_df(
        spark,
        [(0, [lead_byte_id]), (1, [-1, 10**6, None]), (2, None)],
        "id int, ids array<int>",
    )
    decoded_df = ids_df.select("id", bpe.decode("ids", vocabulary))
    assert values(decoded_df) == [(0, b"\xc3"), (1, "�".encode() * 3), (2, None)]


def test_rejects_invalid_vocabulary():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="token 256"):
        Vocabulary({**single_bytes, b"abc": 256}).merges()


def test_round_trip_query_hashes_token_ids_of_every_document(
    spark, data_root, expected_ids
):
    data_dir = data_root / "sf0.001"
    expected = []
    for doc in parquet.read_table(data_dir / "documents.parquet").to_pylist():
        ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert values(queries.token_round_trip(spark, str(data_dir))) == sorted(expected)
