"""Batch pre-tokenization of texts, and token lookup for words that are already encoded."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyline.llm.tasks.heap import release_unused_memory

# Splits text into contractions, words, numbers, punctuation and whitespace before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the leading UTF-8 bytes of all whitespace characters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_BATCH_BYTES = 2 * 2**20
_LONG_WORD_BYTES = 64
_MERGE_NGRAM_BYTES = 6


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of a few megabytes (or one longer text) to bound task memory.

    Workers are reused across tasks, so unused memory is released before and after iterating.
    """
    batch_ids = np.cumsum(pc.binary_length(texts)) // _BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids)) + 1
    release_unused_memory()
    yield from (texts[start:end] for start, end in pairwise([0, *starts, len(texts)]))
    release_unused_memory()


def build_merge_ngrams(tokens: Iterable[bytes]) -> np.ndarray:
    """Encode merged tokens of up to six bytes, and all 6-grams of longer ones, as sorted integers.

    A merge can join two adjacent bytes of a word only if one of these n-grams covers both.
    """
    ngrams = {
        token[start : start + _MERGE_NGRAM_BYTES]
        for token in tokens
        if len(token) > 1
        for start in range(max(len(token) - _MERGE_NGRAM_BYTES, 0) + 1)
    }
    return np.array(
        sorted(int.from_bytes(b"\1" + ngram, "big") for ngram in ngrams), np.int64
    )


def split_words(
    texts: pa.Array, merge_ngrams: np.ndarray | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words in non-null `texts`, and each text as a list of word indices.

    The regex is slow, so texts are first split at guaranteed word boundaries and each distinct
    segment is matched only once. Given `merge_ngrams` from `build_merge_ngrams`, long words are
    split further into pieces that encode to the same tokens.
    """
    segments, segment_offsets = _split_segments(texts)
    word_lists = _pretokenize(segments.dictionary.cast(pa.string()))
    if merge_ngrams is not None:
        word_lists = _split_long_words(word_lists, merge_ngrams)
    words = word_lists.values.dictionary_encode()
    indices = pa.ListArray.from_arrays(word_lists.offsets, words.indices).take(
        segments.indices
    )
    indices_by_text = pa.ListArray.from_arrays(
        indices.offsets.take(segment_offsets), indices.values
    )
    return words.dictionary, indices_by_text


def encode_known_words(
    texts: pa.Array, known_words: pa.Table, merge_ngrams: np.ndarray
) -> pa.StructArray:
    """Partially encode each text using the `word` to `token_ids` lookup table `known_words`.

    In the result, `runs` holds the token ids of consecutive known words, split at each unknown
    word. `new_words` holds the text's distinct unknown words, and `gaps` holds an index into
    `new_words` for each gap between runs.
    """
    words, indices_by_text = split_words(texts, merge_ngrams)
    word_indices = indices_by_text.values.to_numpy()
    text_offsets = indices_by_text.offsets.to_numpy()
    known_indices = _find_indices(known_words["word"], words)
    gaps = np.flatnonzero(
        known_indices.is_null().to_numpy(zero_copy_only=False)[word_indices]
    )
    gap_offsets = np.searchsorted(gaps, text_offsets)

    tokens = (
        known_words["token_ids"].take(known_indices).combine_chunks().take(word_indices)
    )
    run_offsets = tokens.offsets.take(np.sort(np.concatenate([text_offsets, gaps])))
    runs = _to_list_array(
        gap_offsets + np.arange(len(texts) + 1),
        _to_list_array(run_offsets, tokens.values),
    )

    text_indices = np.arange(len(texts)).repeat(np.diff(gap_offsets))
    unique_keys, inverse = np.unique(
        text_indices << 32 | word_indices[gaps], return_inverse=True
    )
    new_word_offsets = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1))
    new_words = _to_list_array(new_word_offsets, words.take(unique_keys & 0xFFFFFFFF))
    new_word_indices = _to_list_array(
        gap_offsets, pa.array(inverse - new_word_offsets[text_indices], pa.int32())
    )
    return pa.StructArray.from_arrays(
        [runs, new_words, new_word_indices], ["runs", "new_words", "gaps"]
    )


def _find_indices(values: pa.ChunkedArray, keys: pa.Array) -> pa.Array:
    """Return the index of each key in `values`, or null if it is missing.

    `keys` must be distinct and should be the smaller array, as the hash table is built from it.
    """
    indices = np.full(len(keys) + 1, -1)
    indices[pc.index_in(values, value_set=keys).fill_null(-1).to_numpy()] = np.arange(
        len(values)
    )
    return pa.array(indices[:-1], mask=indices[:-1] < 0)


def _split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries, returning the segments and per-text offsets.

    A word always starts at a space followed by non-whitespace in the same text, and always ends
    between an ASCII letter and an ASCII non-letter.
    """
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_START_WHITESPACE[data[spaces + 1]]
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets - offsets[0] - 1] = False
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary)
    boundaries += offsets[0]
    segments = pa.Array.from_buffers(
        binary.type, len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, with an Arrow fast path for the common single-word case."""
    is_word = np.asarray(pc.match_substring_regex(texts, r"^ ?\p{L}+$"))
    single_words = _to_list_array(
        np.arange(is_word.sum() + 1), texts.filter(is_word).cast(pa.binary())
    )
    regex_splits = map(
        regex.compile(SPLIT_PATTERN).findall, texts.filter(~is_word).to_numpy(False)
    )
    indices = (
        np.where(is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word))
        - 1
    )
    return pa.concat_arrays(
        [single_words, pa.array(regex_splits, single_words.type)]
    ).take(indices)


def _split_long_words(
    word_lists: pa.ListArray, merge_ngrams: np.ndarray
) -> pa.ListArray:
    """Split the long words in each list at every byte boundary that no merge n-gram spans."""
    words = word_lists.values
    lengths = pc.binary_length(words).to_numpy()
    is_long = lengths > _LONG_WORD_BYTES
    if not is_long.any():
        return word_lists
    _, offset_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(words) + 1, 4 * words.offset)
    positions = offsets[0] + np.flatnonzero(is_long.repeat(lengths))
    is_mergeable = _mergeable_mask(
        np.frombuffer(data_buffer, np.uint8)[positions], merge_ngrams
    )
    boundaries = np.union1d(offsets, positions[1:][~is_mergeable]).astype(np.int32)
    pieces = pa.Array.from_buffers(
        words.type, len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return _to_list_array(
        np.searchsorted(boundaries, offsets[word_lists.offsets.to_numpy()]), pieces
    )


def _mergeable_mask(data: np.ndarray, merge_ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that a merge n-gram covers."""
    is_mergeable = np.zeros(len(data) - 1, bool)
    ngrams = 1 << 8 | data.astype(np.int64)
    for num_pairs in range(1, _MERGE_NGRAM_BYTES):
        ngrams = ngrams[:-1] << 8 | data[num_pairs:]
        is_match = np.asarray(pc.is_in(ngrams, value_set=pa.array(merge_ngrams)))
        for offset in range(num_pairs):
            is_mergeable[offset : offset + len(ngrams)] |= is_match
    return is_mergeable


def _to_list_array(offsets: np.ndarray | pa.Array, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
