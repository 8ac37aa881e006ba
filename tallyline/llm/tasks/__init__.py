"""NumPy and Arrow routines that run inside Spark tasks, each on a bounded amount of data."""

from tallyline.llm.tasks import (
    adam,
    bit_slices,
    byte_texts,
    chat_windows,
    convnet,
    frames,
    gru,
    heap,
    moments,
    permutations,
    shingles,
    words,
)
from tallyline.operators import union_find
from tallyline.workers import register_modules_by_value

register_modules_by_value(
    adam,
    bit_slices,
    byte_texts,
    chat_windows,
    convnet,
    frames,
    gru,
    heap,
    moments,
    permutations,
    shingles,
    union_find,
    words,
)
