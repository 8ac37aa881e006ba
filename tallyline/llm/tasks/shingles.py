"""SimHash fingerprints (Charikar, 2002) over word shingles."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

_SEED = 42
# Match about 1 MB, ending on a word boundary, so a huge text is never tokenized all at once.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    votes = np.zeros(64, np.int64)
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield each chunk's shingles. A non-blank text under `size` words yields one short shingle."""
    carryover, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = carryover + chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[start:] for start in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
        carryover = words
    if is_short and carryover:
        yield iter([b" ".join(carryover)])
