"""Byte-level BPE vocabularies, read from rank files."""

import base64
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Vocabulary":
        """Read a file of ``base64 rank`` lines from `folder`, by default ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def pieces(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with None for unused ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]

    def merges(self) -> dict[tuple[int, int], int]:
        """Return the rank of each merge, keyed by the ids of the two tokens it joins.

        Raises `ValueError` if a token is not a merge of two lower-ranked tokens. BPE training
        never produces such a token.
        """
        return {
            self._halves(token): rank
            for token, rank in self.ranks.items()
            if len(token) > 1
        }

    def _halves(self, token: bytes) -> tuple[int, int]:
        """Recover the pair of ids that merge into `token` by applying all lower-ranked merges."""
        token_rank = self.ranks[token]
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(left + right, token_rank)
                for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= token_rank:
                raise ValueError(
                    f"token {token_rank} is not a merge of two earlier tokens"
                )
            index = pair_ranks.index(min(pair_ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]
