"""Token ids of texts by a byte-level vocabulary given as a rank file."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

#: How byte-level tokenizers of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Ends a text; it has an id of its own, behind those of the ranks, also where a text spells it out.
SPECIAL_TOKENS = {"<|endoftext|>": 50_256}


class TokenEncoder:
    """Encodes whole texts.

    ``ranks`` is the content of a rank file: per line a token's bytes in base 64 and its id.
    """

    def __init__(self, ranks: bytes):
        tokens = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in tokens},
            special_tokens=SPECIAL_TOKENS)

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")
