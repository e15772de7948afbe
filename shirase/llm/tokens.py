"""Token ids of texts, by a public byte-pair vocabulary."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

#: How the vocabulary's byte pairs expect a text to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token, which follows the byte pairs.
END_OF_TEXT = "<|endoftext|>"


def byte_pairs(path: str) -> dict[bytes, int]:
    """Ranks of byte pairs from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Texts to ids; an end-of-text mark within a text is the one id that it stands for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")
