"""Token ids of whole texts by the 50k byte-level BPE vocabulary.

The vocabulary comes as two files of one folder: ranks for a fast encoder, and
the tokenizer's own file for texts that spell out one of its special tokens.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPECIAL = "<|endoftext|>"

#: How the tokenizer splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_tokenizers() -> str:
    """The folder of tokenizer files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


class TextEncoder:
    """Encodes texts as the tokenizer does when it adds no special tokens of its own."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._full = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned 32-bit ids of the whole text; a null text has none."""
        if not text:
            return np.zeros(0, dtype="<u4")
        if SPECIAL in text:
            return np.array(self._full.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self._fast.encode_ordinary(text), dtype="<u4")
