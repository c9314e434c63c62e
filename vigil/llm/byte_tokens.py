"""Token ids of whole texts from the file of a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from vigil.llm.word_tokens import byte_letters

#: Where byte-level tokenizers may cut a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """Encodes texts with the vocabulary of a tokenizer file.

    Merges are ranked by id in these files, so the faster of two libraries can
    apply them. It gives up on some very long runs of white space; such texts go
    to the library that the file was made for.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.file, self.slow = tokenizer_file, None
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        letters = byte_letters()
        bytes_of = {chr(letters.get(byte, byte)): byte for byte in range(256)}
        ranks = {
            bytes(bytes_of[c] for c in piece): rank
            for piece, rank in described["model"]["vocab"].items()
            if piece not in special
        }
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_file(self.file)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


_loaded: dict[str, ByteTokens] = {}


def byte_tokens(tokenizer_file: str) -> ByteTokens:
    """The worker's own encoder for a tokenizer file, kept between tasks."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = ByteTokens(tokenizer_file)
    return _loaded[tokenizer_file]
