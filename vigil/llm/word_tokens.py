"""Token ids of whole text columns, from a published tokenizer file.

The tokenizers handled here drop white space and never join two words, so a
text's ids are those of its words in order. Each task keeps a table from word
hash to ids and runs the tokenizer only on words that it has not met. Hashes
ignore the case of A-Z, as the tokenizers do (special tokens included).
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from vigil.llm import arrays

#: Words that a worker remembers at most; then its table starts anew.
MAX_WORDS = 1 << 20
#: Likewise for the letters of words without their punctuation.
MAX_PIECES = 1 << 16

#: Letters, then perhaps punctuation: words that are cut there and nowhere else.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies spell a byte as the character of the same number
    if that is printable, and else as the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordTokens:
    """Ids of words by hash."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.split = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.size = self.tokenizer.get_vocab_size()
        self.clear()

    def clear(self) -> None:
        self.index = arrays.HashIndex()
        self.begin = np.zeros(MAX_WORDS + 1, np.int32)
        self.ids = np.zeros(1 << 16, np.uint16)
        self.n = 0
        self.pieces: dict[str, bytes] = {"": b""}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            if len(self.pieces) > MAX_PIECES:
                self.pieces = {"": b""}
            ids = self.pieces[piece] = array("H", [t.id for t in self.split(spelled)]).tobytes()
        return ids

    def _tokenize(self, new: list[str]) -> list[bytes]:
        """Ids of words, two bytes each. Plain words skip the tokenizer's own text handling,
        which would take most of the time."""
        plain = [_PLAIN.fullmatch(word) for word in new]
        others = [word for word, m in zip(new, plain) if not m]
        others = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [self._piece(m[1]) + (self._piece(m[2]) if m[2] else b"") if m else array("H", next(others).ids).tobytes() for m in plain]

    def _learn(self, texts: arrays.Texts, found: arrays.Words, at: np.ndarray) -> None:
        """Add the words at the given distinct positions."""
        limit = np.append(found.starts, len(texts.data))
        ends = texts.bounds[np.searchsorted(texts.bounds, found.starts[at], "right")]
        ends = np.minimum(ends, limit[at + 1])
        lower = arrays.LOWER[texts.data].tobytes()
        ids = self._tokenize([lower[a:b].strip().decode() for a, b in zip(found.starts[at].tolist(), ends.tolist())])
        flat = np.frombuffer(b"".join(ids), np.uint16)
        used = self.begin[self.n]
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint16)])
        self.ids[used : used + len(flat)] = flat
        rows = np.arange(self.n, self.n + len(at))
        self.begin[rows + 1] = used + np.cumsum([len(word) // 2 for word in ids])
        self.n += len(at)
        self.index.add(found.hashes[at], rows)

    def _encode_runs(self, texts: arrays.Texts, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` in runs of words that the table can hold, from their first bytes."""
        ids, bounds = [], np.zeros(len(texts.bounds), np.int64)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(texts.data)]):
            run, ends = self.encode(arrays.Texts(texts.data[a:b], np.clip(texts.bounds, a, b) - a))
            ids.append(run)
            bounds += ends
        return np.concatenate(ids), bounds

    def encode(self, texts: arrays.Texts, found: arrays.Words | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the bounds between them.
        ``found`` are the words of the texts, if they are known."""
        found = found or arrays.words(texts)
        if len(found.hashes) > MAX_WORDS:
            return self._encode_runs(texts, found.starts[::MAX_WORDS])
        rows = self.index.find(found.hashes)
        if (rows < 0).any():
            new = np.flatnonzero(rows < 0)
            at = new[np.unique(found.hashes[new], return_index=True)[1]]
            if self.n + len(at) > MAX_WORDS:
                self.clear()
                _, at = np.unique(found.hashes, return_index=True)
            self._learn(texts, found, at)
            rows = self.index.find(found.hashes)
        begin = self.begin[rows]
        sizes = self.begin[rows + 1] - begin
        ends = np.cumsum(sizes, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(begin - (ends - sizes), sizes) + np.arange(total)]
        return ids, np.append(0, ends)[found.bounds]


_loaded: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str) -> WordTokens:
    """The worker's own table for a tokenizer file, kept between tasks."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordTokens(tokenizer_file)
    return _loaded[tokenizer_file]
