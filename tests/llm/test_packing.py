"""Packing: token ids, pieces and gapless sequences, compared with placing one
piece at a time."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from vigil.llm.byte_tokens import ByteTokens
from vigil.llm.packing import best_fit_decreasing, pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_at_a_time(lengths: list[int], size: int) -> Counter:
    """The contents of sequences after best-fit decreasing."""
    sequences: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        fitting = [s for s in sequences if sum(s) + length <= size]
        best = max(fitting, key=sum, default=None)
        if best is None:
            sequences.append([length])
        else:
            best.append(length)
    return Counter(tuple(s) for s in sequences)


def test_equal_lengths_together_give_the_same_sequences():
    chance = random.Random(1)
    for size in (1, 2, 7, 32, 33):
        for n in (0, 1, 5, 200):
            lengths = [min(size, 1 + int(chance.expovariate(4 / size))) for _ in range(n)]
            counts = Counter(lengths)
            contents, ends = defaultdict(list), defaultdict(int)
            for length, first, each, sequence, offset in sorted(best_fit_decreasing(counts, size), key=lambda m: (-m.length, m.first)):
                later = [m.first for m in best_fit_decreasing(counts, size) if m.length == length and m.first > first]
                for i in range(min(later, default=counts[length]) - first):
                    at = sequence + i // each
                    assert ends[at] == offset + i % each * length
                    contents[at].append(length)
                    ends[at] += length
            assert Counter(tuple(s) for s in contents.values()) == one_at_a_time(lengths, size)


def test_ids_equal_those_of_the_tokenizer():
    tokenizer, own = Tokenizer.from_file(FILE), ByteTokens(FILE)
    texts = ["", " ", "I'll go,  don't!\n\n 12 é ß 漢字 😀", "a<|endoftext|> b", "x  y\r\n\tz", "\x00\x7f", "x" + " \n" * 400_000]
    for text in texts:
        assert own.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_has_one_place(spark):
    tokenizer = Tokenizer.from_file(FILE)
    texts = {i: "word " * (i % 40) for i in range(300)}
    texts |= {300: None, 301: "", 302: "long text, " * 900, 303: "a" * 9}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, "no id", "x", 1), (7, texts[7], "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string, part int").repartition(5)
    found = pack(documents, FILE, 64).collect()

    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    lengths = [r.length for r in found]
    assert len(sequences) == sum(one_at_a_time(lengths, 64).values())

    pieces = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start, length = 0, len(ids) % 64 or 64
        for piece in range(-(-len(ids) // 64)):
            expected[doc_id, piece, start, length, zlib.crc32(ids[start : start + length])] += 1
            start, length = start + length, 64
    assert pieces == expected


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
