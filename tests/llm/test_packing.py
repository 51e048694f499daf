"""Packing: every token has one place, and sequences are nearly full."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.packing import TokenBytes, pack, plan_sequences


def test_plan_places_every_piece_once_and_fills_sequences():
    rng = np.random.default_rng(1)
    lengths = np.clip(rng.lognormal(6.3, 1, 50_000).astype(int), 1, 2048)
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
    places, ranks = {}, {}
    for length, rank, count, sequence, offset in plan_sequences(histogram):
        ranks.setdefault(length, []).extend(range(rank, rank + count))
        for i in range(count):
            places.setdefault(sequence + i, []).append((offset, length))
    assert all(sorted(ranks[n]) == list(range(c)) for n, c in histogram.items())
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= 1.001 * lengths.sum() / 2048 + 1


def test_words_give_the_tokens_of_the_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rng = random.Random(3)
    signs = [" ", "  ", "a", "the", "\n", "\t", "é", "É", "<|endoftext|>", ".", "'s", "　", "\x85", "\x1c", "3", "Σ", "İ", "́"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)]
    plain = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in TokenBytes(path).of(texts)] == [e.ids for e in plain]


def test_odd_rows_and_empty_table(odd, odd_rows, empty, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = pack(odd, path).collect()
    plain = Tokenizer.from_file(path)
    wanted = []
    for key, text, *_ in odd_rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted += [(key, k, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(wanted, key=str)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack(empty, path).count() == 0
