"""Token counts against the library's own ids."""

from __future__ import annotations

import os
import random

import sentencepiece

from starloom.llm.token_counts import PieceCounts, count_tokens


def test_random_texts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    signs = [" ", "  ", "▁", "a", "the", "\n", "\t", "é", "<s>", ".", "ab ", "　", "\x00"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)]
    assert PieceCounts(path).totals(texts) == [len(model.encode(t)) for t in texts]


def test_odd_rows_and_empty_table(odd, odd_rows, empty, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    wanted = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t, *_ in odd_rows]
    assert sorted(map(tuple, count_tokens(odd, path).collect()), key=str) == sorted(wanted, key=str)
    assert count_tokens(empty, path).count() == 0
