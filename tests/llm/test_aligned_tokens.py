"""Aligned tokens against the libraries' own ids and a plain alignment."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm.aligned_tokens import Aligner, align_corpus, align_texts
from starloom.llm.packing import byte_alphabet


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_groups(paths):
    """Groups of a text as lists of ids, found one token at a time."""
    a, b, alphabet = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1]), byte_alphabet()
    a.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_parts) == b"".join(b_parts) == b" " + text.encode():
            return []
        ends = [{len(b"".join(parts[:i])) for i in range(1, len(parts) + 1)} for parts in (a_parts, b_parts)]
        found = [([], [])]
        for side, (ids, parts) in enumerate(((a_ids, a_parts), (b_ids, b_parts))):
            at, k = 0, 0
            for i, part in zip(ids, parts, strict=True):
                while len(found) <= k:
                    found.append(([], []))
                found[k][side].append(i)
                at += len(part)
                k += at in ends[0] & ends[1]
        return found

    return groups


def spell(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_random_texts(paths, plain_groups):
    rng = random.Random(1)
    signs = [" ", "  ", "▁", "a", "the", "\n", "\t", "é", "<s>", "<|endoftext|>", ".", "ab ", "　", "\x00", "'s", "\x85", "\x1c", "3", "Σ", "中"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)]
    aligner = Aligner(*paths)
    aligner.words.limit = 100
    for text, (n_a, n_b, links, spelled) in zip(texts, aligner.texts(texts), strict=True):
        groups = plain_groups(text)
        assert spelled.decode() == spell(groups), text
        assert (n_a, n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert [(x >> 32, x & 0xFFFFFFFF) for x in links.tolist()] == [(a[-1], b[-1]) for a, b in groups]


def test_corpus_counts_odd_rows_and_empty_table(odd, odd_rows, empty, paths, plain_groups):
    rows = [(key, (text or "")[:2000]) for key, text, *_ in odd_rows]
    short = odd.selectExpr("doc_id", "left(text, 2000) as text", "id", "row", "n")
    aligned = {text: plain_groups(text) for _, text in rows}
    counts = Counter((a[-1], b[-1]) for _, text in rows for a, b in aligned[text])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    wanted = []
    for key, text in rows:
        links = [(a[-1], b[-1]) for a, b in aligned[text]]
        n = [sum(len(g[side]) for g in aligned[text]) for side in (0, 1)]
        digest = sha256(spell(aligned[text]).encode()).hexdigest() if links else ""
        wanted.append((key, *n, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest))
    assert sorted(map(tuple, align_corpus(short, *paths).collect()), key=str) == sorted(wanted, key=str)
    assert {r.groups for r in align_texts(short, *paths).collect()} == {spell(g) for text, g in aligned.items() if text}
    assert align_corpus(empty, *paths).count() == 0
    assert align_corpus(odd, *paths).count() == len(odd_rows)
