"""Align the tokens of two tokenizers over a corpus.

Two tokenizers cut the same bytes at different places. Where both cut, the
tokens before and after can be told apart, so a text falls into groups of
tokens that cover the same bytes, and the last tokens of a group are linked.
How often two tokens are linked in the whole corpus tells how well one stands
for the other.

Each distinct text is aligned once, however many documents repeat it, and its
links count as often as the text occurs. Linked tokens end alike: one's bytes end
the other's. That bounds the links there can be by the two vocabularies, not by
the corpus, and makes the table of their counts small enough to broadcast.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.known_words import KnownWords
from starloom.llm.packing import byte_alphabet
from starloom.llm.token_counts import pretokens
from starloom.session import new_work_dir

KNOWN_WORDS = 100_000
TEXTS_AT_ONCE = 200
CHANGED = -1  # stands for a word whose bytes the piece model changes
# How a byte-level vocabulary of this kind cuts a text before it joins bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_level_path, encoding="utf-8") as file:
            model = json.load(file)
        alphabet = byte_alphabet()
        special = {token["content"] for token in model["added_tokens"]}
        vocabulary = {token: i for token, i in model["model"]["vocab"].items() if token not in special}
        # Ids follow the order in which bytes were joined, so they serve as ranks.
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_length, self.b_length = np.zeros(max(ranks.values()) + 1, np.int64), np.zeros(self.b.get_piece_size(), np.int64)
        self.a_length[list(ranks.values())] = list(map(len, ranks))
        self.b_bytes = [self._piece_bytes(i) for i in range(len(self.b_length))]
        self.b_length[:] = list(map(len, self.b_bytes))
        # Ids as they are spelled inside a group and at its ends.
        self.b_from = 2 * len(self.a_length)
        self.spelled = np.array([f"{i}{end}" for n, last in ((len(self.a_length), "|"), (len(self.b_length), ";")) for i in range(n) for end in (",", last)], "S")
        self.words = KnownWords(KNOWN_WORDS, self._pieces)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _pieces(self, words: list[str]) -> list[bytes]:
        """B ids of words, or CHANGED if their bytes aren't the word's.
        pretokens() took a space off each word, which the model adds again."""
        found = self.b.encode(words, num_threads=1)
        if "" in words:  # the model adds none to nothing
            found[words.index("")] = [self.b.piece_to_id("▁")]
        if self._bytes(chain.from_iterable(found)) != "".join(f" {word}" for word in words).encode("utf-8", "replace"):
            found = [ids if self._bytes(ids) == f" {word}".encode("utf-8", "replace") else [CHANGED] for word, ids in zip(words, found, strict=True)]
        return [array("i", ids).tobytes() for ids in found]

    def _bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.b_bytes.__getitem__, ids))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, np.ndarray, bytes]:
        """n_a, n_b, links (A id << 32 | B id) and groups of a text's ids."""
        if not len(b) or b.min() == CHANGED:
            return 0, 0, np.zeros(0, np.int64), b""
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        cuts = np.zeros((2, b_ends[-1] + 1), bool)
        cuts[0, a_ends] = cuts[1, b_ends] = True
        a_last, b_last = cuts[1, a_ends], cuts[0, b_ends]
        # A group's A tokens come before its B tokens, and both after all earlier ones.
        order = np.argsort(np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1]), kind="stable")
        codes = np.concatenate([2 * a + a_last, self.b_from + 2 * b + b_last])[order]
        groups = self.spelled[codes].tobytes().translate(None, b"\0")[:-1]
        return len(a), len(b), a[a_last] << 32 | b[b_last], groups

    def texts(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
        """Align some texts, each for itself. A text whose bytes the piece model
        changes has no tokens."""
        # The model's sign for a space can't be told from one.
        split = [[] if "▁" in text else list(pretokens(text)) for text in texts]
        pieces = self.words.of(split)
        for text, words in zip(texts, split, strict=True):
            b = np.frombuffer(b"".join(map(pieces.__getitem__, words)), "i").astype(np.int64)
            yield self.align(self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), b)


def align_texts(df: DataFrame, byte_level_path: str, pieces_path: str, text_col: str = "text", groups: bool = True) -> DataFrame:
    """Align each distinct text once: text_sha256, times (rows with that text),
    n_a, n_b, n_groups, n_links, groups_sha256, links (distinct A id << 32 | B
    id), linked (how often each link occurs in the text), and groups, if asked
    for, as ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers.

    ``byte_level_path`` is a byte-level BPE file of the tokenizers library, which
    gets a space before the text; ``pieces_path`` a SentencePiece model that
    adds one. Null and empty texts are left out. Texts whose tokens don't give
    the text's own bytes have no tokens.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_level_path, pieces_path)
        for batch in batches:
            for rows in (batch[i : i + TEXTS_AT_ONCE] for i in range(0, len(batch), TEXTS_AT_ONCE)):
                found = []
                for text, times, (n_a, n_b, links, spelled) in zip(rows["text"], rows["times"], aligner.texts(list(rows["text"])), strict=True):
                    ids, linked = np.unique(links, return_counts=True)
                    digest = sha256(spelled).hexdigest() if spelled else ""
                    key = sha256(text.encode("utf-8", "replace")).digest()
                    # Tokens have bytes, so one pair of a group ends together.
                    found.append((key, times, n_a, n_b, len(links), len(links), digest, ids, linked.astype(np.int32), *([spelled.decode()] if groups else [])))
                yield pd.DataFrame(found)

    distinct = df.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("times"))
    spelled = ", groups string" if groups else ""
    return distinct.mapInPandas(align, f"text_sha256 binary, times long, {MEASURES}, links array<long>, linked array<int>{spelled}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """a, b and count: how often two tokens are linked in the whole corpus."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # At most one entry for each link there can be.
        total = pd.Series(dtype="int64")
        for batch in batches:
            if len(batch):
                times = np.repeat(batch["times"].to_numpy(), [len(x) for x in batch["linked"]])
                counted = pd.Series(np.concatenate(batch["linked"].to_list()) * times, np.concatenate(batch["links"].to_list()))
                total = pd.concat([total, counted]).groupby(level=0).sum()
        yield pd.DataFrame({"link": total.index.astype("int64"), "count": total.to_numpy("int64")})

    partial = aligned.select("times", "links", "linked").mapInPandas(add_up, "link long, count long")
    total = partial.groupBy("link").agg(F.sum("count").alias("count"))
    return total.select(F.shiftright("link", 32).alias("a"), F.col("link").bitwiseAND(0xFFFFFFFF).alias("b"), "count")


def align_corpus(df: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_a, n_b, n_groups, n_links, n_best, count_sum and
    groups_sha256 for every row.

    n_best: links to the A token that a B token is most often linked to in the
    corpus, ties included. count_sum: the sum of the links' corpus-wide counts.
    Null and empty texts, and those whose bytes a tokenizer changes, have zeros
    and an empty digest. Repeated and null ids keep their rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "aligned")
    align_texts(df, byte_level_path, pieces_path, text_col, groups=False).write.parquet(path)
    aligned = spark.read.parquet(path)
    # Bounded: one token's bytes end the other's, so there are no more links
    # than bytes in the two vocabularies, some hundred thousand.
    counts = link_counts(aligned).toPandas().sort_values(["a", "b"])
    best = counts["count"] == counts.groupby("b")["count"].transform("max")
    table = spark.sparkContext.broadcast(((counts["a"].to_numpy() << 32) | counts["b"].to_numpy(), counts["count"].to_numpy(), best.to_numpy()))

    @F.pandas_udf("n_best long, count_sum long")
    def measure(links: pd.Series, linked: pd.Series) -> pd.DataFrame:
        keys, count, is_best = table.value
        rows = []
        for ids, times in zip(links, linked, strict=True):
            at = np.searchsorted(keys, ids)
            rows.append((int(times[is_best[at]].sum()), int((times * count[at]).sum())) if len(ids) else (0, 0))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    measured = aligned.withColumn("found", measure("links", "linked")).select("text_sha256", "n_a", "n_b", "n_groups", "n_links", "found.*", "groups_sha256")
    rows = df.select(F.col(id_col).alias("id"), F.unhex(F.sha2(F.col(text_col), 256)).alias("text_sha256"))
    joined = rows.join(measured, "text_sha256", "left").fillna(0, names).fillna("", ["groups_sha256"])
    return joined.select(F.col("id").alias(id_col), *names, "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    tokenizers = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"), *tokenizers)
