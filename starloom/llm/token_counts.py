"""Count the tokens of whole documents without building their id sequences.

A sub-word model never joins characters across the start of a new word, so a
document's token count is the sum over its pre-tokens. Pre-tokens repeat a
lot: each distinct one is split into pieces once per task, then matched with
the document's own pre-token frequencies.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_LIMIT = 4096  # tokens a training context holds
KNOWN_PRETOKENS = 400_000  # distinct pre-tokens remembered by a task
TEXTS_AT_ONCE = 500
# SentencePiece writes a space as U+2581, so both mark the start of a word.
_WORD = re.compile("[ ▁]*[^ ▁]+|[ ▁]+$")


class PieceCounts:
    """Number of SentencePiece pieces of each pre-token, counted once."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
        self.known = {"": 1}  # a lone space; see pretokens()

    def totals(self, texts: Iterable[str]) -> list[int]:
        """The token count of each text."""
        frequencies = [Counter(pretokens(text)) for text in texts]
        if len(self.known) > KNOWN_PRETOKENS:
            self.known = {"": 1}
        new = list(set().union(*frequencies).difference(self.known))
        # The model puts one space before any text it is given, which stands
        # for the space that pretokens() took off.
        self.known.update(zip(new, map(len, self.encode(new, num_threads=1)), strict=True))
        return [sum(n * self.known[word] for word, n in f.items()) for f in frequencies]


def pretokens(text: str) -> Iterable[str]:
    """The words of a text, each with the spaces before it less one."""
    if not text:
        return []
    if "  " not in text and "▁" not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    found = _WORD.findall(text)
    return found[:1] + [word[1:] for word in found[1:]]


def count_tokens(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = CONTEXT_LIMIT) -> DataFrame:
    """Return id, n_bytes, n_tokens and over_limit for every row.

    ``model_path`` is a SentencePiece model with identity normalisation that
    every executor can read. A null text counts as empty: 0 bytes, 0 tokens.
    Rows are kept one for one, repeated ids and null ids included; other
    columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = PieceCounts(model_path)
        for batch in batches:
            for rows in (batch[i : i + TEXTS_AT_ONCE] for i in range(0, len(batch), TEXTS_AT_ONCE)):
                yield pd.DataFrame({"id": rows["id"], "n_bytes": rows["n_bytes"], "n_tokens": counts.totals(rows["text"])})

    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = source.select("id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    counted = source.mapInPandas(count, f"id {source.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
