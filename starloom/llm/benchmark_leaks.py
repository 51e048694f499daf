"""Find benchmark items that leaked into training texts, edited or not.

An item may differ by up to one edit per ``CHARS_PER_EDIT`` characters. Cut
into one piece more than it may have edits, it must keep at least one piece
whole (the pigeonhole principle). An automaton finds all pieces in a text in
one pass; around each hit, Myers' bit-parallel algorithm computes the smallest
edit distance of the whole item. Short items count only word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_dir, python_batches, session_settings

TEXTS_AT_ONCE = 500
CHARS_PER_EDIT = 20
MIN_ITEM_CHARS = 25  # shorter items can be everyday phrases: no edits, and marked
BLOCK_CHARS = 20_000_000  # characters of benchmark text that one pass looks for

_WORD = re.compile(r"[^\W_]+")
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer,
# Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalise(text: str | None) -> str:
    """Small letters and digits, with one space between words."""
    return " ".join(_WORD.findall((text or "").lower()))


def _between_words(text: str, at: int) -> bool:
    """Whether a word of a normalised text can begin or end at a place."""
    around = text[max(0, at - 1) : at + 1]
    return len(around) < 2 or " " in around or bool(_UNSPACED.search(around))


def _best_end(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the pattern to any part of the text, and where
    the first such part ends (Myers 1999). One machine word per column there is
    one Python integer here, so patterns can have any length."""
    equal: dict[str, int] = {}
    for i, c in enumerate(pattern):
        equal[c] = equal.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for j, c in enumerate(text, 1):
        eq = equal.get(c, 0)
        down = eq | minus
        across = (((eq & plus) + plus) ^ plus) | eq
        up, less = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(less & top)
        up, less = up << 1 & full, less << 1 & full
        plus, minus = less | (full & ~(down | up)), up & down
        if score < best[0]:
            best = (score, j)
    return best


class ItemSearch:
    """Approximate search for a set of normalised items."""

    def __init__(self, items: list[tuple[object, str]]):
        import ahocorasick

        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            pieces = len(item) // CHARS_PER_EDIT + 1 if len(item) >= MIN_ITEM_CHARS else 1
            cuts = [len(item) * i // pieces for i in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places.setdefault(item[a:b], []).append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        if places:
            self.pieces.make_automaton()

    def search(self, text: str) -> list[tuple[object, int, int, int]]:
        """(item id, edits, start, end) of every leaked item, by characters."""
        hits: dict[int, set[int]] = {}
        for end, where in self.pieces.iter(text) if self.items else ():
            for n, offset in where:
                hits.setdefault(n, set()).add(end + 1 - offset)
        found = []
        for n, starts in hits.items():
            key, item = self.items[n]
            budget = len(item) // CHARS_PER_EDIT
            taken = -1
            for start in sorted(starts):
                if start < taken:
                    continue  # within the match before
                if len(item) < MIN_ITEM_CHARS:
                    if _between_words(text, start) and _between_words(text, start + len(item)):
                        taken = start + len(item)
                        found.append((key, 0, start, taken))
                    continue
                left = max(0, start - budget, taken)
                edits, end = _best_end(item, text[left : start + len(item) + budget])
                if edits <= budget:
                    end += left
                    _, back = _best_end(item[::-1], text[max(0, end - len(item) - budget) : end][::-1])
                    found.append((key, edits, end - back, end))
                    taken = end
        return found


def find_leaks(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return one row per leaked item in a text: id, item_id, edits, the range
    of words of the text it covers (first_word, end_word), and short.

    Case, punctuation and white space don't count. Rows with a null or empty
    text and rows without a leak yield nothing; repeated rows yield their
    leaks again. Items with under ``MIN_ITEM_CHARS`` characters are found only as
    whole words without edits and marked as ``short``: they may be everyday
    phrases. Items that are null or have no words are not looked for. A large benchmark is searched for in blocks
    of ``BLOCK_CHARS`` characters, one pass over the texts each, so what is
    sent to the executors stays bounded. The search runs when this is called;
    what it finds is small and stored.
    """
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    schema = f"id {source.schema['id'].dataType.simpleString()}, {item_col} {items.schema['item'].dataType.simpleString()}, edits int, first_word int, end_word int, short boolean"
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "leaks")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        wanted = [(r["item"], n) for r in rows if (n := normalise(r["text"]))]
        shared = spark.sparkContext.broadcast(wanted)

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = ItemSearch(shared.value)
            for batch in batches:
                found = []
                for i, text in zip(batch["id"], batch["text"], strict=True):
                    words = normalise(text)
                    found += [(i, key, edits, words.count(" ", 0, a + 1), words.count(" ", 0, b) + 1, not edits and b - a < MIN_ITEM_CHARS) for key, edits, a, b in items.search(words)]
                yield pd.DataFrame(found, columns=["id", item_col, "edits", "first_word", "end_word", "short"])

        with session_settings(spark, python_batches(TEXTS_AT_ONCE)):
            source.mapInPandas(scan, schema).write.mode("append").parquet(path)
        shared.destroy()
    return spark.read.parquet(path).withColumnRenamed("id", id_col)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with its edits."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
