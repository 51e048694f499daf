"""Pack tokenised documents into as few fixed-length sequences as possible.

The plan is made from a histogram of lengths, which has one number per
possible length however many documents there are. Large pieces follow the
linear grouping scheme: sorted by length, they are cut into groups of equal
cardinality and rounded up to their group's largest length, so only a few
sizes remain; the fullest combinations of those sizes are planned, then real
pieces take the places. Small pieces go where they fit best. Spark then ranks
the pieces of each length and gives every rank its place in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.known_words import KnownWords
from starloom.session import new_work_dir, python_batches, session_settings

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
GROUPS = 1024  # sizes that the large pieces are rounded to
SMALL_SHARE = 8  # pieces under 1/8 of a sequence count as small
SLICES = 64  # parts in which the pieces of one length are ranked
KNOWN_WORDS = 100_000
TEXTS_AT_ONCE = 500
# Words that lower-casing and Unicode composition treat letter by letter, and
# the parts that the tokenizer cuts them into.
_PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r" |'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-zß-öø-ÿ0-9]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"(?:\S|[{_SEPARATORS}])+")


def words_of(text: str) -> list[str]:
    """Split at Unicode white space. Python's own split would also cut at the
    four information separators, which tokenizers keep."""
    if any(c in text for c in _SEPARATORS):
        return _WORD.findall(text)
    return text.split()


def byte_alphabet() -> dict[str, int]:
    """Character to byte, as byte-level vocabularies write bytes: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """Token ids of texts as little-endian 32-bit integers, for lower-casing
    tokenizers that drop white space and end words with ``</w>``.

    Words that keep coming up are remembered. New words of plain Latin letters
    are joined to one text and tokenised at once, with a NUL for the end of each
    part; the tokenizers library takes the others.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        if len(self.tokenizer.encode("a b", add_special_tokens=False)) != 2:
            raise ValueError(f"{tokenizer_path} keeps white space; words can't be tokenised one by one")
        alphabet = byte_alphabet() | {"\0": 0}
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        spelled = {token.removesuffix("</w>") + "\0" * token.endswith("</w>"): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        # Ids follow the order in which bytes were joined, so they serve as ranks.
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in spelled.items()}
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.space = ranks[b" \0"]
        self.words = KnownWords(KNOWN_WORDS, self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        plain = [word for word in words if _PLAIN_WORD.fullmatch(word) and "<|" not in word]
        # A space is a part of its own here, and no other part has its token.
        parts = _PARTS.findall(" ".join(plain).lower())
        ids = self.plain.encode_to_numpy("\0".join([*parts, ""]), disallowed_special=())
        data, cuts = ids.astype("<u4").tobytes(), np.flatnonzero(ids == self.space)
        bounds = zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True)
        found = dict(zip(plain, (data[4 * start : 4 * end] for start, end in bounds), strict=False))
        others = [word for word in words if word not in found]
        for word, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[word] = np.array(encoded.ids, "<u4").tobytes()
        return [found[word] for word in words]

    def of(self, texts: list[str]) -> list[bytes]:
        split = [words_of(text) for text in texts]
        known = self.words.of(split)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@cache
def token_bytes(tokenizer_path: str) -> TokenBytes:
    """One per Python worker, so that later tasks find known words."""
    return TokenBytes(tokenizer_path)


def token_pieces(df: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """id, piece, start, length and ids_crc32 of every piece. A document is its
    token ids and an end mark; only longer ones than ``capacity`` are cut."""
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = token_bytes(tokenizer_path)
        for batch in batches:
            for rows in (batch[i : i + TEXTS_AT_ONCE] for i in range(0, len(batch), TEXTS_AT_ONCE)):
                found = []
                for i, ids in zip(rows["id"], tokens.of(list(rows["text"])), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        found.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pd.DataFrame(found, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInPandas(cut, f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


class _Run:
    """``count`` sequences that are filled alike: place k of each takes the
    pieces of length ``places[k][0]`` with ranks from ``places[k][1]`` on."""

    __slots__ = ("count", "places")

    def __init__(self, count: int, places: list[tuple[int, int]]):
        self.count, self.places = count, places

    def cut(self, count: int) -> _Run:
        """Take the first ``count`` sequences off."""
        first = _Run(count, self.places)
        self.count -= count
        self.places = [(length, rank + count) for length, rank in self.places]
        return first


def _fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How often to use each size (largest first) so that as much of ``room``
    as possible is filled, preferring large sizes. Reachable sums are bits."""
    mask = (1 << room + 1) - 1
    reach = [1]
    for size, count in zip(reversed(sizes), reversed(counts), strict=True):  # small sizes first
        sums, copies = reach[-1], min(count, room // size)
        step = 1
        while copies > 0:
            step = min(step, copies)
            sums |= sums << step * size & mask
            copies -= step
            step *= 2
        reach.append(sums)
    left = reach[-1].bit_length() - 1
    uses = []
    for k, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        without = reach[len(sizes) - 1 - k]
        n = next(n for n in range(min(count, left // size), -1, -1) if without >> (left - n * size) & 1)
        uses.append(n)
        left -= n * size
    return uses


def _groups(histogram: dict[int, int]) -> list[list[list[int]]]:
    """Lengths from the largest down, dealt into groups of equal cardinality;
    each group is a list of [length, first rank, count]."""
    each = max(1, -(-sum(histogram.values()) // GROUPS))
    groups, held = [], each
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if held == each:
                groups.append([])
                held = 0
            take = min(left, each - held)
            groups[-1].append([length, rank, take])
            rank, left, held = rank + take, left - take, held + take
    return groups


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces of a length histogram: (length, first rank, count,
    first sequence, offset). Piece ``first rank + i`` goes to sequence
    ``first sequence + i``."""
    groups = _groups({n: c for n, c in histogram.items() if n * SMALL_SHARE >= capacity})
    small = {n: [(0, c)] for n, c in histogram.items() if n * SMALL_SHARE < capacity}  # first ranks and counts
    open_runs: dict[int, list[_Run]] = {}  # by room left
    while groups:
        sizes, counts = [g[0][0] for g in groups], [sum(s[2] for s in g) for g in groups]
        counts[0] -= 1
        uses = _fullest(sizes, counts, capacity - sizes[0])
        counts[0] += 1
        uses[0] += 1
        repeat = min(c // u for c, u in zip(counts, uses, strict=True) if u)
        slots = [groups[k] for k, u in enumerate(uses) for _ in range(u)]
        # Each place gets ``repeat`` pieces in a row from its group.
        taken = []
        for group in slots:
            parts, left = [], repeat
            while left:
                length, rank, count = group[0]
                take = min(left, count)
                parts.append((length, rank, take))
                left -= take
                if take == count:
                    group.pop(0)
                else:
                    group[0] = [length, rank + take, count - take]
            taken.append(parts)
        # Rounding leaves some room, so the smallest place stays open for
        # whatever real piece fits best there.
        for length, rank, count in taken.pop() if len(taken) > 1 else []:
            small.setdefault(length, []).append((rank, count))
        while repeat:
            count = min(parts[0][2] for parts in taken)
            places = [(parts[0][0], parts[0][1]) for parts in taken]
            open_runs.setdefault(capacity - sum(p[0] for p in places), []).append(_Run(count, places))
            repeat -= count
            for parts in taken:
                length, rank, have = parts[0]
                parts[:1] = [(length, rank + count, have - count)] if have > count else []
        groups = [g for g in groups if g]
    for length, rank, left in ((n, *part) for n in sorted(small, reverse=True) for part in small[n]):
        while left:
            room = min((r for r in open_runs if r >= length), default=None)
            if room is None:
                room = capacity
                open_runs[room] = [_Run(-(-left * length // capacity), [])]
            run = open_runs[room][-1]
            part = run if run.count <= left else run.cut(left)
            if part is run:
                open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room]
            part.places = [*part.places, (length, rank)]
            open_runs.setdefault(room - length, []).append(part)
            rank, left = rank + part.count, left - part.count
    plan, sequence = [], 0
    for run in (run for runs in open_runs.values() for run in runs if run.places):
        offset = 0
        for length, rank in run.places:
            plan.append((length, rank, run.count, sequence, offset))
            offset += length
        sequence += run.count
    return plan


def pack(df: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per piece: id, piece, start, length, ids_crc32,
    sequence_id and offset.

    Null and empty texts are packed as a lone end mark. Repeated rows are
    packed again, null ids stay null, and an empty table gives no rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "token-pieces")
    with session_settings(spark, python_batches(TEXTS_AT_ONCE)):
        token_pieces(df, tokenizer_path, capacity, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path).withColumn("slice", F.pmod(F.xxhash64("id", "piece"), F.lit(SLICES)))
    # At most capacity * SLICES rows, whatever the number of pieces.
    counted = pieces.groupBy("length", "slice").count().toPandas().sort_values(["length", "slice"])
    counted["before"] = counted.groupby("length")["count"].cumsum() - counted["count"]
    histogram = {int(n): int(c) for n, c in counted.groupby("length")["count"].sum().items()}
    before = np.zeros((capacity + 1, SLICES), np.int64)
    before[counted["length"].astype(int), counted["slice"].astype(int)] = counted["before"]
    plan = np.array(sorted(plan_sequences(histogram, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast((before, plan, (plan[:, 0] << 44) + plan[:, 1]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, rank: pd.Series) -> pd.DataFrame:
        before, plan, keys = shared.value
        rank = rank.to_numpy() - 1 + before[length.to_numpy(), part.to_numpy()]
        row = plan[np.searchsorted(keys, (length.to_numpy() << 44) + rank, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank - row[:, 1], "offset": row[:, 4]})

    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "slice").orderBy("id", "piece", "ids_crc32")))
    placed = ranked.withColumn("at", place("length", "slice", "rank"))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in the sequences."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
