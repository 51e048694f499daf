"""Remove long byte strings that occur more than once anywhere in the corpus.

As in induced suffix sorting, only sampled suffixes are sorted and the others
follow from them. A suffix is sampled where a short hash is smallest among its
neighbours, so equal strings always have their samples at equal places. Every
``LENGTH``-byte string starts at most ``WINDOW`` bytes before a sample and
contains the ``CORE`` bytes after it. Hence:

1. Samples are sorted by their core. One with a core of its own settles all
   strings around it: they are unique.
2. If another sample agrees on the whole stretch of strings it stands for, all
   of them are repeated.
3. For the few that are left, at the edges of copies, the strings themselves
   are compared, one by one, within samples of equal core.

Spark sorts and counts on disk, so no table has to fit in memory, and a group
of copies is never gathered: it is only counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import mix
from starloom.session import new_work_dir, python_batches, session_settings

LENGTH = 200  # bytes of a string that may occur only once
WINDOW = 64  # starts that can share a sample; their flags fit one long
CORE = LENGTH - WINDOW + 1
SEED_BYTES = 16  # bytes whose hash chooses the samples
TEXTS_AT_ONCE = 2_000
CHUNK = 1 << 20  # bytes of a long text that are hashed at once

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))


_POWERS = _Powers()


def samples(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first start, last start, sample, core hash, stretch hash) for each
    sample of a text: between them, the stretches cover all starts of
    ``LENGTH``-byte strings once."""
    parts = [_chunk_samples(text[a : a + CHUNK + LENGTH - 1], a) for a in range(0, max(0, len(text) - LENGTH + 1), CHUNK)]
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 5


def _chunk_samples(text: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
    _POWERS.reach(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_RANDOM[text] * _POWERS.up[: len(text)], out=sums[1:])

    def hashes(start, end) -> np.ndarray:
        return mix((sums[end] - sums[start]) * _POWERS.down[start])

    n = len(text) - SEED_BYTES + 1
    seeds = mix((sums[SEED_BYTES:] - sums[:n]) * _POWERS.down[:n])
    # Smallest seed among the next WINDOW, with its distance in the low bits.
    low = (seeds >> np.uint64(32)).astype(np.uint32) & np.uint32(~(WINDOW - 1) & 0xFFFFFFFF)
    step = 1
    while step < WINDOW:
        low = np.minimum(low[:-step], low[step:] + np.uint32(step))
        step *= 2
    starts = np.arange(len(text) - LENGTH + 1)
    sample = starts + (low[: len(starts)] & np.uint32(WINDOW - 1))
    first = np.flatnonzero(np.diff(sample, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    sample = sample[first]
    shape = ((sample - first) * WINDOW + last - first).astype(np.uint64)
    stretch = mix(hashes(first, last + LENGTH) + shape)
    return first + at, last + at, sample + at, hashes(sample, sample + CORE).astype(np.int64), stretch.astype(np.int64)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def repeated_starts(texts: DataFrame) -> DataFrame:
    """For texts (row, text), the starts of strings that occur elsewhere too:
    row, first, and bits, where bit i says that the string at first + i does."""
    spark = texts.sparkSession

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in (batch[i : i + TEXTS_AT_ONCE] for i in range(0, len(batch), TEXTS_AT_ONCE)):
                parts = [samples(_bytes(text)) for text in texts["text"]]
                first, last, at, core, stretch = (np.concatenate(p) for p in zip(*parts, strict=True))
                row = np.repeat(texts["row"].to_numpy(np.int64), [len(p[0]) for p in parts])
                # Of equal stretches here, one goes on for all, as two; the
                # others are known to be repeated and no longer need their core.
                order = np.lexsort((stretch, core))
                same = (core[order][1:] == core[order][:-1]) & (stretch[order][1:] == stretch[order][:-1])
                times = np.ones(len(order), np.int32)
                times[order[:-1][same]] = 2
                times[order[1:][same]] = 0
                place = (first * WINDOW + at - first) * WINDOW + last - first
                yield pd.DataFrame({"core": np.where(times, core, row), "stretch": np.where(times, stretch, 0), "row": row, "place": place, "times": times})

    found = texts.mapInPandas(sample, "core long, stretch long, row long, place long, times int").repartition("core")
    same_core, same_stretch = Window.partitionBy("core"), Window.partitionBy("core", "stretch")
    shared = found.withColumn("n", F.sum("times").over(same_core)).where("n > 1 or times = 0")
    shared = shared.withColumn("copies", F.sum("times").over(same_stretch)).withColumn("copy", F.row_number().over(same_stretch.orderBy("row", "place")))
    shared = shared.withColumn("settled", F.expr("copies > 1 or times = 0")).withColumn("compare", (F.min("copies").over(same_core) == 1) & F.expr("copy = 1 and times > 0"))
    path = new_work_dir(spark, "shared-samples")
    with session_settings(spark, python_batches(TEXTS_AT_ONCE)):
        shared.select("core", "row", "place", "settled", "compare").write.parquet(path)
    shared = spark.read.parquet(path)

    all_starts = F.expr(f"shiftrightunsigned(-1L, {WINDOW - 1} - cast(place % {WINDOW} as int))")
    settled = shared.where("settled").select("row", F.expr(f"place div {WINDOW * WINDOW}").alias("first"), all_starts.alias("bits"))

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, wanted in zip(batch["row"], batch["text"], batch["wanted"], strict=True):
                data = _bytes(text).tobytes()
                rows = []
                for w in wanted:
                    start, back, more = w["place"] // WINDOW**2, w["place"] // WINDOW % WINDOW, w["place"] % WINDOW
                    at = start + back
                    rows.append((w["core"], row, start, back, more, w["settled"], data[start:at] + data[at + CORE : start + more + LENGTH]))
                yield pd.DataFrame(rows, columns=["core", "row", "first", "back", "more", "settled", "around"])

    wanted = shared.where("compare").groupBy("row").agg(F.collect_list(F.struct("core", "place", "settled")).alias("wanted"))
    around = texts.join(wanted, "row").mapInPandas(surroundings, "core long, row long, first long, back int, more int, settled boolean, around binary").repartition("core")
    # Without the core that all share, a string is LENGTH - CORE bytes.
    each = around.select("core", "row", "first", "back", "settled", "around", F.explode(F.sequence(F.lit(0), "more")).alias("i"))
    each = each.select("core", "row", "first", "settled", "i", F.xxhash64(F.col("back") - F.col("i"), F.substring("around", F.col("i") + 1, F.lit(LENGTH - CORE))).alias("string"))
    each = each.withColumn("n", F.count("*").over(Window.partitionBy("core", "string"))).where("n > 1 and not settled")
    compared = each.groupBy("core", "row", "first").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("bits")).select("row", "first", "bits")
    path = new_work_dir(spark, "compared-strings")
    with session_settings(spark, python_batches(TEXTS_AT_ONCE)):
        compared.write.parquet(path)
    return settled.unionByName(spark.read.parquet(path))


def _covered(size: int, first: list[int] | None, bits: list[int] | None) -> np.ndarray:
    """Which bytes of a text lie in a repeated string."""
    if not first:
        return np.zeros(size, bool)
    first, bits = np.array(first, np.int64), np.array(bits, np.int64).view(np.uint64)
    k, i = np.nonzero(bits[:, None] >> np.arange(WINDOW, dtype=np.uint64) & np.uint64(1))
    change = np.bincount(first[k] + i, minlength=size + 1) - np.bincount(first[k] + i + LENGTH, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def remove_repeated(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``LENGTH``-byte string which also starts
    anywhere else, in the same text or another.

    Returns all columns of ``df`` with what is left of the text, and a column
    ``repeats`` (n_bytes, n_removed, n_spans: maximal removed runs, and
    kept_sha256 of the remaining bytes). A character that is cut through goes
    from the text, though its bytes count as kept. Null texts become empty.
    Every row yields one row and counts as a text of its own, repeated rows and
    rows with repeated or null ids included. A column ``repeats`` of ``df`` is
    replaced.
    """
    source = df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    ids = df.agg(F.count("*"), F.count(id_col), F.count_distinct(id_col)).first()
    whole_numbers = df.schema[id_col].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint")
    row = F.col(id_col).cast("long") if whole_numbers and len(set(ids)) == 1 else F.xxhash64(id_col, text_col)
    texts = source.select(row.alias("row"), F.col(text_col).alias("text"))
    starts = repeated_starts(texts).groupBy(F.col("row").alias("row key")).agg(F.collect_list(F.struct("first", "bits")).alias("row starts"))

    # Without Arrow, Spark passes 100 texts at a time instead of 10,000, which
    # would take much memory in the executor and its Python worker.
    @F.udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string", useArrow=False)
    def cut(text: str, first: list[int] | None, bits: list[int] | None) -> tuple:
        data = _bytes(text)
        out = _covered(len(data), first, bits)
        kept = data[~out].tobytes()
        spans = int((out[1:] & ~out[:-1]).sum() + out[:1].sum())
        return kept.decode("utf-8", "ignore"), len(data), int(out.sum()), spans, hashlib.sha256(kept).hexdigest()

    # Names with a space, so that no column of df clashes with them.
    cleaned = source.withColumn("row key", row).join(starts, "row key", "left").withColumn("repeats", cut(text_col, "row starts.first", "row starts.bits"))
    kept = [F.col("repeats.text").alias(c) if c == text_col else F.col(c) for c in df.columns if c != "repeats"]
    return cleaned.select(*kept, F.col("repeats").dropFields("text").alias("repeats"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without its repeated passages."""
    return remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "repeats.*")
