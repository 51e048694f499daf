"""Group documents whose sets of word n-grams are nearly equal, exactly.

Two documents are linked when their Jaccard similarity reaches a percentage.
No pair of documents is compared without a reason:

1. Each set is cut by hash into more parts than two linked sets can have
   differences, so linked sets agree on several whole parts. Each document
   leaves out its most frequent parts, one fewer than it must share with any
   other, so that passages many documents quote don't bring them together.
   Documents that agree on one of the other parts form a group around one.
2. A group keeps a common token set, the tokens that most members have, and for
   each member only its differences from it. Most members link to the one that
   differs least, which takes one comparison each.
3. The others are matched with the group's members in blocks. A block stores
   the union of its members' differences; a document whose own differences
   overlap it too little can't be linked to any of them, and only blocks that
   pass this bound are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import smallest_reachable
from starloom.llm.hashing import WordHashes, mix, sequence_hashes
from starloom.session import new_work_dir, python_batches, session_settings

BLOCK = 1_000  # members of a group that are compared with each other at once
BUCKET_ROWS = 20_000  # rows that a task compares at once
TEXTS_AT_ONCE = 500
MOST_LEFT_OUT = 2**15 - 1  # frequent parts that a document leaves out

# Few documents are in a group. A Bloom filter of their ids, whose size Spark
# bounds, keeps most other texts out of the shuffle.
RUNTIME_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
}


def shingles(text: str | None, size: int, words: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams, or of all its words if
    it has fewer. Only A-Z change case and only ASCII white space splits."""
    return np.unique(sequence_hashes(words.of((text or "").encode("utf-8", "replace").lower().split()), size))


class Parts:
    """Cuts sets into parts so that sets with the given similarity in percent
    agree on at least one whole part, and mostly on more."""

    def __init__(self, percent: int):
        self.percent, self.less, self.more = percent, 100 - percent, 100 + percent
        # Smaller sets than the first bound are linked only if they are equal.
        self.first = next(n for n in range(1, 1000) if self.less * (2 * n + 1) >= self.more)
        self.bounds = [self.first]

    @cache
    def _level(self, level: int) -> tuple[int, np.ndarray]:
        """Most differences between linked sets of a level, and the hashes at
        which its parts begin. Parts can be empty, so there are some spare."""
        differ = 2 * self.less * (self.bounds[level + 1] - 1) // self.more
        parts = differ + 1 + differ // 6 + 2
        return differ, np.array([k * 2**64 // parts for k in range(parts)], np.uint64)

    def of(self, tokens: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """For every level that a set may meet others on, the hashes of its
        parts, and how many more than one of them it shares with any linked set."""
        n = len(tokens)
        if n == 0:
            return [(0, np.zeros(0, np.int64))]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
        if n < self.first:
            return [(0, mix(sums[-1:]).astype(np.int64))]
        largest = 100 * n // self.percent  # set that it can be linked to
        while self.bounds[-1] <= largest:
            self.bounds.append(self.bounds[-1] * 3 // 2 + 1)
        own, last = np.searchsorted(self.bounds, [n, largest], "right") - 1
        found = []
        for level in range(int(own), int(last) + 1):
            differ, begins = self._level(level)
            cuts = np.append(np.searchsorted(tokens, begins), n)
            hashes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + begins + np.uint64(level + 1))
            filled = cuts[1:] > cuts[:-1]
            # A difference changes one part, so the filled parts beyond the
            # number of differences are equal in both sets.
            more = int(filled.sum()) - differ - 1
            found.append((more, hashes[filled].astype(np.int64)) if more >= 0 else (0, hashes.astype(np.int64)))
        return found


def _slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Hashes take more memory than texts, so few texts are hashed at once."""
    return (batch[i : i + TEXTS_AT_ONCE] for i in range(0, len(batch), TEXTS_AT_ONCE))


def _forest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep the connections of a 0/1 matrix, one per node."""
    links, left = [], linked.any(axis=1)
    while left.any():
        root = int(np.argmax(left))
        new, seen = np.array([root]), np.zeros(linked.shape[1], bool)
        while len(new):
            left[new] = False
            links += [(int(rows[root]), int(rows[i])) for i in new if i != root]
            reached = linked[new].any(axis=0) & ~seen
            seen |= reached
            new = np.flatnonzero(linked[:, reached].any(axis=1) & left)
        links += [(int(rows[root]), int(c)) for c in columns[seen]]
    return links


def _open_blocks(asking: pd.DataFrame, members: pd.DataFrame, less: int, more: int) -> list[tuple[int, int]]:
    """Links between documents and the members of one block. Sets are linked if
    ``more`` * differences <= ``less`` * (sum of their sizes)."""
    tokens = np.concatenate([*members["off"], np.zeros(0, np.int64)]).astype(np.int64)
    union, at = np.unique(tokens, return_inverse=True)
    owner = np.repeat(np.arange(len(members)), [len(o) for o in members["off"]])
    sizes, apart = members["n"].to_numpy(), np.array([len(o) for o in members["off"]])
    least = (more * apart - less * sizes).min()
    order = np.argsort(at, kind="stable")
    begins = np.searchsorted(at[order], np.arange(len(union) + 1))
    open_rows, common = [], []
    for i, (off, n) in enumerate(zip(asking["off"], asking["n"], strict=True)):
        off = np.asarray(off, np.int64)
        places = np.searchsorted(union, off)
        inside = places[(places < len(union)) & (np.append(union, 0)[places] == off)]
        # The bound: no member can share more than the union does.
        if more * len(off) - less * n + least <= 2 * more * len(inside):
            shared = [order[begins[p] : begins[p + 1]] for p in inside]
            open_rows.append(i)
            common.append(np.bincount(owner[np.concatenate(shared)], minlength=len(members)) if shared else np.zeros(len(members), np.int64))
    if not open_rows:
        return []
    own = asking.iloc[open_rows]
    differ = np.array([len(o) for o in own["off"]])[:, None] + apart - 2 * np.array(common)
    return _forest(more * differ <= less * (own["n"].to_numpy()[:, None] + sizes), own["doc"].to_numpy(), members["doc"].to_numpy())


def _block_pairs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The unlinked documents of the groups stored at ``path``, and all members
    of their groups, both cut into blocks and repeated for each block of the
    other side. Pairs of blocks are dealt to buckets that a task can hold."""
    left = spark.read.parquet(path).where("not linked").groupBy("group").agg(F.count("*").alias("open"), F.first("total").alias("members"))
    row_blocks, column_blocks = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("open", "members"))
    rows = left.agg(F.sum(F.col("open") * column_blocks + F.col("members") * row_blocks)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("group", "row_block", "column_block"), F.lit(1 + rows // BUCKET_ROWS)).alias("bucket")

    def spread(condition: str, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        members = spark.read.parquet(path).where(condition).join(left, "group")
        block = F.pmod(F.xxhash64("doc"), own_blocks).cast("int")
        return members.select("group", "doc", "n", "off", block.alias(own), F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other)).select("*", bucket)

    return spread("not linked", "row_block", row_blocks, "column_block", column_blocks), spread("true", "column_block", column_blocks, "row_block", row_blocks)


def _links(documents: DataFrame, parts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents that are connected at all.
    documents: doc, text; parts: doc, part and cut (the text and level it
    belongs to, with the number of parts to leave out in its low bits), without
    those of equal texts."""
    spark = documents.sparkSession
    less, more = 100 - percent, 100 + percent
    by_part = Window.partitionBy("part")
    shared = parts.repartition("part").withColumn("group", F.min("doc").over(by_part)).withColumn("last", F.max("doc").over(by_part))
    shared = shared.withColumn("times", F.count("*").over(by_part)).where("group < last")
    # All documents rank parts alike, so the rarest part that two linked ones
    # share has the other shared ones above it, and neither leaves it out.
    place = F.row_number().over(Window.partitionBy("doc", "cut").orderBy(F.desc("times"), "part"))
    kept = shared.withColumn("place", place).where(F.col("place") > F.col("cut").bitwiseAND(MOST_LEFT_OUT))
    met_path = new_work_dir(spark, "met")
    kept.select("group", "doc").distinct().write.parquet(met_path)
    met = spark.read.parquet(met_path)
    # The first document may have left the part out; the next takes its place.
    centres = met.groupBy("group").agg(F.min("doc").alias("centre"), F.max("doc").alias("last")).where("centre < last")
    groups_path = new_work_dir(spark, "groups")
    met.join(centres, "group").select(F.col("centre").alias("group"), "doc").distinct().write.parquet(groups_path)
    grouped = spark.read.parquet(groups_path)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for rows in chain.from_iterable(map(_slices, batches)):
            yield pd.DataFrame({"doc": rows["doc"], "tokens": [shingles(t, size, words).astype(np.int64) for t in rows["text"]]})

    wanted_path = new_work_dir(spark, "wanted")
    grouped.groupBy("doc").agg(F.min("group").alias("group"), F.max("group").alias("last")).write.parquet(wanted_path)

    def tokens_of(condition: str) -> DataFrame:
        wanted = spark.read.parquet(wanted_path).where(condition).select("doc")
        return documents.join(wanted, "doc").mapInPandas(sets, "doc long, tokens array<long>")

    # Always true, but a comparison makes Spark filter the texts before it
    # shuffles them for the join; see RUNTIME_FILTER.
    tokens = tokens_of("group <= doc")
    centre = tokens_of("last = doc").select(F.col("doc").alias("group"), F.col("tokens").alias("centre"))
    members = grouped.join(tokens, "doc").join(centre, "group")
    off = F.concat(F.array_except("tokens", "centre"), F.array_except("centre", "tokens"))
    members_path = new_work_dir(spark, "members")
    with session_settings(spark, RUNTIME_FILTER | python_batches(TEXTS_AT_ONCE)):
        members.select("group", "doc", F.size("tokens").alias("n"), off.alias("off")).write.parquet(members_path)
    members = spark.read.parquet(members_path)

    # Re-centre on what most members have: flip the tokens that most differ in.
    totals = members.groupBy("group").agg(F.count("*").alias("total"))
    members = members.join(totals, "group")
    flips = members.select("group", "total", F.explode("off").alias("token")).groupBy("group", "total", "token").count()
    flips = flips.where("2 * count > total").groupBy("group").agg(F.collect_list("token").alias("flip"))
    members = members.join(flips, "group", "left").withColumn("flip", F.coalesce("flip", F.array().cast("array<long>")))
    off = F.concat(F.array_except("off", "flip"), F.array_except("flip", "off"))
    members = members.select("group", "doc", "n", "total", off.alias("off"))
    key = F.struct((more * F.size("off") - less * F.col("n")).alias("slack"), "doc", "n", "off")
    nearest = members.groupBy("group").agg(F.min(key).alias("near"))
    members = members.join(nearest, "group")
    differ = F.size("off") + F.size("near.off") - 2 * F.size(F.array_intersect("off", "near.off"))
    members = members.withColumn("linked", more * differ <= less * (F.col("n") + F.col("near.n")))
    centred_path = new_work_dir(spark, "centred")
    members.select("group", "doc", "n", "total", "off", F.col("near.doc").alias("near"), "linked").write.parquet(centred_path)
    members = spark.read.parquet(centred_path)
    star = members.where("linked and doc <> near").select(F.col("near").alias("a"), F.col("doc").alias("b"))

    # Two documents of a group that both link to the nearest are connected.
    asking, asked = _block_pairs(spark, centred_path)

    def compare(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        found = []
        keys = ["group", "row_block", "column_block"]
        others = dict(iter(columns.groupby(keys)))
        for key, part in rows.groupby(keys):
            if key in others:
                found += _open_blocks(part, others[key], less, more)
        return pd.DataFrame(found, columns=["a", "b"])

    compared = asking.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInPandas(compare, "a long, b long")
    return star.unionByName(compared)


def near_copies(df: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_shingles and component_id for every row.

    Rows are linked when 100 * shared n-grams >= ``percent`` * all n-grams of
    the two; component_id is the smallest id that links lead to, the row's own
    included. Texts with under ``size`` words count as one n-gram of all their
    words. Null texts and texts without words have none and are linked with
    nothing. Ids must be integers; rows with the same id are one document with
    several texts, and rows with a null id keep a null component.
    """
    spark = df.sparkSession
    source = df.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, parts = WordHashes(), Parts(percent)
        for batch in chain.from_iterable(map(_slices, batches)):
            rows = []
            for doc, same, text in zip(batch["doc"], batch["same"], batch["text"], strict=True):
                tokens = shingles(text, size, words)
                for level, (more, hashes) in enumerate(parts.of(tokens)):
                    cut = (same >> 19 << 4 | level) << 15 | min(more, MOST_LEFT_OUT)
                    rows.append((doc, same, len(tokens), level, cut, hashes))
            yield pd.DataFrame(rows, columns=["doc", "same", "n", "level", "cut", "parts"]).astype({"doc": "Int64"})

    path = new_work_dir(spark, "parts")
    with session_settings(spark, python_batches(TEXTS_AT_ONCE)):
        source.mapInPandas(cut, "doc long, same long, n long, level int, cut long, parts array<long>").write.parquet(path)
    levels = spark.read.parquet(path)
    found = levels.where("level = 0")  # one row for every row of df
    # Equal texts are one document from here on, the one with the smallest id.
    first = found.where("n > 0 and doc is not null").groupBy("same").agg(F.min("doc").alias("first"))
    firsts = levels.join(first.withColumnRenamed("first", "doc"), ["same", "doc"], "left_semi")
    links = _links(source.select("doc", "text"), firsts.select("doc", "cut", F.explode("parts").alias("part")), size, percent)
    copies = found.select("doc", "same").join(first, "same").where("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    component = smallest_reachable(links.unionByName(copies))
    joined = found.select("doc", "n").join(component.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their word triples."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
