"""Random fields written with double-quote quoting and parsed back by Spark
come back exactly, for every delimiter the datasets use."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.sources.landing import split_fields, unquote_field

ALPHABET = ['a', 'Z', '7', ' ', '-', '"', ',', ';', '|', '\t', 'ø', 'é']


def encode(fields: list[str], delimiter: str) -> str:
    out = []
    for f in fields:
        if any(c in f for c in (delimiter, '"')) or f == "":
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return delimiter.join(out)


def test_encoded_fields_round_trip(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for i in range(3000):
        delimiter = rng.choice([",", ";", "|", "\t"])
        fields = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(1, 12))]
        rows.append((i, delimiter, encode(fields, delimiter)))
        expected[i] = [f if f != "" else None for f in fields]
    df = spark.createDataFrame(rows, "i int, delimiter string, line string")
    fields = split_fields(F.col("line"), F.col("delimiter"), [",", ";", "|", "\t"])
    parsed = df.select("i", F.transform(fields, unquote_field).alias("values"))
    got = {r["i"]: list(r["values"]) for r in parsed.collect()}
    assert got == expected


def test_stray_quotes_and_very_many_quotes(spark):
    """A quote inside a plain field is ordinary, and long runs of quotes in a
    field neither fail nor split it."""
    many = '"' + '""' * 10_000 + '"'
    df = spark.createDataFrame([('a,b"c,d',), (f"x,{many},y",), ('"a,b",c',)], "line string").coalesce(1)
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.lit(","), [","])).collect()]
    assert got == [["a", 'b"c', "d"], ["x", many, "y"], ['"a,b"', "c"]]
