"""Column helpers against plain Python on many generated values."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from talentgrid.functions.expressions import (decimal_text_to_double, round_half_even,
                                              strip_unicode, unit_hash)


def test_round_half_even_matches_numpy(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1000, 1000) for _ in range(3000)]
    values += [k / 20 for k in range(-200, 201)] + [k / 200 for k in range(-300, 301)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_half_even("x", 1).alias("a"), round_half_even("x", 2).alias("b")) \
        .collect()
    for v, r in zip(values, got):
        assert r.a == float(np.round(v, 1)) + 0.0
        assert r.b == float(np.round(v, 2)) + 0.0


def test_strip_matches_python(spark):
    # Made-up strings for the test: mixes of text and every kind of space.
    pieces = ["a", "B", " ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0",
              "\u2003", "\u3000", "\u200b", "\ufeff", "\u202f", "\u1680", "x y", "\u0915"]
    rng = random.Random(2)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8)))
             for _ in range(2000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_unicode("t").alias("s")).collect()]
    assert got == [None if t is None else t.strip() for t in texts]


def test_decimal_text_matches_pattern(spark):
    rng = random.Random(3)
    alphabet = list("0123456789") * 3 + [".", "-", "+", "e", "E", ",", "%", " ", "a"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7)))
             for _ in range(3000)]
    pattern = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_text_to_double("t").alias("v")).collect()]
    for t, v in zip(texts, got):
        if pattern.fullmatch(t):
            want = float(t)
            assert v == want or (v is None and not np.isfinite(want)), t
        else:
            assert v is None, t


def test_unit_hash_is_uniform_and_seeded(spark):
    df = spark.range(0, 50000).withColumnRenamed("id", "k")
    stats = df.select(unit_hash("k", 42).alias("u")).agg(
        F.min("u"), F.max("u"), F.avg("u"), F.avg((F.col("u") < 0.2).cast("double"))).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.01 and abs(stats[3] - 0.2) < 0.01
    a = df.select(unit_hash("k", 1).alias("u")).limit(5).collect()
    b = df.select(unit_hash("k", 2).alias("u")).limit(5).collect()
    assert a != b
