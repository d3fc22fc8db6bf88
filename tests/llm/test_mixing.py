"""Mixing, sharding and the whole pipeline over made-up rows."""

from collections import Counter
from math import exp

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillpoint.llm import mixing, sharding


def test_poisson_counts_match_a_plain_inversion(spark):
    uniform = [(i + 0.5) / 1_000 for i in range(1_000)]
    rates = spark.createDataFrame([(str(r), r) for r in (0.01, 0.7, 3.0, 40.0, 1e6)], "source string, rate double")
    drawn = mixing.with_poisson_steps(rates).crossJoin(spark.createDataFrame([(u,) for u in uniform], "u double")).select(
        "rate", "u", mixing.poisson_count(F.col("u")).alias("n")).collect()
    got = {(r["rate"], r["u"]): r["n"] for r in drawn}
    for rate in (0.01, 0.7, 3.0, 40.0):
        for u in uniform:
            k, mass = 0, exp(-rate)
            below = mass
            while below <= u:
                k += 1
                mass *= rate / k
                below += mass
            assert got[rate, u] == k
    many = np.array([got[1e6, u] for u in uniform])
    assert abs(many.mean() - 1e6) < 5 and 950 < many.std() < 1_050


def test_rows_without_ids_reach_their_weights(spark):
    docs = spark.range(3_000).select(
        F.lit(None).cast("bigint").alias("doc_id"), F.lit("same text").alias("text"),
        F.when(F.col("id") < 2_000, "a").alias("source"), F.lit(7).alias("row"), F.lit(8).alias("rate"))
    got = mixing.mix_sources(docs, {"a": 1.0, None: 1.0}).groupBy("source", "row", "rate").count().collect()
    assert all(abs(r["count"] - 1_500) < 200 and (r["row"], r["rate"]) == (7, 8) for r in got) and len(got) == 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_match_a_plain_draw_and_have_no_gaps(spark):
    rows = spark.range(500).select((F.col("id") % 400).alias("k"), F.lit("x").alias("row"), F.lit(1).alias("place"))
    got = sharding.assign_shards(rows, "k", [1.0, 2.0, 0.0, 1.0], slices=8).collect()
    draws = {(r["k"], i): r[f"h{i}"] for i in (0, 1, 3) for r in spark.range(400).select(
        F.col("id").alias("k"), F.xxhash64("id", F.lit(i)).alias(f"h{i}")).collect()}

    def draw(key, shard, weight):
        return -np.log((((draws[key, shard] % 2**64) >> 11) + 0.5) / 2**53) / weight

    for r in got:
        assert r["shard"] == min((draw(r["k"], i, w), i) for i, w in ((0, 1), (1, 2), (3, 1)))[1]
        assert (r["row"], r["place"]) == ("x", 1)
    for shard, n in Counter(r["shard"] for r in got).items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))


def test_copies_stand_apart_in_their_shard(spark):
    docs = spark.range(2_000).select((F.col("id") % 400).alias("doc_id"), F.lit("text").alias("text"))
    rows = corpus_pipeline.shard(spark, docs.orderBy("doc_id"), "").orderBy("shard", "slot").collect()
    beside = sum(a["doc_id"] == b["doc_id"] for a, b in zip(rows, rows[1:]))
    assert len(rows) == 2_000 and beside < 400  # 1,600 if copies followed each other


def test_unwanted_languages_go(spark):
    # Made-up texts in two languages, one of them unwanted.
    parts = {"en": "the house and the garden are near the old town ", "xx": "kala maja oli suur ning vana aed "}
    rows = [(i, parts[lang] * (i % 5 + 1), lang) for i in range(60) for lang in [("en", "xx")[i % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "123", "en")], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert {r["lang"] for r in kept} == {"en"} and len(kept) == 30
