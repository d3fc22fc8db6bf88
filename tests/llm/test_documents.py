"""Training-data operators against plain Python over small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import log10

import pytest
import xxhash
from pyspark.sql import functions as F

from tillpoint.llm import (decontamination, language, language_model, licenses, mixing, quality, sharding, simhash,
                           url_filter, version_sketch)

DOCS = "doc_id bigint, text string, lang string, source string"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
# Made-up texts: null, empty, blank, copies, near copies, non-ASCII and one very long one.
TEXTS = [None, "", "  \n", "A b", "The quick brown fox jumps over the lazy dog " * 4, LONG, LONG + " end",
         "The quick brown fox jumps over the lazy dog " * 4, "Élan ÉLAN été 中文 🙂", "### ... !!", "one\ntwo\nthree"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


LETTERS, PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", r"[^\x20\x09-\x0D]+"


def test_simhash_matches_plain_votes_and_links(docs, none):
    prints = []
    for text in TEXTS:
        w = words(text, PLAIN)
        shingles = [w[i:i + 3] for i in range(len(w) - 2)] or ([w] if w else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in group:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(prints))] == prints
    assert [got[i]["component_id"] for i in range(len(prints))] == group
    assert simhash.near_duplicates(none).count() == 0


def test_chains_of_close_fingerprints_connect_over_tiles(spark):
    values = [(1 << i) - 1 for i in range(0, 63, 3)] + [0x5555 << 40]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    labels = {r["node"]: r["label"] for r in simhash.connect(simhash.close_pairs(prints, 3, file_rows=2)).collect()}
    assert len({labels[v] for v in values[:-1]}) == 1 and values[-1] not in labels


def test_decontamination_matches_a_plain_search(spark, docs, none):
    items = spark.createDataFrame(
        [(1, "quick brown fox jumps over the lazy dog the quick brown"), (2, "lazy dog"), (3, None), (4, "!!"),
         (10, "word5 word6 word7 word8 word9 word10 word11 word12 word13 word14 word15"), (2, "ÉTÉ"), (None, "three")],
        "item_id bigint, text string")
    want = []
    for text in TEXTS:
        w, hit, found = words(text, LETTERS), set(), set()
        for item, own in items.collect():
            p = words(own, LETTERS)
            for k in range(max(1, len(p) - 9) if p else 0):
                part = p[k:k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found |= {str(item)} - {"None"}
        want.append((len(w), len(hit), sorted(found)))
    for block in (decontamination.ITEM_BYTES, 60):  # the second cuts the items into blocks
        got = {r["doc_id"]: r for r in decontamination.find_items(docs, items, block_bytes=block).collect()}
        assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) for i in range(len(TEXTS))] == want
    assert decontamination.find_items(none, items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "alpha beta so gamma delta"), (2, "alpha beta so much more gamma delta")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id bigint, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in decontamination.find_items(docs, items).collect()}
    assert got == {1: ([], ["7"]), 2: ([], [])}


def test_shards_are_stable_weighted_and_without_gaps(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    got = sharding.assign_shards(rows, "doc_id", [1.0, 3.0, 0.0], slices=7)
    slots = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == {0, 1} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(len(slots[0]) / 20_000 - 0.25) < 0.02
    moved = rows.select(sharding.shard_of(F.col("doc_id"), [1.0] * 5).alias("a"),
                        sharding.shard_of(F.col("doc_id"), [1.0] * 6).alias("b")).where("a != b")
    assert moved.where("b != 5").count() == 0 and 2_500 < moved.count() < 4_200
    assert sharding.assign_shards(rows.limit(0), "doc_id", [1.0]).count() == 0


def test_mixing_reaches_target_weights_and_repeats_itself(spark, docs, none):
    rows = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"))
    got = mixing.mix_sources(rows, {"small": 1.0, "large": 1.0})
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"} and all(abs(n / 15_000 - 1) < 0.05 for n in counts.values())
    again = mixing.mix_sources(rows.repartition(3), {"small": 1.0, "large": 1.0})
    assert got.exceptAll(again).count() == 0
    assert mixing.mix_sources(none).count() == 0 and set(mixing.mix_sources(docs).columns) > set(docs.columns)


def test_language_of_held_out_texts(spark, small_dir, docs, none):
    found = language.document_languages(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, docs).collect()}
    assert [i for i, p in got.items() if p == "und"] == [0, 1, 2, 9]
    assert language.identify(docs, none).where("lang_pred != 'und'").count() == 0
    assert language.identify(none, docs).count() == 0


def test_language_model_base_score_and_gain(spark, small_dir, docs, none):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    tokens = {r["doc_id"]: [*words(r["text"], PLAIN), "\n"] for r in rows}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total, unit = sum(counts.values()), log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    got = language_model.document_likelihoods(spark, small_dir).collect()
    for r in got:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert r["n_known"] == sum(w in counts for w in own)
        assert r["base_score"] == pytest.approx(sum(log10(counts[w] + 0.1) - unit for w in own))
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_texts(docs, docs).where("score < 0 and n_tokens > 0").count() == len(TEXTS)
    assert language_model.score_texts(docs, none).where("n_known > 0").count() == 0
    assert language_model.score_texts(none, docs).count() == 0


def test_language_model_learns_from_every_document(spark):
    text = "left right " * 20_000
    scores = []
    for doc_id in range(3, 7):  # of both rounds
        own = spark.createDataFrame([(doc_id, text)], "doc_id bigint, text string")
        row = language_model.score_texts(own, own).first()
        assert row["score"] > 0.9 * row["base_score"]
        scores.append(row["score"])
    assert scores == pytest.approx([scores[0]] * 4, rel=1e-6)


def test_language_model_probabilities_sum_to_one():
    import numpy as np

    known = language_model.Vocabulary([b"a", b"b", language_model.END], np.array([3, 2, 1]), 6, 3,
                                      np.zeros(language_model.FILES), np.zeros(language_model.FILES))
    network = language_model.Network.start(known)
    codes = np.arange(language_model.CLASSES * language_model.WIDTH + language_model.FILES)
    states = np.tile(np.linspace(-1, 1, language_model.STATE, dtype=np.float32), (len(codes), 1))
    assert np.exp(network.outputs(states, codes).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_quality_of_held_out_texts(spark, small_dir, docs, none):
    found = quality.document_quality(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("held_out and quality is not null")
    assert found.where("predicted = quality").count() >= 0.9 * found.count()
    empty = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r["score"] for r in quality.score_quality(docs, empty).collect()} == {0.5}
    assert quality.score_quality(none, empty).count() == 0


def test_license_places(spark, docs, none):
    rows = spark.createDataFrame([
        (1, "Released under the MIT License. UNDER THE MIT-LICENSE"), (2, "under the mit licenses"), (3, None), (4, ""),
        (5, "cc by nc, Apache License, Version 2.0"), (6, "GNU General Public License"), (7, "nc by cc by nc")],
        "doc_id bigint, text string")
    got = {r["doc_id"]: tuple(r)[2:8] for r in licenses.scan_licenses(rows).collect()}
    assert got[1] == (9, 2, 1, 5, "mit", "mit")
    assert got[2] == (4, 0, None, None, "", "") and got[3] == got[4] == (0, 0, None, None, "", "")
    assert got[5] == (8, 2, 0, 3, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert got[6][1:] == (0, None, None, "", "gpl") and got[7] == (5, 1, 2, 2, "cc-by-nc", "cc-by-nc")
    assert licenses.scan_licenses(none).count() == 0 and licenses.scan_licenses(docs).count() == len(TEXTS)


def test_licenses_with_similar_names_are_told_apart(spark):
    texts = {
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "Creative Commons Attribution 4.0": "cc-by",
        "creative commons attribution non-commercial, Creative Commons Attribution": "cc-by,cc-by-nc",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
        "Apache License, Version 1.1": "apache-1", "CC BY-SA 4.0": "cc-by-sa", "Sent cc by mail": "",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "GNU Lesser General Public License": "lgpl"}
    rows = spark.createDataFrame(list(texts.items()), "text string, wanted string")
    assert {r["text"]: r["labels"] for r in licenses.scan_licenses(rows).collect()} == texts


def test_license_texts_with_changes(spark):
    # Notices made up for the test from the usual wording: whole, with one word changed, without the key phrase, cut.
    mit = ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
           "documentation files (the \"Software\"), to deal\n# in the Software without restriction")
    rows = spark.createDataFrame([
        (1, mit, "a"), (2, mit.replace("documentation", "manual"), "b"), (3, mit.replace("free of", "at a"), "c"),
        (4, mit[60:], "d"), (5, "x " * 50_000 + mit, None)], "doc_id bigint, text string, `_row` string")
    got = {r["doc_id"]: (r["labels"], r["score"], r["_row"]) for r in licenses.scan_licenses(rows).collect()}
    assert got[1] == ("mit", 1.0, "a") and got[5] == ("mit", 1.0, None)
    assert got[2][0] == "mit" and 0.9 < got[2][1] < 1 and got[3] == ("", 0.0, "c") and got[4] == ("", 0.0, "d")


def test_license_phrases_match_a_plain_search(spark):
    # Made up: the words of the phrases in random order, so that many phrases overlap or nearly stand.
    draw = random.Random(5)
    pool = "under the mit license apache version 2 cc by nc sa creative commons attribution".split()
    texts = [" ".join(draw.choices(pool[a:a + 5], k=60)) for a in range(10) for _ in range(8)]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for r in got:
        words = texts[r["doc_id"]].split()
        places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        assert (r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places})))
    assert sum(r["n_base"] for r in got) > 10


def test_url_rules_and_models(spark):
    urls = ["https://a.example.net/en/1", "http://example.NET/de/2", "https://b.example.com/de/x?y=/en/", "http://c.org/fr/#a",
            "http://c.org/en/9", None, "", "no scheme", "http://net", "http://notexample.net.org/fr"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id bigint, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(urls))] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/2", "net/"),
        ("b.example.com", "/de/x", "example.com/de/"), ("c.org", "/fr/", "org/fr/"), ("c.org", "/en/9", None),
        ("", "", None), ("", "", None), ("", "", None), ("net", "", None), ("notexample.net.org", "/fr", None)]
    assert [got[i]["verdict"] for i in range(5)] == ["allow", "block", "block", "allow", "allow"]
    assert url_filter.judge_urls(pages).count() == len(urls) + 1
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_paths_keep_line_breaks(spark):
    # Made-up malformed URLs.
    urls = spark.createDataFrame([("http://example.com/de/a\nb",), ("http://example.com/de/\n",)], "url string")
    host, path = url_filter.url_parts(F.col("url"))
    assert [tuple(r) for r in urls.select(host, path).collect()] == [
        ("example.com", "/de/a\nb"), ("example.com", "/de/\n")]


def test_version_sketches_recover_the_difference(spark):
    rows = spark.range(40).select(F.transform(F.sequence(F.lit(0), F.col("id") * 20), lambda i: F.xxhash64(i)).alias("a"),
                                  F.transform(F.sequence(F.lit(5), F.lit(300)), lambda i: F.xxhash64(i)).alias("b"))
    got = rows.select("a", "b", F.array_sort(version_sketch.differing_digests(F.col("a"), F.col("b"))).alias("apart"))
    for r in got.collect():
        assert r["apart"] == sorted(set(r["a"]) ^ set(r["b"]))


def test_edited_versions(spark, tmp_path, docs, none):
    docs.repartition(2).write.parquet(str(tmp_path / "some/documents.parquet"))
    got = {r["doc_id"]: r for r in version_sketch.compare_versions(spark, str(tmp_path / "some")).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        edited = text[:len(text) - len(text) // 2] + texts[(i + 1) % len(texts)][:len(text) // 2]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(text) and 0 <= got[i]["near_edited"] <= 1
    assert got[4]["fingerprint"] == got[7]["fingerprint"] and got[5]["near_next"] > 0.9
    none.write.parquet(str(tmp_path / "none/documents.parquet"))
    assert version_sketch.compare_versions(spark, str(tmp_path / "none")).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    import corpus_pipeline

    first, second, third, fourth = (" ".join(f"{w}{i}" for i in range(40)) for w in ("ash", "birch", "cedar", "elm"))
    rows = [(None, first), (None, second), (5, third), (5, fourth), (7, third), (None, fourth), (5, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, first), (None, second), (5, third), (5, fourth)])


def test_pipeline_stages_keep_document_columns(spark, small_dir, none):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, small_dir).columns == none.columns, name
    kept = corpus_pipeline.run(spark, small_dir)
    assert kept.count() > 0 and kept.groupBy("shard", "slot").count().where("count > 1").count() == 0
