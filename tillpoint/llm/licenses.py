"""Licence scan with a positional index of the rarest words of licence notices.

Each notice is filed under its rarest words by inverse document frequency over the
corpus, with the place of each word in the notice.  In a file, every place of a filed
word says where the notice would start.  The starts that the words of one notice name
are intersected: a short name needs both its filed words to agree, a longer notice two
of three, so one changed word does not hide it.  Where they agree, the notice counts if
its mandatory key phrases stand at their places.

Licences whose names begin alike are told apart: a notice does not count where a longer
one of another licence begins at the same word, as in "Creative Commons Attribution"
and "Creative Commons Attribution-ShareAlike".
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import lower_ascii, read_documents

#: The phrases whose places are counted, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """A licence's name, or the wording of its notice with the key phrases that must stand
    in it as they are.  Without key phrases the whole text must."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
           ("permission is hereby granted free of charge",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", ("permission to use copy modify", "with or without fee")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
    Notice("apache-1", "apache license version 1"),
    Notice("apache-1", "apache software license version 1"),
    Notice("gpl", "gnu general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("lgpl", "gnu library general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("epl", "eclipse public license"),
    Notice("bsl-1", "boost software license version 1"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-sa", "creative commons attribution share alike"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
    Notice("cc-by-nd", "creative commons attribution noderivs"),
    Notice("cc-by-nd", "creative commons attribution no derivatives"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nc", "creative commons attribution non commercial"),
    Notice("cc-by-nc-sa", "creative commons attribution noncommercial sharealike"),
    Notice("cc-by-nc-sa", "creative commons attribution non commercial share alike"),
    Notice("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives"),
    Notice("cc-by-nc-nd", "creative commons attribution noncommercial noderivs"),
    Notice("cc-by-nc-nd", "creative commons attribution non commercial no derivatives"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "cc by 3 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nc-sa", "cc by nc sa"),
    Notice("cc-by-nc-nd", "cc by nc nd"),
)
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ADDED = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def document_counts(words: DataFrame, known: list[str]) -> dict[str, int]:
    """Documents that hold each of the ``known`` words, over all rows of ``words``."""
    held = F.array_intersect(F.col("words"), _texts(known))
    counts = words.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in counts}


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _key_places(notice: Notice) -> list[tuple[int, list[str]]]:
    """Where each key phrase begins in the notice, and its words."""
    words = notice.text.split()
    found = []
    for key in map(str.split, notice.keys or (notice.text,)):
        starts = [i for i in range(len(words)) if words[i:i + len(key)] == key]
        if not starts:
            raise ValueError(f"not in the notice: {' '.join(key)}")
        found.append((starts[0], key))
    return found


def filed_words(notice: Notice, counts: dict[str, int]) -> list[str]:
    """The notice's rarest words: two of a short name, three of a longer text."""
    words = notice.text.split()
    rarest = sorted(set(words), key=lambda w: (counts[w], -len(w), w))[:3 if len(words) > 8 else 2]
    return rarest if len(rarest) > 1 else rarest * 2


def index_entry(notice: Notice, base: bool, counts: dict[str, int], others: tuple[Notice, ...]) -> Column:
    """What the index holds of a notice: its filed words and key phrases with their
    places, its words, and the longer notices of other licences that begin like it."""
    words = notice.text.split()
    longer = [] if base else [o.text.split() for o in others if o.label != notice.label
                              and len(o.text) > len(notice.text) and o.text.split()[:len(words)] == words]
    return F.struct(
        F.lit(notice.label).alias("label"), F.lit(base).alias("base"), _texts(words).alias("words"),
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(words.index(w)).alias("at"))
                  for w in filed_words(notice, counts)]).alias("filed"),
        F.array(*[F.struct(F.lit(at).alias("at"), _texts(key).alias("words")) for at, key in _key_places(notice)])
        .alias("keys"),
        F.array(*map(_texts, longer)).cast("array<array<string>>").alias("longer"))


def agreed_starts(notice: Column, places: Column) -> Column:
    """The starts that at least two filed words of the notice name."""
    named = F.transform(notice["filed"], lambda f: F.transform(
        F.filter(places, lambda p: p["word"] == f["word"]), lambda p: p["at"] - f["at"]))

    def both(i: int, j: int) -> Column:
        return F.coalesce(F.array_intersect(F.get(named, F.lit(i)), F.get(named, F.lit(j))), F.array().cast("array<int>"))

    return F.array_union(F.array_union(both(0, 1), both(0, 2)), both(1, 2))


def _stands(words: Column, phrase: Column, start: Column) -> Column:
    return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(phrase)) == phrase)


def _likeness(words: Column, notice: Column, start: Column) -> Column:
    """The share of the notice's words that stand at their places."""
    there = F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(notice["words"]))
    same = F.filter(F.zip_with(there, notice["words"], lambda a, b: a.eqNullSafe(b)), lambda equal: equal)
    return F.size(same) / F.size(notice["words"])


def scan_licenses(documents: DataFrame, base: dict[str, str] = BASE_PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add to every document n_words, n_base (places of base phrases), first_word and
    last_word (their smallest and largest start, from 0; null without any), base_labels,
    labels (with those of ``notices``; both distinct, sorted, comma-joined) and score (the
    best share of a found notice's words that stand at their places; 0 without any).

    Null and empty texts have no words and no labels; a notice whose beginning is cut off
    is not found.  Repeated rows and other columns stay; columns of these names are
    replaced."""
    filed = [(Notice(label, phrase), True) for phrase, label in base.items()] + [(n, False) for n in notices]
    known = sorted({w for notice, _ in filed for w in notice.text.split()})
    counts = document_counts(documents.select(words_of(F.col("text")).alias("words")), known)
    entries = F.array(*[index_entry(n, is_base, counts, notices) for n, is_base in filed])
    rare = sorted({w for n, _ in filed for w in filed_words(n, counts)})

    def found_in(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(
            w.isin(rare), F.struct(w.alias("word"), i.alias("at")))), lambda p: p.isNotNull())
        return F.flatten(F.transform(F.array(places), lambda p: F.when(
            F.size(p) > 0, F.flatten(F.transform(entries, lambda notice: verified(words, notice, p))))))

    def verified(words: Column, notice: Column, places: Column) -> Column:
        """struct(at, label, base, likeness) of every place where the notice stands."""
        starts = F.filter(agreed_starts(notice, places), lambda start: F.forall(
            notice["keys"], lambda key: _stands(words, key["words"], start + key["at"])) & ~F.exists(
            notice["longer"], lambda other: _stands(words, other, start)))
        return F.transform(starts, lambda start: F.struct(
            start.cast("bigint").alias("at"), notice["label"].alias("label"), notice["base"].alias("base"),
            _likeness(words, notice, start).alias("likeness")))

    # One-element arrays keep each step's value, so that later steps don't compute it anew.
    row = F.transform(F.transform(F.array(words_of(F.col("text"))), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), found_in(words).alias("found"))), _summary)
    names = [F.col(f"`{c}`") for c in documents.columns if c not in ADDED]
    return documents.select(*names, F.inline(row))


def _summary(scan: Column) -> Column:
    found = F.coalesce(scan["found"], F.array().cast("array<struct<at:bigint,label:string,base:boolean,likeness:double>>"))
    base = F.filter(found, lambda x: x["base"])

    def labels(of: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))))

    starts = F.transform(base, lambda x: x["at"])
    return F.struct(
        scan["n_words"].alias("n_words"), F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["likeness"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_documents(spark, source_dir).select("doc_id", "text")).drop("text")
