"""Repeated passages, periodic runs and manifests against plain Python over made-up rows."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tillpoint.llm import manifest, periodic_runs, repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passages(rows, size):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        found = words(text)
        keep = [True] * len(found)
        for i in range(len(found) - size + 1):
            window = tuple(found[i:i + size])
            if window in seen:
                keep[i:i + size] = [False] * size
            seen.add(window)
        out[doc] = (len(found), keep.count(False), " ".join(w for w, k in zip(found, keep) if k))
    return out


def test_later_copies_of_passages_go(spark):
    random.seed(4)
    pool = [[str(random.randrange(60)) for _ in range(random.randrange(5, 70))] for _ in range(9)]
    # Made-up texts: null, empty, blank, repeating, one very long word list and mixed passages.
    long = " ".join(map(str, range(9_000)))
    rows = [(None, None), (-1, ""), (-2, " \n "), (-3, "a " * 50), (99, "a " * 30), (98, long), (97, "é 中 " + long)]
    for doc in range(60):
        text = []
        for _ in range(random.randrange(1, 6)):
            part, cut = random.choice(pool), random.randrange(30)
            text += part[cut:] if random.random() < 0.6 else part
            text += [str(random.randrange(10**9)) for _ in range(random.randrange(9))]
        rows.append((doc, random.choice([" ", "\n", "\t "]).join(text)))
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id bigint, text string, seeds string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == passages(rows, 20)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    text, other = " ".join(map(str, range(40))), " ".join(map(str, range(10, 50)))
    rows = [(1, text), (1, text), (2, text), (None, other), (None, "x " + other)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((str(r["doc_id"]), r["n_removed"]) for r in repeated_passages.remove_repeated_passages(docs).collect())
    # One of the two rows without an id comes first, whichever its text's hash says.
    assert got == [("1", 30), ("1", 30), ("2", 40), ("None", 0), ("None", 40)]


def every_run(text, least, repeats):
    found = {}
    for period in range(1, len(text) // repeats + 1):
        start = 0
        while start < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_all_found():
    random.seed(5)
    for _ in range(1_500):
        text = [random.randrange(random.choice([1, 2, 3, 5])) for _ in range(random.randrange(1, 90))]
        if random.random() < 0.5:
            start, period = random.randrange(len(text)), random.randrange(1, 12)
            text = [text[i if i < start else start + (i - start) % period] for i in range(len(text))]
            text[random.randrange(len(text))] = 9
        least, repeats = random.choice([(24, 3), (6, 3), (3, 3), (8, 4), (12, 3)])
        assert periodic_runs.runs(np.array(text), least, repeats) == every_run(text, least, repeats)


def test_runs_of_documents(spark):
    # Made-up texts; a run may overlap another one.
    texts = [None, "", " \n", "a " * 23, "A a " * 12 + "end", "x " + "one two three " * 9 + "one\ttwo", "b " * 30 + "c b " * 15,
             " ".join(str(i % 3_000) for i in range(10_000)), "same line here\n" * 2]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = periodic_runs.find_periodic_runs(docs)
    summary = {r["doc_id"]: r for r in periodic_runs.summarize_runs(found).collect()}
    for row in found.collect():
        text = words(texts[row["doc_id"]])
        runs = every_run(text, 24, 3) if len(text) < 5_000 else [(0, 10_000, 3_000)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        collapsed = " ".join(w for i, w in enumerate(text) if i not in gone)
        assert ([tuple(r) for r in row["runs"]], row["n_words"], row["collapsed"]) == (runs, len(text), collapsed)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(summary[row["doc_id"]])[1:] == (
            len(runs), *best, best[1] and 1000 * best[1] // best[2], sha256(lines.encode()).hexdigest(),
            sha256(collapsed.encode()).hexdigest())
    assert periodic_runs.summarize_runs(periodic_runs.find_periodic_runs(docs.limit(0))).count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """(root, siblings of each leaf on its way up, as (is left, digest) or None)"""
    paths, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        pairs = [leaves[i:i + 2] for i in range(0, len(leaves), 2)]
        for i, own in enumerate(members):
            pair = pairs[i // 2]
            for leaf in own:
                paths[leaf].append((i % 2 == 1, pair[1 - i % 2]) if len(pair) == 2 else None)
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
        leaves = [digest(*pair) for pair in pairs]
    return leaves[0], paths


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_matches_a_plain_tree(spark, height):
    def leaf(*values):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    # Made-up records; every seventh one arrives with another size.
    rows = [(i, None if i == 50 else "é" if i < 3 else "en" if i % 3 else "de", None if i % 11 == 0 else 3 * i,
             None if i % 5 == 0 else "é" * (i % 4)) for i in range(1, 100)]
    records = spark.createDataFrame([(*r, r[2] and r[2] + (r[0] % 7 == 0)) for r in rows],
                                    "id bigint, grp string, size int, text string, tree int")
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(*r) for r in groups[g]]) for g in names}
    root, tops = tree([trees[g][0] for g in names])
    want = {}
    for group, top in zip(names, tops):
        for row, path in zip(groups[group], trees[group][1]):
            folded = leaf(row[0], row[1], row[2] and row[2] + (row[0] % 7 == 0), row[3])
            for step in path + top:
                folded = digest(*([folded] if step is None else [step[1], folded] if step[0] else [folded, step[1]]))
            proof = digest(*[step[1] for step in path + top if step])
            want[row[0]] = (group, leaf(*row), trees[group][0], root, proof, folded, folded == root)
    fields = ["id", "grp", "size", "text"]
    got = manifest.certify(records, "grp", "id", fields, {"size": "tree"}, height)
    assert {r["id"]: tuple(r)[1:] for r in got.collect()} == want
    assert manifest.certify(records.limit(0), "grp", "id", fields, height=height).count() == 0


def test_repeated_records_have_leaves_of_their_own(spark):
    records = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "")], "id int, text string")
    got = manifest.certify(records, "text", "id", ["id", "text"]).collect()
    assert len(got) == 4 and all(r["verified"] for r in got) and len({r["leaf"] for r in got}) == 3
