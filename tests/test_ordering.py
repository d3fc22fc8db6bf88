import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillpoint.operators.ordering import last_before, number_rows, sum_before


def test_last_before_matches_a_plain_window_with_a_hot_key(spark):
    rnd = random.Random(7)
    # Rows made up for the test: key 1 holds a third of them; values are sparse.
    rows = []
    for seq in range(3000):
        key = 1 if seq % 3 == 0 else rnd.randint(2, 60)
        value = rnd.choice([None, None, "a", "b", "c"])
        rows.append((key, seq * 7 + rnd.randint(0, 6), value))
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string")
    got = {(r["k"], r["seq"]): r["prev"] for r in last_before(df, "k", "seq", {"prev": F.col("v")}, buckets=16).collect()}
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r["k"], r["seq"]): r["prev"] for r in df.select("k", "seq", F.last("v", True).over(w).alias("prev")).collect()}
    assert got == want
    sums = {(r["k"], r["seq"]): r["n"] for r in sum_before(df, "k", "seq", F.length("v"), "n", buckets=16).collect()}
    total, expected = {}, {}
    for key, seq, value in sorted(rows, key=lambda r: r[1]):
        expected[(key, seq)] = total.get(key, 0)
        total[key] = total.get(key, 0) + len(value or "")
    assert sums == expected


def test_number_rows_gives_dense_positions_in_order(spark):
    df = spark.createDataFrame([(i * 3 % 1001, i) for i in range(1001)], "a bigint, b bigint")
    out = number_rows(df, ["a"]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 1002))
    assert [r["a"] for r in out] == sorted(r["a"] for r in out)
