import json

from pyspark.sql import functions as F

from tillpoint.sources import tables
from tillpoint.sources.extracts import read_documents, read_inferred


def test_document_and_inferred_readers(spark, tmp_path):
    # Documents made up for the test: one upper-case id, one with an extra field.
    docs = [{"_id": "65F01BBA000000000000019A", "title": "A", "price": 1.5},
            {"_id": "65f01bba000000000000019b", "title": "B", "price": 2, "extra": True}]
    path = tmp_path / "docs.json"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    out = read_documents(spark, str(path), "_id string, title string, price double").orderBy("_id").collect()
    assert [r["_id"] for r in out] == ["65f01bba000000000000019a", "65f01bba000000000000019b"]
    assert [r["price"] for r in out] == [1.5, 2.0]
    inferred = read_inferred(spark, str(path))
    assert set(inferred.columns) == {"_id", "title", "price", "extra"}


def test_rows_of_one_row_group_are_dealt_over_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    spark.range(2000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    dealt = tables.spread(spark.read.parquet(str(tmp_path / "rows")), "id")
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 200
