import pytest
from pyspark.sql import functions as F

from orderflow.plans.store import TableStore


def test_replace_keeps_old_table_on_failure(spark):
    store = TableStore(spark, prefix="storetest_")
    first = store.replace(spark.range(5).withColumn("x", F.col("id") * 2), "raw", "t")
    assert first.count() == 5
    bad = spark.range(3).withColumn("x", F.raise_error(F.lit("boom")).cast("bigint"))
    with pytest.raises(Exception):
        store.replace(bad, "raw", "t")
    assert store.read("raw", "t").count() == 5
    second = store.replace(spark.range(7).withColumn("x", F.col("id")), "raw", "t")
    assert second.count() == 7


def test_replace_with_new_schema_and_counts(spark):
    store = TableStore(spark, prefix="storetest2_")
    store.replace(spark.range(2), "curated", "m")
    store.replace(spark.range(3).withColumn("y", F.lit("a")), "curated", "m")
    assert store.read("curated", "m").columns == ["id", "y"]
    counts = store.row_counts([("curated", "m")]).collect()
    assert [tuple(r) for r in counts] == [("curated", "m", 3)]


def test_replace_with_empty_result(spark):
    store = TableStore(spark, prefix="storetest3_")
    empty = spark.range(10).where("id < 0").selectExpr("CAST(id AS string) AS LINE")
    assert store.replace(empty, "staging", "rejects").count() == 0
    assert store.replace(spark.range(2).selectExpr("CAST(id AS string) AS LINE"),
                         "staging", "rejects").count() == 2
    assert store.replace(empty, "staging", "rejects").count() == 0


@pytest.mark.parametrize("step", ["_create", "_rename"])
def test_stop_while_columns_change(spark, monkeypatch, step):
    """Before the old table is dropped it stays; after that the new one is in its place when it is next read."""
    store = TableStore(spark, prefix=f"storetest4{step}_")
    store.replace(spark.range(2), "curated", "m")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(TableStore, step, stop)
    with pytest.raises(KeyboardInterrupt):
        store.replace(spark.range(3).withColumn("y", F.lit("a")), "curated", "m")
    monkeypatch.undo()
    assert store.read("curated", "m").count() == (2 if step == "_create" else 3)
    assert store.replace(spark.range(4).withColumn("z", F.lit(1)), "curated", "m").columns == ["id", "z"]
    assert store.read("curated", "m").count() == 4
