from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.relational import (
    conform_schema, count_rows, derive_columns, filter_equals, grouped_totals, join_header_detail,
    join_left_multikey, map_values, null_safe_join, project_rename, stamp_load_time, union_feeds,
)


def test_project_rename_handles_spaces_and_order(spark):
    df = spark.createDataFrame([(1, "a")], "`Row ID` int, `Sub-Category` string")
    out = project_rename(df, [("Sub-Category", "SUB_CATEGORY"), ("Row ID", "ROW_ID")])
    assert out.columns == ["SUB_CATEGORY", "ROW_ID"] and tuple(out.first()) == ("a", 1)


def test_conform_schema_pads_and_sets_constants(spark):
    schema = T.StructType([T.StructField("A", T.StringType()), T.StructField("B", T.LongType()),
                           T.StructField("C", T.StringType())])
    out = conform_schema(spark.createDataFrame([("x",)], "A string"), schema, {"C": "INDIA"})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    assert tuple(out.first()) == ("x", None, "INDIA")


def test_map_values_exact_matches_only(spark):
    df = spark.createDataFrame([("USA",), ("usa",), (None,), ("EIRE",)], "c string")
    got = [r[0] for r in df.select(map_values("c", {"USA": "United States", "EIRE": "Ireland"})).collect()]
    assert got == ["United States", "usa", None, "Ireland"]


def test_filter_derive_and_count(spark):
    df = spark.createDataFrame([("INDIA", 1), ("India", 2), (None, 3)], "c string, v int")
    assert filter_equals(df, "c", "INDIA").count() == 1
    assert derive_columns(df, {"v": F.col("v") * 10}).agg(F.sum("v")).first()[0] == 60
    assert count_rows(df).first()["ROW_COUNT"] == 3


def test_stamp_is_one_value_and_replaces_old(spark):
    ts = datetime(2024, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(1, ts), (2, ts)], "a int, INSERT_DTS timestamp")
    out = stamp_load_time(df)
    assert out.columns == ["a", "INSERT_DTS"]
    assert out.select("INSERT_DTS").distinct().count() == 1
    assert stamp_load_time(df, ts).first()["INSERT_DTS"] == ts


def test_joins_and_null_keys(spark):
    header = spark.createDataFrame([("1", "h1"), ("1", "h1b"), (None, "hx"), ("3", "h3")], "k string, h string")
    detail = spark.createDataFrame([("1", "d1"), (None, "dx"), ("2", "d2")], "k string, d string")
    assert join_header_detail(header, detail, "k").count() == 2
    left = spark.createDataFrame([(2020, 1, "A", 5), (2020, 1, None, 6)], "y int, m int, c string, v int")
    right = spark.createDataFrame([(2020, 1, "A", 9), (2020, 1, "A", 8), (2020, 1, None, 1)],
                                  "y int, m int, c string, t int")
    joined = join_left_multikey(left, right, ["y", "m", "c"]).collect()
    assert sorted((r["c"] or "", r["t"]) for r in joined) == [("", None), ("A", 8), ("A", 9)]
    nulls = null_safe_join(left.select("c", "v"), right.select("c", "t"), ["c"]).collect()
    assert sorted((r["c"] or "", r["t"]) for r in nulls) == [("", 1), ("A", 8), ("A", 9)]


def test_grouped_totals_and_union(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 2), (None, 3)], "k string, v int")
    got = {r["k"]: r["s"] for r in grouped_totals(df, ["k"], {"s": "v"}).collect()}
    assert got == {"a": None, None: 5}
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1), (None, 2)], "s string, n int")
    assert union_feeds([a, b]).count() == 2
    assert union_feeds([a, b], distinct=False).count() == 3


def test_union_deals_rows_before_it_looks_for_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "a int, b string")
    b = spark.createDataFrame([("x", 1), (None, None), ("y", 2)], "b string, a int")
    dealt = union_feeds([a, b], num_partitions=3)
    assert sorted(map(tuple, dealt.collect()), key=str) == [(1, "x"), (2, "y"), (None, None)]
    assert dealt.rdd.getNumPartitions() == 3
