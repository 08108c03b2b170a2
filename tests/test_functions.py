from decimal import Decimal

import pytest

from orderflow.functions import (
    csv_fields, is_well_formed, parse_day_first_date, parse_invoice_time, parse_month_label,
    parse_number, parse_timestamp, strip_separators, try_parse_number, with_record_fields,
)
from orderflow.sources.landing import land_uk_orders


def test_lenient_number_rounds_half_away_from_zero(spark):
    rows = [("2.5",), ("-2.5",), ("0.45",), ("1,200",), ("n/a",), ("",), ("$5",), ("1e3",), (None,),
            ("0.5",), ("12",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(try_parse_number("s")).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(0), None, None, None, None, None, None,
                   Decimal(1), Decimal(12)]
    stripped = [r[0] for r in df.select(try_parse_number(strip_separators("s"))).collect()]
    assert stripped[3] == Decimal(1200)


def test_number_to_cents(spark):
    df = spark.createDataFrame([("9.7468",), ("2.555",), ("-0.005",)], "s string")
    got = [r[0] for r in df.select(try_parse_number("s", 2)).collect()]
    assert got == [Decimal("9.75"), Decimal("2.56"), Decimal("-0.01")]


def test_strict_number_fails_on_text(spark):
    ok = spark.createDataFrame([("1,200.50",), (None,)], "s string")
    assert [r[0] for r in ok.select(parse_number(strip_separators("s"))).collect()] == [Decimal(1201), None]
    bad = spark.createDataFrame([("12",), ("n/a",)], "s string")
    with pytest.raises(Exception, match="not a valid"):
        bad.select(parse_number("s")).collect()


def test_day_first_date(spark):
    df = spark.createDataFrame([("01-04-2018",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_day_first_date("s")).collect()]
    assert str(got[0]) == "2018-04-01" and got[1] is None
    with pytest.raises(Exception, match="not a valid"):
        spark.createDataFrame([("31-02-2018",)], "s string").select(parse_day_first_date("s")).collect()


def test_invoice_time_padded_and_unpadded(spark):
    df = spark.createDataFrame([("12/1/2010 8:26",), ("12/02/2010 09:05",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_invoice_time("s")).collect()]
    assert [str(g) for g in got[:2]] == ["2010-12-01 08:26:00", "2010-12-02 09:05:00"]
    assert got[2] is None
    assert dict(df.select(parse_invoice_time("s")).dtypes)[df.select(parse_invoice_time("s")).columns[0]] == "timestamp_ntz"
    with pytest.raises(Exception, match="not a valid"):
        spark.createDataFrame([("junk",)], "s string").select(parse_invoice_time("s")).collect()


def test_month_label_pivots_at_1970(spark):
    df = spark.createDataFrame([("Apr-18",), ("Apr-95",), ("Dec-69",), ("Jan-70",), ("April-18",),
                                ("apr-18",), (None,)], "s string")
    got = [None if r[0] is None else str(r[0]) for r in df.select(parse_month_label("s")).collect()]
    assert got == ["2018-04-01", "1995-04-01", "2069-12-01", "1970-01-01", None, None, None]


# Invoice lines below are made up for the test.
LINES = [
    ('501,K1,"Mug, ""large""",6,12/1/2010 8:26,2.55,71,United Kingdom', True),
    ('503,K2,Pin,100,1/4/2011 10:00,0.42,,EIRE', True),
    ('506,K4,Bad,row,1,1/7/2011 13:00,1,74,France', False),
    ('', False),
    ('507,K5,"open,3,1/7/2011 13:00,1,74,France', False),
    ('508,K6,"",3,1/7/2011 13:00,1,74,France', True),
    ('509,K7,a"b,3,1/7/2011 13:00,1,74,France', False),
    ('510,K8,x,3,1/7/2011 13:00,1,74', False),
    (',K9,x,3,1/7/2011 13:00,1,74,', True),
    ('511,K1,"""quoted""",2,1/7/2011 13:00,"1,250.00",75,France', True),
]


def test_csv_record_validation_and_split(spark):
    df = spark.createDataFrame([(line,) for line, _ in LINES], "line string")
    ok = [r[0] for r in df.select(is_well_formed("line", 8)).collect()]
    assert ok == [expected for _, expected in LINES]
    good = df.where(is_well_formed("line", 8)).select(*csv_fields("line", 8)).collect()
    assert tuple(good[0]) == ("501", "K1", 'Mug, "large"', "6", "12/1/2010 8:26", "2.55", "71",
                              "United Kingdom")
    assert good[1][6] is None
    assert good[2][2] == ""
    assert good[3][0] is None and good[3][7] is None
    assert good[4][2] == '"quoted"' and good[4][5] == "1,250.00"


def test_parse_timestamp_other_pattern(spark):
    df = spark.createDataFrame([("2010-12-01 08:26",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s", "yyyy-MM-dd HH:mm")).collect()]
    assert str(got[0]) == "2010-12-01 08:26:00" and got[1] is None
    with pytest.raises(Exception, match="not a valid"):
        spark.createDataFrame([("12/01/2010",)], "s string").select(
            parse_timestamp("s", "yyyy-MM-dd HH:mm")).collect()


def test_a_record_is_split_once_to_check_and_to_read_it(spark):
    # Lines made up for this test.
    rows = [(1, 'a,,c'), (2, '"x, ""y""","",'), (3, 'a,b'), (4, 'a,b,c,d'), (5, '"a,b,c'), (6, ''), (7, None), (8, ',,')]
    fields = with_record_fields(spark.createDataFrame(rows, "id int, line string"), "line", ["A", "B", "C"], ["id"])
    assert sorted(map(tuple, fields.collect())) == [(1, "a", None, "c"), (2, 'x, "y"', "", None), (8, None, None, None)]
    assert fields.columns == ["id", "A", "B", "C"]
    lines = spark.createDataFrame([(1, "a")], "line_id int, line string")
    plan = land_uk_orders(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1
