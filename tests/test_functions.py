from pyspark.sql import functions as F

from starmart.functions import csv_fields, date_key, digits, digits_or_null, parse_decimal, parse_integer, title_case
from starmart.functions.dates import date_spine


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_digits(spark):
    assert one(spark, digits("v"), "1,200") == "1200"
    assert one(spark, digits("v"), "-12.5") == "125"
    assert one(spark, digits("v"), "n/a") == ""
    assert one(spark, digits("v"), None) is None
    assert one(spark, digits_or_null("v"), "n/a") is None


def test_title_case_keeps_blanks(spark):
    assert one(spark, title_case("v"), "  port ROYAL  el-oro") == "  Port Royal  El-oro"


def test_parse_numbers(spark):
    assert one(spark, parse_integer("v"), " 42 ") == 42
    assert one(spark, parse_integer("v"), "x42") is None
    assert one(spark, parse_integer("v"), "1.5") is None
    assert str(one(spark, parse_decimal("v", 15, 5), "1.234565")) == "1.23457"
    assert str(one(spark, parse_decimal("v", 15, 5), "-2")) == "-2.00000"
    assert one(spark, parse_decimal("v", 15, 5), "abc") is None


def test_csv_fields(spark):
    # made-up CSV lines covering quoting, empty fields and a stray quote
    assert one(spark, csv_fields("v"), '10,"SNACKS, SALTY",1,0') == ["10", "SNACKS, SALTY", "1", "0"]
    assert one(spark, csv_fields("v"), ",,,") == [None, None, None, None]
    assert one(spark, csv_fields("v"), '1,"a""b",,') == ["1", 'a"b', None, None]
    assert one(spark, csv_fields("v"), '1,"SNACKS, SALTY" more,2,0') == ["1", "SNACKS, SALTY more", "2", "0"]
    assert one(spark, csv_fields("v"), '1,"open') is None
    assert len(one(spark, csv_fields("v"), "13,DAIRY,1,1,extra")) == 5


def test_date_spine(spark):
    spine = date_spine(spark)
    row = spine.agg(F.count("*").alias("n"), F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).first()
    assert (row["n"], row["lo"], row["hi"]) == (3500, 20120101, 20210731)
    sep = spine.where(F.col("date_id") == 20120901).first()
    assert sep["monthname"] == "Sep" and sep["day"] == 1
    assert one(spark, date_key(F.to_date("v")), "2021-07-31") == 20210731
