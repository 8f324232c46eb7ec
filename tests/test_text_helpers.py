"""Text and number helpers on values worked out by hand."""

from pyspark.sql import functions as F

from tablecare.functions import concat_skip_nulls, format_large_number, round_away


def test_rounding_goes_away_from_zero(spark):
    rows = spark.createDataFrame([(0, 1.01), (1, -1.01), (2, 2.0), (3, 0.0), (4, None)], "n int, x double")
    assert [r[0] for r in rows.orderBy("n").select(round_away(F.col("x"))).collect()] == [2, -2, 2, 0, None]


def test_large_numbers_are_shortened(spark):
    rows = spark.createDataFrame([(0, 999.0), (1, 1000.0), (2, -2_500_000.0), (3, 5.6e9), (4, None)], "n int, x double")
    shown = [r[0] for r in rows.orderBy("n").select(format_large_number(F.col("x"))).collect()]
    assert shown == ["999.0", "1.0k", "-2.5m", "5.6b", None]


def test_missing_parts_leave_their_separators(spark):
    row = spark.range(1).select(concat_skip_nulls("a", " ", F.lit(None).cast("string"), " ", "b")).first()
    assert row[0] == "a  b"
