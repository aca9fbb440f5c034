"""Column functions: weeks, UTC days, periods, categories, text."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import (
    business_name_key,
    normalize_email,
    null_unless_in,
    period_end,
    period_start,
    sunday_week,
    utc_date,
)


def test_sunday_week_matches_strftime_u(spark):
    days = [date(1990, 1, 1) + timedelta(days=i) for i in range(0, 18628, 3)]
    df = spark.createDataFrame([(x,) for x in days], "d date")
    got = [r.w for r in df.select(sunday_week("d").alias("w")).collect()]
    assert got == [int(x.strftime("%U")) for x in days]


def test_sunday_week_examples(spark):
    cases = {"2023-01-01": 1, "2023-12-31": 53, "2024-01-01": 0, "2024-01-06": 0, "2024-01-07": 1, "2024-12-30": 52}
    df = spark.createDataFrame([(date.fromisoformat(k),) for k in cases], "d date")
    got = {str(r.d): r.w for r in df.select("d", sunday_week("d").alias("w")).collect()}
    assert got == cases


def test_utc_date_ignores_session_zone(spark):
    moment = datetime(2024, 1, 6, 23, 30, tzinfo=timezone(timedelta(hours=-5)))
    df = spark.createDataFrame([(moment,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_date("t")).first()[0] == date(2024, 1, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


PERIODS = [
    ("20240101 - 20240131", date(2024, 1, 1), date(2024, 1, 31)),
    ("20240229 - 20250228", date(2024, 2, 29), date(2025, 2, 28)),
    ("20230229 - 20230328", None, date(2023, 3, 28)),
    ("20240131 - 20240101", date(2024, 1, 31), date(2024, 1, 1)),
    ("20240101 - 20240131 - 20240229", date(2024, 1, 1), date(2024, 1, 31)),
    ("20240101", date(2024, 1, 1), None),
    (" - 20240131", None, date(2024, 1, 31)),
    ("20240101-20240131", None, None),
    ("month", None, None),
    ("", None, None),
    (None, None, None),
    ("20240101  -  20240131", None, None),
    ("2024011 - 20240131", None, date(2024, 1, 31)),
    ("2024-01-01 - 2024-01-31", None, None),
]


def test_billing_periods_never_fail_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(p,) for p, _, _ in PERIODS], "p string")
    got = [(r.s, r.e) for r in df.select(period_start("p").alias("s"), period_end("p").alias("e")).collect()]
    assert got == [(s, e) for _, s, e in PERIODS]


def test_null_unless_in_is_exact_and_keeps_rows(spark):
    values = ["active", "Active", " active", "canceled", "", None, "cancelled"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(null_unless_in("s", ["active", "cancelled", "terminated"])).collect()]
    assert got == ["active", None, None, None, None, None, "cancelled"]


def test_normalize_email(spark):
    # Made-up addresses for the test.
    values = ["  Ann@Example.test ", "ANN@EXAMPLE.TEST", "zoë@x.test", "zoë@x.test", "   ", None]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("e", T.StringType())]))
    got = [r[0] for r in df.select(normalize_email("e")).collect()]
    assert got == ["ann@example.test", "ann@example.test", "zoë@x.test", "zoë@x.test", None, None]


def test_business_name_key(spark):
    names = ["Renkor Bäckerei Pty Ltd", "  RENKOR Bäckerei ", "Ltd", None]
    df = spark.createDataFrame([(v,) for v in names], "n string")
    got = [r[0] for r in df.select(business_name_key("n")).collect()]
    assert got == ["renkor bäckerei", "renkor bäckerei", None, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("20240101 - 20240131", date(2024, 1, 1))], "p string, d date")
    out = df.select(period_start("p"), period_end("p"), sunday_week("d"), F.col("d"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
