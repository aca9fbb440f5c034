"""Latest version per key and version ranking."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import frame, plain, ts
from ledgerline.operators import latest_per_key, rank_versions
from ledgerline.plans.staging import stage_users
from ledgerline.schemas import USERS

T1, T2 = ts("2024-09-01 02:00:00"), ts("2024-09-08 02:00:00")


def test_latest_version_edge_cases(spark):
    rows = [
        {"user_id": "U1", "email": "old", "extraction_date": T1},
        {"user_id": "U1", "email": "new", "extraction_date": T2},
        {"user_id": "U2", "email": "a", "extraction_date": T2},
        {"user_id": "U2", "email": "b", "extraction_date": T2},
        {"user_id": "U3", "email": "dated", "extraction_date": T1},
        {"user_id": "U3", "email": "undated", "extraction_date": None},
        {"user_id": "U4", "email": "only", "extraction_date": None},
        {"user_id": "U5", "email": "set", "default_company": "C1", "extraction_date": T1},
        {"user_id": "U5", "email": None, "extraction_date": T2},
        {"user_id": "U6", "email": "gone", "extraction_date": T1},
        {"user_id": None, "email": "x", "extraction_date": T1},
        {"user_id": None, "email": "y", "extraction_date": T2},
        {"user_id": "U1", "email": "new", "extraction_date": T2},
    ]
    got = {r.user_id: (r.email, r.default_company) for r in stage_users(frame(spark, USERS, rows)).collect()}
    assert got == {
        "U1": ("new", None),
        "U2": ("b", None),
        "U3": ("dated", None),
        "U4": ("only", None),
        "U5": (None, None),
        "U6": ("gone", None),
        None: ("y", None),
    }


def test_tie_break_uses_columns_in_order_with_null_lowest(spark):
    rows = [
        {"user_id": "U", "email": None, "default_company": "Z", "extraction_date": T1},
        {"user_id": "U", "email": "a", "default_company": None, "extraction_date": T1},
        {"user_id": "U", "email": "a", "default_company": "B", "extraction_date": T1},
    ]
    (row,) = stage_users(frame(spark, USERS, rows)).collect()
    assert (row.email, row.default_company) == ("a", "B")


def test_text_compares_by_code_point(spark):
    rows = [
        {"user_id": "U", "email": "Z", "extraction_date": T1},
        {"user_id": "U", "email": "a", "extraction_date": T1},
        {"user_id": "U", "email": "é", "extraction_date": T1},
    ]
    (row,) = stage_users(frame(spark, USERS, rows)).collect()
    assert row.email == "é"


def test_invoice_lists_compare_element_by_element(spark):
    from ledgerline.plans.staging import stage_invoices
    from ledgerline.schemas import INVOICES

    rows = [
        {"invoice_id": "I", "company_id": "C", "list_of_items": [("a", 1, 1.0)], "extraction_date": T1},
        {"invoice_id": "I", "company_id": "C", "list_of_items": [("a", 1, 1.0), ("b", 1, None)], "extraction_date": T1},
        {"invoice_id": "I", "company_id": "C", "list_of_items": None, "extraction_date": T1},
    ]
    (row,) = stage_invoices(frame(spark, INVOICES, rows)).collect()
    assert [tuple(e) for e in row.list_of_items] == [("a", 1, 1.0), ("b", 1, None)]


def _brute_force_latest(rows):
    def rank(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[3], r[1], r[2]))

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: (r[0] is not None, r[0] or ""))


stamps = st.sampled_from([None, T1, T2])
texts = st.sampled_from([None, "", "a", "b", "A", " a"])
keys = st.sampled_from([None, "k1", "k2", "K1"])
user_rows = st.lists(st.tuples(keys, texts, texts, stamps), min_size=1, max_size=25)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@settings(max_examples=8, deadline=None)
@given(user_rows)
def test_latest_matches_brute_force_and_is_stable(spark, rows):
    df = spark.createDataFrame(rows, USERS.schema)
    expected = sorted(plain(_brute_force_latest(rows)), key=_key)
    got = sorted(plain(stage_users(df).collect()), key=_key)
    assert got == expected
    shuffled = spark.createDataFrame(random.sample(rows, len(rows)), USERS.schema).repartition(3)
    assert sorted(plain(stage_users(shuffled).collect()), key=_key) == got
    again = stage_users(spark.createDataFrame(got, USERS.schema))
    assert sorted(plain(again.collect()), key=_key) == got


def test_latest_reduces_before_the_shuffle(spark):
    df = frame(spark, USERS, [{"user_id": "U", "email": "e", "extraction_date": T1}])
    plan = latest_per_key(df, "user_id")._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_rank_versions_numbers_copies_consecutively(spark):
    rows = [
        {"user_id": "U", "email": "a", "extraction_date": T2},
        {"user_id": "U", "email": "a", "extraction_date": T2},
        {"user_id": "U", "email": "b", "extraction_date": T1},
        {"user_id": "U", "email": "c", "extraction_date": None},
        {"user_id": None, "email": "n", "extraction_date": T1},
        {"user_id": None, "email": "m", "extraction_date": T1},
    ]
    ranked = rank_versions(frame(spark, USERS, rows), "user_id", tie_break=USERS.version_columns)
    got = sorted((r.user_id or "", r.email, r.version_rank) for r in ranked.collect())
    assert got == [("", "m", 2), ("", "n", 1), ("U", "a", 1), ("U", "a", 2), ("U", "b", 3), ("U", "c", 4)]
    assert ranked.schema["version_rank"].dataType.simpleString() == "bigint"


def test_rank_versions_row_count_equals_input(spark):
    rows = [{"user_id": f"U{i % 3}", "email": "e", "extraction_date": T1} for i in range(30)]
    ranked = rank_versions(frame(spark, USERS, rows), "user_id")
    assert ranked.count() == 30
    assert ranked.groupBy("user_id").agg(F.max("version_rank").alias("m")).where("m != 10").count() == 0
