"""Reading exported JSON documents: renames, types, rejects, stamps."""

from datetime import datetime, timezone


from ledgerline.operators import default_empty_array, rename_fields, stamp_extraction
from ledgerline.schemas import COMPANIES, INVOICES, SHORT_TO_LONG, SUBSCRIPTION_PAYMENTS
from ledgerline.sources import documents


def lines(spark, collection, texts):
    return spark.createDataFrame([(collection, t) for t in texts], "collection string, line string")


def test_company_documents(spark):
    # Made-up documents for the test.
    texts = [
        '{"Company_ID": "a", "c": "Acme", "extra": 1}',
        '{"Company_ID": "b", "C": "Acme"}',
        '{"Company_ID": "c", "meta": {"c": "x"}}',
        '{"Company_ID": "d", "c": "short", "company_name": "long"}',
        '{"Company_ID": "e", "extraction_date": "1999-01-01 00:00:00"}',
        '{bad',
        '',
        '[{"Company_ID": "f"}]',
        '{"Company_ID": "g", "c": 5}',
    ]
    parsed = documents.parse_export(lines(spark, "Company", texts))
    good = {r.company_id: r.company_name for r in documents.read_documents(parsed, COMPANIES).collect()}
    assert good == {"a": "Acme", "b": None, "c": None, "d": "long", "e": None}
    rejects = sorted((r.record, r.reason) for r in documents.rejected_documents(parsed).collect())
    assert rejects == sorted([
        ("{bad", "malformed"), ("", "malformed"), ('[{"Company_ID": "f"}]', "malformed"),
        ('{"Company_ID": "g", "c": 5}', "wrong_type"),
    ])
    assert len(good) + len(rejects) == len(texts)


def test_wrong_types_in_numbers_and_lists(spark):
    # Made-up documents for the test.
    pay = ['{"Subscription_Payments_ID": "p", "amount": "12.5"}', '{"Subscription_Payments_ID": "q", "amount": 12}',
           '{"Subscription_Payments_ID": "r", "date": "yesterday"}']
    inv = ['{"Invoice_ID": "i", "it": "oops"}', '{"Invoice_ID": "j", "it": null, "pm": []}',
           '{"Invoice_ID": "k", "it": [{"name": "x", "quantity": 1.5, "price": 2}]}',
           '{"Invoice_ID": "l", "pm": [{"amount": 1, "date": "2024-01-01T00:00:00Z"}]}']
    parsed = documents.parse_export(lines(spark, "Subscription_Payments", pay).unionByName(lines(spark, "Invoice", inv)))
    reasons = {r.record: r.reason for r in documents.rejected_documents(parsed).collect()}
    assert reasons == {pay[0]: "wrong_type", pay[2]: "wrong_type", inv[0]: "wrong_type", inv[2]: "wrong_type"}
    amounts = {r.subscription_payments_id: r.amount for r in documents.read_documents(parsed, SUBSCRIPTION_PAYMENTS).collect()}
    assert amounts == {"q": 12.0}
    invoices = {r.invoice_id: r for r in documents.read_documents(parsed, INVOICES).collect()}
    assert invoices["j"].list_of_items is None and invoices["j"].list_of_payments == []
    assert invoices["l"].list_of_payments[0].date == datetime(2024, 1, 1)


def test_default_empty_lists_only_with_opt_in(spark):
    parsed = documents.parse_export(lines(spark, "Invoice", ['{"Invoice_ID": "j", "it": null}']))
    rows = documents.read_documents(parsed, INVOICES)
    assert rows.first().list_of_items is None
    assert default_empty_array(rows, "list_of_items").first().list_of_items == []


def test_rename_fields_single_pass(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "c int, company_name int, C int, ui int")
    out = rename_fields(df, SHORT_TO_LONG)
    assert out.columns == ["company_name", "C", "company_id"]
    assert tuple(out.first()) == (2, 3, 4)


def test_stamp_replaces_given_dates(spark):
    df = spark.createDataFrame([("1999-01-01 00:00:00",)], "extraction_date string")
    at = datetime(2024, 9, 29, 2, 0, tzinfo=timezone.utc)
    assert stamp_extraction(df, at).first()[0] == datetime(2024, 9, 29, 2, 0)


def test_infer_schema_widens(spark):
    # Made-up documents for the test.
    texts = ['{"a": 1, "b": 1, "c": "2024-01-01T00:00:00Z", "d": [1], "e": null, "f": "x", "C": true}',
             '{"a": 2, "b": 1.5, "c": "2024-01-02 03:04:05", "d": "no", "e": null, "f": 1}', "nope"]
    got = {r.field: r.data_type for r in documents.infer_collection_schema(lines(spark, "X", texts)).collect()}
    assert got == {"a": "bigint", "b": "double", "c": "timestamp", "d": "string", "e": "string", "f": "string", "C": "boolean"}


def test_collection_files_and_strict_periods(spark, tmp_path):
    from ledgerline.functions import split_date_range
    from ledgerline.schemas import USERS

    # Made-up export file for the test.
    path = tmp_path / "users.jsonl"
    path.write_text('{"User_ID": "u1", "email": "a@x.test", "dci": "c1"}\n{broken\n')
    good, rejected = documents.read_collection_files(spark, str(path), USERS)
    assert [(r.user_id, r.default_company) for r in good.collect()] == [("u1", "c1")]
    assert [r.reason for r in rejected.collect()] == ["malformed"]
    periods = spark.createDataFrame([("20240101 - 20240131",), ("month",)], "p string")
    lenient = split_date_range(periods, "p").collect()
    assert lenient[1].start_date is None
    import pytest

    with pytest.raises(Exception):
        split_date_range(periods, "p", strict=True).collect()


def test_reading_a_collection_ignores_undeclared_fields(spark):
    # Made-up document for the test.
    line = '{"Company_ID": "c1", "c": "Short", "company_name": "Long", "extraction_date": 5}'
    read = documents.read_collection(lines(spark, "Company", [line, "[]", None]), COMPANIES)
    assert [r.company_name for r in read.collect()] == ["Short"]


def test_a_line_with_more_than_one_value_is_malformed(spark):
    good, more = '{"User_ID": "a"}', ['{"User_ID": "b"}', ',{"User_ID": "b"}', " x", "}", "] x", ',"a"]']
    lines = [good, f" {good}\t"] + [good + x for x in more]
    parsed = documents.parse_export(spark.createDataFrame([("User", x) for x in lines], "collection string, line string"))
    assert {r.line for r in parsed.where("_reason is null").collect()} == set(lines[:2])
    assert {r._reason for r in parsed.collect()[2:]} == {"malformed"}
