"""Models (held-out accuracy), sketches (tolerances) and clusters
(brute force)."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import frame, ts
from ledgerline import jobs
from ledgerline.plans import accounts, approximate, models
from ledgerline.schemas import COMPANIES, SUBSCRIPTION_PAYMENTS, USERS

AS_OF = jobs.SCORING_AS_OF


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def _auc(model, test):
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )


def test_churn_model_beats_chance_on_held_out_rows(spark, medium):
    subs, pays = jobs.current_subscriptions(spark, medium), jobs.current_payments(spark, medium)
    features = models.subscription_features(subs, pays, AS_OF)
    train, test = features.randomSplit([0.7, 0.3], seed=7)
    assert _auc(models._fit(models._classifier(models.SUBSCRIPTION_FEATURES), train), test) > 0.6
    scores = models.churn_risk_scores(subs, pays, AS_OF)
    active = subs.where((F.col("status") == "active") & F.col("subscription_id").isNotNull()).count()
    assert scores.count() == active
    assert scores.where((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0


def test_failure_model_beats_chance_on_held_out_rows(spark, medium):
    subs, pays = jobs.current_subscriptions(spark, medium), jobs.current_payments(spark, medium)
    decided = models.payment_features(pays, subs).where(F.col("status").isin("success", "failed"))
    train, test = decided.randomSplit([0.7, 0.3], seed=7)
    assert _auc(models._fit(models._classifier(models.PAYMENT_FEATURES), train), test) > 0.55
    scored = models.payment_failure_risk(pays, subs)
    pending = pays.where((F.col("status") == "pending") & F.col("subscription_payments_id").isNotNull())
    assert scored.count() == pending.count()


def test_revenue_forecast_extends_history(spark, medium):
    forecast = models.revenue_forecast(jobs.current_payments(spark, medium), horizon=4).collect()
    future = [r for r in forecast if r.actual_revenue is None]
    assert len(future) == 4 and all(r.forecast_revenue is not None for r in forecast)
    assert [r.month for r in forecast] == sorted(r.month for r in forecast)


def test_sketches_within_tolerance(spark, medium):
    pays, invoices = jobs.current_payments(spark, medium), jobs.current_invoices(spark, medium)
    approx = {r.month: r.payers for r in approximate.approx_distinct_payers_monthly(pays).collect()}
    exact_df = pays.where((F.col("status") == "success") & F.col("date").isNotNull() & F.col("subscription_id").isNotNull())
    exact = {r[0]: r[1] for r in exact_df.groupBy(F.trunc(F.to_date("date"), "month")).agg(F.countDistinct("subscription_id")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    totals = sorted(r[0] for r in invoices.where(F.col("invoice_id").isNotNull()).select(
        F.coalesce(F.aggregate(F.filter("list_of_items", lambda e: e.quantity.isNotNull() & e.price.isNotNull()),
                               F.lit(0.0), lambda a, e: a + e.quantity * e.price), F.lit(0.0))).collect())
    n = len(totals)
    for r in approximate.approx_invoice_total_quantiles(invoices).collect():
        below = sum(1 for t in totals if t < r.value)
        at_or_below = sum(1 for t in totals if t <= r.value)
        assert below - 0.01 * n <= r.quantile * n <= at_or_below + 0.01 * n


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(m[0] for m in members) for members in groups.values() for n in members}


def test_account_clusters_match_union_find(spark):
    t = ts("2024-09-01 02:00:00")
    # Made-up accounts: a chain u3-c2-u2-c1-u1, an isolated user, a dangling owner.
    users = frame(spark, USERS, [
        {"user_id": "u1", "default_company": "c1", "extraction_date": t},
        {"user_id": "u2", "default_company": "c1", "extraction_date": t},
        {"user_id": "u3", "default_company": "c2", "extraction_date": t},
        {"user_id": "u4", "default_company": None, "extraction_date": t},
        {"user_id": None, "default_company": "c9", "extraction_date": t},
    ])
    companies = frame(spark, COMPANIES, [
        {"company_id": "c2", "owner": "u2", "extraction_date": t},
        {"company_id": "c5", "owner": "ghost", "extraction_date": t},
    ])
    got = {(r.node_id, r.node_type): r.cluster_id for r in accounts.account_clusters(users, companies).collect()}
    nodes = [("u1", "user"), ("u2", "user"), ("u3", "user"), ("u4", "user"), ("c1", "company"),
             ("c2", "company"), ("c5", "company"), ("ghost", "user")]
    edges = [(("u1", "user"), ("c1", "company")), (("u2", "user"), ("c1", "company")),
             (("u3", "user"), ("c2", "company")), (("c2", "company"), ("u2", "user")),
             (("c5", "company"), ("ghost", "user"))]
    assert got == _components(edges, nodes)


def test_duplicate_company_groups(spark):
    t = ts("2024-09-01 02:00:00")
    # Made-up companies: a and b differ only in case, accents and legal form.
    companies = frame(spark, COMPANIES, [
        {"company_id": "a", "owner": "u1", "company_name": "Narlo Café Pty Ltd", "country": "AU", "extraction_date": t},
        {"company_id": "b", "owner": "u1", "company_name": "NARLO CAFÉ", "country": "NZ", "extraction_date": t},
        {"company_id": "c", "owner": "u2", "company_name": "Other", "email": "Same@x.test", "extraction_date": t},
        {"company_id": "d", "owner": "u3", "company_name": "Different", "email": " same@x.test", "extraction_date": t},
        {"company_id": "e", "owner": "u4", "company_name": "Alone", "extraction_date": t},
        {"company_id": "f", "owner": "u5", "company_name": "Brightwater", "extraction_date": t},
        {"company_id": "g", "owner": "u6", "company_name": "Brightwatr", "extraction_date": t},
        {"company_id": "h", "owner": "u5", "company_name": "Aabbccdd", "extraction_date": t},
    ])
    # f and g have a typing error and two accounts of one owner between them.
    users = frame(spark, USERS, [{"user_id": u, "email": "owner@x.test", "extraction_date": t} for u in ("u5", "u6")])
    got = {r.company_id: (r.duplicate_group, r.group_size, list(r.matched_on))
           for r in accounts.company_duplicate_candidates(companies, users).collect()}
    assert got == {"a": ("a", 2, ["name_and_owner"]), "b": ("a", 2, ["name_and_owner"]),
                   "c": ("c", 2, ["email"]), "d": ("c", 2, ["email"]),
                   "f": ("f", 2, ["similar_name_and_owner_email"]), "g": ("f", 2, ["similar_name_and_owner_email"])}


def test_revenue_forecast_backtest_on_held_out_months(spark, data_root):
    import os

    from ledgerline.plans import revenue

    payments = jobs.current_payments(spark, os.path.join(data_root, "sf0.1")).cache()
    actual = {r.month: r.revenue for r in revenue.monthly_subscription_revenue(payments).collect()}
    for start in ("2022-03-01", "2023-01-01", "2023-09-01", "2024-03-01"):
        earlier = payments.where(F.col("date") < F.lit(f"{start}T00:00:00Z").cast("timestamp"))
        held_out = models.revenue_forecast(earlier, horizon=6).where(F.col("actual_revenue").isNull()).collect()
        errors = [abs(r.forecast_revenue - actual[r.month]) / actual[r.month] for r in held_out]
        assert len(errors) == 6
        assert sum(errors) / len(errors) < 0.3, start
    payments.unpersist()


def test_revenue_forecast_uses_every_month(spark):
    paid = [("success", ts("2024-01-31 10:00:00"), 10.0), ("success", ts("2024-03-31 10:00:00"), -5.0), ("success", ts("2024-05-31 10:00:00"), 40.0)]
    rows = models.revenue_forecast(spark.createDataFrame(paid, "status string, date timestamp, amount double"), 1)
    got = {str(r.month)[:7]: r.actual_revenue for r in rows.collect()}
    assert got == {"2024-01": 10.0, "2024-02": 0.0, "2024-03": -5.0, "2024-04": 0.0, "2024-05": 40.0, "2024-06": None}


def test_no_forecast_without_a_successful_payment(spark):
    failed = frame(spark, SUBSCRIPTION_PAYMENTS, [{"subscription_payments_id": "p", "status": "failed"}])
    got = models.revenue_forecast(failed)
    assert got.columns == ["month", "actual_revenue", "forecast_revenue"] and got.count() == 0
