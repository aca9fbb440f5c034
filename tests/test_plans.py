"""Physical plans: pruning, partial aggregation, no Python in core jobs."""

from ledgerline import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_churn_report_reduces_versions_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.weekly_churn(spark, small_dir))
    assert "partial_max" in plan
    assert "Python" not in plan


def test_item_flattening_prunes_columns(spark, small_dir):
    df = jobs.stage_invoice_items(spark, small_dir)
    plan = _plan(df)
    assert "list_of_payments" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]
    assert "Exchange" not in plan


def test_invoice_totals_need_one_shuffle(spark, small_dir):
    plan = _plan(jobs.invoice_totals(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_core_jobs_have_no_python_evaluation(spark, small_dir):
    for name in ["stage_subscriptions", "publish_subscriptions", "derive_payment_periods", "weekly_churn",
                 "monthly_subscription_revenue", "subscription_change_log", "read_collection"]:
        assert "Python" not in _plan(getattr(jobs, name)(spark, small_dir)), name
