-- Every appended subscription version numbered newest first per key.
SELECT *, row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST,
             subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST,
             start_date DESC NULLS LAST, end_date DESC NULLS LAST,
             next_billing_date DESC NULLS LAST) AS version_rank
FROM raw_subscriptions
