-- Current payments whose period text lacks a valid start or end date.
WITH p AS (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
), checked AS (
    SELECT subscription_payments_id, billing_period,
           coalesce((regexp_matches(coalesce(string_split(billing_period, ' - ')[1], ''), '^[0-9]{8}$') AND try_strptime(string_split(billing_period, ' - ')[1], '%Y%m%d') IS NOT NULL), false) AS start_ok,
           coalesce((regexp_matches(coalesce(string_split(billing_period, ' - ')[2], ''), '^[0-9]{8}$') AND try_strptime(string_split(billing_period, ' - ')[2], '%Y%m%d') IS NOT NULL), false) AS end_ok
    FROM p
)
SELECT * FROM checked WHERE NOT (start_ok AND end_ok)
