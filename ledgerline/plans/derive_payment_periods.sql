-- Current payments with start and end dates parsed from the period text:
-- the first two pieces around ' - ', each a date only as eight valid digits.
WITH current AS (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
)
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax,
       total_excluding_tax,
       CASE WHEN status IN ('pending', 'success', 'failed') THEN status END AS status,
       extraction_date,
       CASE WHEN regexp_matches(string_split(billing_period, ' - ')[1], '^[0-9]{8}$')
            THEN CAST(try_strptime(string_split(billing_period, ' - ')[1], '%Y%m%d') AS DATE) END AS start_date,
       CASE WHEN regexp_matches(string_split(billing_period, ' - ')[2], '^[0-9]{8}$')
            THEN CAST(try_strptime(string_split(billing_period, ' - ')[2], '%Y%m%d') AS DATE) END AS end_date
FROM current
