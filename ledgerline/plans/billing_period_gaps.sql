-- Gaps and overlaps between consecutive billed periods per subscription.
WITH p AS (
    SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax,
           total_excluding_tax,
           CASE WHEN status IN ('pending', 'success', 'failed') THEN status END AS status
    FROM (
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subscription_payments_id
        ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM raw_subscription_payments
) WHERE rn = 1
    )
), periods AS (
    SELECT subscription_payments_id, subscription_id,
           CASE WHEN regexp_matches(string_split(billing_period, ' - ')[1], '^[0-9]{8}$') THEN CAST(try_strptime(string_split(billing_period, ' - ')[1], '%Y%m%d') AS DATE) END AS s, CASE WHEN regexp_matches(string_split(billing_period, ' - ')[2], '^[0-9]{8}$') THEN CAST(try_strptime(string_split(billing_period, ' - ')[2], '%Y%m%d') AS DATE) END AS e
    FROM p
), kept AS (
    SELECT * FROM periods
    WHERE subscription_payments_id IS NOT NULL AND subscription_id IS NOT NULL
      AND s IS NOT NULL AND e IS NOT NULL
), paired AS (
    SELECT subscription_id,
           lag(subscription_payments_id) OVER w AS previous_payment_id,
           subscription_payments_id AS next_payment_id,
           CAST(s - lag(e) OVER w - 1 AS BIGINT) AS gap_days
    FROM kept
    WINDOW w AS (PARTITION BY subscription_id ORDER BY s, e, subscription_payments_id)
)
SELECT * FROM paired WHERE previous_payment_id IS NOT NULL AND gap_days <> 0
