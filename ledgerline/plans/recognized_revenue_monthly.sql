-- Successful payments by month billed and, one row for each day paid for, by month earned.
WITH p AS (
    SELECT total_excluding_tax AS revenue, CAST(timezone('UTC', date) AS DATE) AS day, status,
           CASE WHEN regexp_matches(string_split(billing_period, ' - ')[1], '^[0-9]{8}$')
                THEN CAST(try_strptime(string_split(billing_period, ' - ')[1], '%Y%m%d') AS DATE) END AS a,
           CASE WHEN regexp_matches(string_split(billing_period, ' - ')[2], '^[0-9]{8}$')
                THEN CAST(try_strptime(string_split(billing_period, ' - ')[2], '%Y%m%d') AS DATE) END AS b
    FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_payments_id
            ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL
    ) WHERE rn = 1 AND status = 'success' AND total_excluding_tax IS NOT NULL
), earned AS (
    SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day, revenue / (b - a + 1) AS revenue FROM p WHERE a <= b
    UNION ALL
    SELECT day, revenue FROM p WHERE NOT coalesce(a <= b, false)
), parts AS (
    SELECT day, revenue AS billed, 0.0 AS recognized FROM p UNION ALL SELECT day, 0.0, revenue FROM earned
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(billed) AS billed, sum(recognized) AS recognized FROM parts GROUP BY 1
