-- The records that belong to each user's account, with their distinct stored versions.
WITH u AS (
    SELECT DISTINCT user_id FROM raw_users WHERE user_id IS NOT NULL
), c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM raw_companies WHERE company_id IS NOT NULL
    ) WHERE rn = 1
), s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn
        FROM raw_subscriptions WHERE subscription_id IS NOT NULL
    ) WHERE rn = 1
), i AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
        FROM raw_invoices WHERE invoice_id IS NOT NULL
    ) WHERE rn = 1
), p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL
    ) WHERE rn = 1
), owned AS (
    SELECT company_id, user_id FROM c JOIN u ON owner = user_id
), subscribed AS (
    SELECT subscription_id, user_id FROM s JOIN owned USING (company_id)
)
SELECT user_id, 'users' AS table_name, id AS record_id, versions FROM u JOIN (SELECT user_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw_users) GROUP BY user_id) ON id = user_id
UNION ALL
SELECT user_id, 'companies', id, versions FROM owned JOIN (SELECT company_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw_companies) GROUP BY company_id) ON id = company_id
UNION ALL
SELECT user_id, 'subscriptions', id, versions FROM subscribed JOIN (SELECT subscription_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw_subscriptions) GROUP BY subscription_id) ON id = subscription_id
UNION ALL
SELECT user_id, 'subscription_payments', id, versions FROM p JOIN subscribed USING (subscription_id)
JOIN (SELECT subscription_payments_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw_subscription_payments) GROUP BY subscription_payments_id) ON id = subscription_payments_id
UNION ALL
SELECT user_id, 'invoices', id, versions FROM i JOIN owned USING (company_id) JOIN (SELECT invoice_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw_invoices) GROUP BY invoice_id) ON id = invoice_id
