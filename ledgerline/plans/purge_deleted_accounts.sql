-- Users missing from the newest snapshot, with all that hangs on them.
WITH users AS (
    SELECT user_id AS id FROM raw_users WHERE user_id IS NOT NULL AND extraction_date IS NOT NULL GROUP BY 1
    HAVING CAST(timezone('UTC', max(extraction_date)) AS DATE) < (SELECT CAST(timezone('UTC', max(extraction_date)) AS DATE) FROM raw_users WHERE user_id IS NOT NULL)
), companies AS (SELECT company_id AS id FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS n FROM raw_companies WHERE company_id IS NOT NULL) WHERE n = 1) WHERE owner IN (FROM users)
), subscriptions AS (SELECT subscription_id AS id FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS n FROM raw_subscriptions WHERE subscription_id IS NOT NULL) WHERE n = 1) WHERE company_id IN (FROM companies)
), invoices AS (SELECT invoice_id AS id FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS n FROM raw_invoices WHERE invoice_id IS NOT NULL) WHERE n = 1) WHERE company_id IN (FROM companies)
), subscription_payments AS (SELECT subscription_payments_id AS id FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS n FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL) WHERE n = 1) WHERE subscription_id IN (FROM subscriptions)
)
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS purged_records, count(id) AS purged_rows, count(*) - count(id) AS remaining_rows FROM raw_users LEFT JOIN users ON user_id = id
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS purged_records, count(id) AS purged_rows, count(*) - count(id) AS remaining_rows FROM raw_companies LEFT JOIN companies ON company_id = id
UNION ALL
SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM subscriptions) AS purged_records, count(id) AS purged_rows, count(*) - count(id) AS remaining_rows FROM raw_subscriptions LEFT JOIN subscriptions ON subscription_id = id
UNION ALL
SELECT 'subscription_payments' AS table_name, (SELECT count(*) FROM subscription_payments) AS purged_records, count(id) AS purged_rows, count(*) - count(id) AS remaining_rows FROM raw_subscription_payments LEFT JOIN subscription_payments ON subscription_payments_id = id
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS purged_records, count(id) AS purged_rows, count(*) - count(id) AS remaining_rows FROM raw_invoices LEFT JOIN invoices ON invoice_id = id
