-- What taking out the batch of one day removes and brings back.
SELECT 'users' AS table_name, (SELECT count(*) FROM raw_users WHERE CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS removed_rows, (SELECT count(*) FROM raw_users WHERE NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS remaining_rows,
       count(*) FILTER (WHERE a.id IS NULL) AS lost_records, count(*) FILTER (WHERE a.id IS NOT NULL AND a.state IS DISTINCT FROM b.state) AS reverted_records
FROM (SELECT user_id AS id, row(email, default_company) AS state FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY extraction_date DESC NULLS LAST, email DESC NULLS LAST, default_company DESC NULLS LAST) AS n FROM raw_users WHERE user_id IS NOT NULL) WHERE n = 1) b LEFT JOIN (SELECT user_id AS id, row(email, default_company) AS state FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY extraction_date DESC NULLS LAST, email DESC NULLS LAST, default_company DESC NULLS LAST) AS n FROM raw_users WHERE user_id IS NOT NULL AND NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') WHERE n = 1) a USING (id)
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM raw_companies WHERE CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS removed_rows, (SELECT count(*) FROM raw_companies WHERE NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS remaining_rows,
       count(*) FILTER (WHERE a.id IS NULL) AS lost_records, count(*) FILTER (WHERE a.id IS NOT NULL AND a.state IS DISTINCT FROM b.state) AS reverted_records
FROM (SELECT company_id AS id, row(owner, company_name, country, state, currency, email) AS state FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS n FROM raw_companies WHERE company_id IS NOT NULL) WHERE n = 1) b LEFT JOIN (SELECT company_id AS id, row(owner, company_name, country, state, currency, email) AS state FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS n FROM raw_companies WHERE company_id IS NOT NULL AND NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') WHERE n = 1) a USING (id)
UNION ALL
SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM raw_subscriptions WHERE CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS removed_rows, (SELECT count(*) FROM raw_subscriptions WHERE NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS remaining_rows,
       count(*) FILTER (WHERE a.id IS NULL) AS lost_records, count(*) FILTER (WHERE a.id IS NOT NULL AND a.state IS DISTINCT FROM b.state) AS reverted_records
FROM (SELECT subscription_id AS id, row(company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date) AS state FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS n FROM raw_subscriptions WHERE subscription_id IS NOT NULL) WHERE n = 1) b LEFT JOIN (SELECT subscription_id AS id, row(company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date) AS state FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS n FROM raw_subscriptions WHERE subscription_id IS NOT NULL AND NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') WHERE n = 1) a USING (id)
UNION ALL
SELECT 'subscription_payments' AS table_name, (SELECT count(*) FROM raw_subscription_payments WHERE CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS removed_rows, (SELECT count(*) FROM raw_subscription_payments WHERE NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS remaining_rows,
       count(*) FILTER (WHERE a.id IS NULL) AS lost_records, count(*) FILTER (WHERE a.id IS NOT NULL AND a.state IS DISTINCT FROM b.state) AS reverted_records
FROM (SELECT subscription_payments_id AS id, row(subscription_id, date, billing_period, amount, tax, total_excluding_tax, status) AS state FROM (SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS n FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL) WHERE n = 1) b LEFT JOIN (SELECT subscription_payments_id AS id, row(subscription_id, date, billing_period, amount, tax, total_excluding_tax, status) AS state FROM (SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS n FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL AND NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') WHERE n = 1) a USING (id)
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM raw_invoices WHERE CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS removed_rows, (SELECT count(*) FROM raw_invoices WHERE NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') AS remaining_rows,
       count(*) FILTER (WHERE a.id IS NULL) AS lost_records, count(*) FILTER (WHERE a.id IS NOT NULL AND a.state IS DISTINCT FROM b.state) AS reverted_records
FROM (SELECT invoice_id AS id, row(company_id, list_of_items, list_of_payments) AS state FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS n FROM raw_invoices WHERE invoice_id IS NOT NULL) WHERE n = 1) b LEFT JOIN (SELECT invoice_id AS id, row(company_id, list_of_items, list_of_payments) AS state FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS n FROM raw_invoices WHERE invoice_id IS NOT NULL AND NOT CAST(timezone('UTC', extraction_date) AS DATE) IS NOT DISTINCT FROM DATE '2024-09-22') WHERE n = 1) a USING (id)
