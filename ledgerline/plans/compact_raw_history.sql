-- Rows that are their key's first, last, or unlike the one before.
SELECT 'users' AS table_name, (SELECT count(*) FROM raw_users) AS rows_before, count(*) FILTER (WHERE stays) AS rows_after FROM (
    SELECT row_number() OVER w = 1 OR lead(true) OVER w IS NULL OR email IS DISTINCT FROM lag(email) OVER w OR default_company IS DISTINCT FROM lag(default_company) OVER w AS stays
    FROM (SELECT DISTINCT * FROM raw_users)
    WINDOW w AS (PARTITION BY user_id ORDER BY extraction_date NULLS FIRST, email NULLS FIRST, default_company NULLS FIRST))
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM raw_companies) AS rows_before, count(*) FILTER (WHERE stays) AS rows_after FROM (
    SELECT row_number() OVER w = 1 OR lead(true) OVER w IS NULL OR owner IS DISTINCT FROM lag(owner) OVER w OR company_name IS DISTINCT FROM lag(company_name) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w OR email IS DISTINCT FROM lag(email) OVER w AS stays
    FROM (SELECT DISTINCT * FROM raw_companies)
    WINDOW w AS (PARTITION BY company_id ORDER BY extraction_date NULLS FIRST, owner NULLS FIRST, company_name NULLS FIRST, country NULLS FIRST, state NULLS FIRST, currency NULLS FIRST, email NULLS FIRST))
UNION ALL
SELECT 'subscriptions' AS table_name, (SELECT count(*) FROM raw_subscriptions) AS rows_before, count(*) FILTER (WHERE stays) AS rows_after FROM (
    SELECT row_number() OVER w = 1 OR lead(true) OVER w IS NULL OR company_id IS DISTINCT FROM lag(company_id) OVER w OR status IS DISTINCT FROM lag(status) OVER w OR subscription_type IS DISTINCT FROM lag(subscription_type) OVER w OR billing_period IS DISTINCT FROM lag(billing_period) OVER w OR start_date IS DISTINCT FROM lag(start_date) OVER w OR end_date IS DISTINCT FROM lag(end_date) OVER w OR next_billing_date IS DISTINCT FROM lag(next_billing_date) OVER w AS stays
    FROM (SELECT DISTINCT * FROM raw_subscriptions)
    WINDOW w AS (PARTITION BY subscription_id ORDER BY extraction_date NULLS FIRST, company_id NULLS FIRST, status NULLS FIRST, subscription_type NULLS FIRST, billing_period NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST, next_billing_date NULLS FIRST))
UNION ALL
SELECT 'subscription_payments' AS table_name, (SELECT count(*) FROM raw_subscription_payments) AS rows_before, count(*) FILTER (WHERE stays) AS rows_after FROM (
    SELECT row_number() OVER w = 1 OR lead(true) OVER w IS NULL OR subscription_id IS DISTINCT FROM lag(subscription_id) OVER w OR date IS DISTINCT FROM lag(date) OVER w OR billing_period IS DISTINCT FROM lag(billing_period) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w OR tax IS DISTINCT FROM lag(tax) OVER w OR total_excluding_tax IS DISTINCT FROM lag(total_excluding_tax) OVER w OR status IS DISTINCT FROM lag(status) OVER w AS stays
    FROM (SELECT DISTINCT * FROM raw_subscription_payments)
    WINDOW w AS (PARTITION BY subscription_payments_id ORDER BY extraction_date NULLS FIRST, subscription_id NULLS FIRST, date NULLS FIRST, billing_period NULLS FIRST, amount NULLS FIRST, tax NULLS FIRST, total_excluding_tax NULLS FIRST, status NULLS FIRST))
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM raw_invoices) AS rows_before, count(*) FILTER (WHERE stays) AS rows_after FROM (
    SELECT row_number() OVER w = 1 OR lead(true) OVER w IS NULL OR company_id IS DISTINCT FROM lag(company_id) OVER w OR list_of_items IS DISTINCT FROM lag(list_of_items) OVER w OR list_of_payments IS DISTINCT FROM lag(list_of_payments) OVER w AS stays
    FROM (SELECT DISTINCT * FROM raw_invoices)
    WINDOW w AS (PARTITION BY invoice_id ORDER BY extraction_date NULLS FIRST, company_id NULLS FIRST, list_of_items NULLS FIRST, list_of_payments NULLS FIRST))
