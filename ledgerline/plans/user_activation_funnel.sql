-- Users by signup month, and how many of them went on to each step.
WITH u AS (SELECT DISTINCT user_id FROM raw_users WHERE user_id IS NOT NULL),
c AS (SELECT company_id, arg_max(owner, k) AS owner FROM (SELECT *, row_number() OVER (ORDER BY extraction_date NULLS FIRST,
    owner NULLS FIRST, company_name NULLS FIRST, country NULLS FIRST, state NULLS FIRST, currency NULLS FIRST, email NULLS FIRST) AS k FROM raw_companies)
    WHERE company_id IS NOT NULL AND (company_id, k) IN (SELECT (company_id, max(k)) FROM (SELECT *, row_number() OVER (ORDER BY extraction_date NULLS FIRST,
    owner NULLS FIRST, company_name NULLS FIRST, country NULLS FIRST, state NULLS FIRST, currency NULLS FIRST, email NULLS FIRST) AS k FROM raw_companies) GROUP BY company_id)
    GROUP BY company_id),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST,
    company_id DESC NULLS LAST) AS n FROM raw_invoices WHERE invoice_id IS NOT NULL) WHERE n = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST,
    company_id DESC NULLS LAST) AS n FROM raw_subscriptions WHERE subscription_id IS NOT NULL) WHERE n = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST,
    subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST,
    total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS n FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL) WHERE n = 1)
SELECT CAST(date_trunc('month', timezone('UTC', to_timestamp(CASE WHEN regexp_full_match(user_id, '[0-9a-fA-F]{24}')
           THEN CAST('0x' || user_id[1:8] AS BIGINT) END))) AS DATE) AS signup_month,
       count(*) AS users,
       count(*) FILTER (WHERE user_id IN (SELECT owner FROM c WHERE owner IS NOT NULL)) AS with_company,
       count(*) FILTER (WHERE user_id IN (SELECT owner FROM c JOIN i USING (company_id) WHERE owner IS NOT NULL)) AS invoicing,
       count(*) FILTER (WHERE user_id IN (SELECT owner FROM c JOIN s USING (company_id) WHERE owner IS NOT NULL)) AS subscribed,
       count(*) FILTER (WHERE user_id IN (SELECT owner FROM c JOIN s USING (company_id) JOIN p USING (subscription_id)
           WHERE owner IS NOT NULL AND p.status = 'success')) AS paying
FROM u GROUP BY 1
