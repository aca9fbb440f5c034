-- Keys the newest snapshot day of their table no longer holds.
SELECT * FROM (
  WITH d AS (SELECT user_id, extraction_date FROM raw_users WHERE user_id IS NOT NULL AND extraction_date IS NOT NULL)
  SELECT 'users' AS table_name, user_id AS record_id, max(extraction_date) AS last_seen
  FROM d GROUP BY 1, 2
  HAVING max(CAST(timezone('UTC', extraction_date) AS DATE)) < (SELECT max(CAST(timezone('UTC', extraction_date) AS DATE)) FROM d))
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT company_id, extraction_date FROM raw_companies WHERE company_id IS NOT NULL AND extraction_date IS NOT NULL)
  SELECT 'companies' AS table_name, company_id AS record_id, max(extraction_date) AS last_seen
  FROM d GROUP BY 1, 2
  HAVING max(CAST(timezone('UTC', extraction_date) AS DATE)) < (SELECT max(CAST(timezone('UTC', extraction_date) AS DATE)) FROM d))
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT subscription_id, extraction_date FROM raw_subscriptions WHERE subscription_id IS NOT NULL AND extraction_date IS NOT NULL)
  SELECT 'subscriptions' AS table_name, subscription_id AS record_id, max(extraction_date) AS last_seen
  FROM d GROUP BY 1, 2
  HAVING max(CAST(timezone('UTC', extraction_date) AS DATE)) < (SELECT max(CAST(timezone('UTC', extraction_date) AS DATE)) FROM d))
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT subscription_payments_id, extraction_date FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL AND extraction_date IS NOT NULL)
  SELECT 'subscription_payments' AS table_name, subscription_payments_id AS record_id, max(extraction_date) AS last_seen
  FROM d GROUP BY 1, 2
  HAVING max(CAST(timezone('UTC', extraction_date) AS DATE)) < (SELECT max(CAST(timezone('UTC', extraction_date) AS DATE)) FROM d))
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT invoice_id, extraction_date FROM raw_invoices WHERE invoice_id IS NOT NULL AND extraction_date IS NOT NULL)
  SELECT 'invoices' AS table_name, invoice_id AS record_id, max(extraction_date) AS last_seen
  FROM d GROUP BY 1, 2
  HAVING max(CAST(timezone('UTC', extraction_date) AS DATE)) < (SELECT max(CAST(timezone('UTC', extraction_date) AS DATE)) FROM d))
