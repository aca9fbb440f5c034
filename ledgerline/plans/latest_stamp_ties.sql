-- Keys whose newest stamp is shared by differing rows.
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM raw_users WHERE user_id IS NOT NULL),
  top AS (SELECT user_id, max(extraction_date) AS ts FROM d GROUP BY 1)
  SELECT 'users' AS table_name, d.user_id AS record_id, top.ts AS extraction_date,
         count(*) AS versions
  FROM d JOIN top ON d.user_id = top.user_id AND d.extraction_date IS NOT DISTINCT FROM top.ts
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM raw_companies WHERE company_id IS NOT NULL),
  top AS (SELECT company_id, max(extraction_date) AS ts FROM d GROUP BY 1)
  SELECT 'companies' AS table_name, d.company_id AS record_id, top.ts AS extraction_date,
         count(*) AS versions
  FROM d JOIN top ON d.company_id = top.company_id AND d.extraction_date IS NOT DISTINCT FROM top.ts
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM raw_subscriptions WHERE subscription_id IS NOT NULL),
  top AS (SELECT subscription_id, max(extraction_date) AS ts FROM d GROUP BY 1)
  SELECT 'subscriptions' AS table_name, d.subscription_id AS record_id, top.ts AS extraction_date,
         count(*) AS versions
  FROM d JOIN top ON d.subscription_id = top.subscription_id AND d.extraction_date IS NOT DISTINCT FROM top.ts
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM raw_subscription_payments WHERE subscription_payments_id IS NOT NULL),
  top AS (SELECT subscription_payments_id, max(extraction_date) AS ts FROM d GROUP BY 1)
  SELECT 'subscription_payments' AS table_name, d.subscription_payments_id AS record_id, top.ts AS extraction_date,
         count(*) AS versions
  FROM d JOIN top ON d.subscription_payments_id = top.subscription_payments_id AND d.extraction_date IS NOT DISTINCT FROM top.ts
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM raw_invoices WHERE invoice_id IS NOT NULL),
  top AS (SELECT invoice_id, max(extraction_date) AS ts FROM d GROUP BY 1)
  SELECT 'invoices' AS table_name, d.invoice_id AS record_id, top.ts AS extraction_date,
         count(*) AS versions
  FROM d JOIN top ON d.invoice_id = top.invoice_id AND d.extraction_date IS NOT DISTINCT FROM top.ts
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
