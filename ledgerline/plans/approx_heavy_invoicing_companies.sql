-- Companies issuing at least one percent of all raw invoice rows, with their
-- exact row counts (rows with NULL company_id count in the total only).
SELECT company_id, count(*) AS rows
FROM raw_invoices
WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_invoices)
