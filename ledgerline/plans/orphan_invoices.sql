-- Current invoices issued by a company never seen in raw_companies.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
)
SELECT invoice_id, company_id FROM i
WHERE company_id IS NOT NULL
  AND company_id NOT IN (SELECT company_id FROM raw_companies WHERE company_id IS NOT NULL)
