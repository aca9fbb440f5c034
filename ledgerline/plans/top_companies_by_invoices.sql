-- The 20 companies issuing the most current invoices, with their share.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
), keyed AS (SELECT * FROM i WHERE invoice_id IS NOT NULL
), per_company AS (
    SELECT company_id, count(*) AS invoices FROM keyed WHERE company_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY invoices DESC, company_id) AS BIGINT) AS rank, company_id,
       invoices, invoices / (SELECT count(*) FROM keyed) AS share
FROM per_company ORDER BY invoices DESC, company_id LIMIT 20
