-- Production invoices: one current row per invoice_id.
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
