-- Money collected per company and UTC month of payment.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
), pay AS (
    SELECT company_id, unnest(list_of_payments) AS e FROM i
    WHERE invoice_id IS NOT NULL AND company_id IS NOT NULL
)
SELECT company_id, CAST(date_trunc('month', CAST(timezone('UTC', e.date) AS DATE)) AS DATE) AS month, count(*) AS payments,
       coalesce(sum(e.amount), 0.0) AS collected
FROM pay WHERE e.date IS NOT NULL
GROUP BY 1, 2
