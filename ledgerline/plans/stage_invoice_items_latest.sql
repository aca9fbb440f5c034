-- Item rows of the latest version of each invoice.
WITH current AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
)
SELECT invoice_id, e.name AS item_name, e.quantity AS quantity, e.price AS price
FROM (SELECT invoice_id, unnest(list_of_items) AS e FROM current)
