-- One row per line item of each current invoice, with a positional id.
WITH current AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
), items AS (
    SELECT invoice_id, extraction_date, unnest(list_of_items) AS e,
           generate_subscripts(list_of_items, 1) AS pos
    FROM current
)
SELECT invoice_id || ':' || CAST(pos - 1 AS VARCHAR) AS item_id, e.name AS name,
       e.quantity AS quantity, e.price AS price, extraction_date
FROM items
