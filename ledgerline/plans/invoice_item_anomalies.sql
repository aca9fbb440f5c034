-- Items of current invoices with missing or impossible quantity or price.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
), items AS (
    SELECT invoice_id, unnest(list_of_items) AS e, generate_subscripts(list_of_items, 1) - 1 AS position
    FROM i
), checked AS (
    SELECT invoice_id, CAST(position AS BIGINT) AS position, e.name AS name, e.quantity AS quantity,
           e.price AS price,
           CASE WHEN e.quantity IS NULL THEN 'quantity_missing'
                WHEN e.quantity <= 0 THEN 'quantity_not_positive'
                WHEN e.price IS NULL THEN 'price_missing'
                WHEN e.price < 0 THEN 'price_negative' END AS issue
    FROM items
)
SELECT * FROM checked WHERE issue IS NOT NULL
