-- The 100 item names with the highest billed value on current invoices.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
), items AS (
    SELECT invoice_id, unnest(list_of_items) AS e FROM i WHERE invoice_id IS NOT NULL
), per_name AS (
    SELECT e.name AS name,
           coalesce(sum(CASE WHEN e.quantity IS NOT NULL AND e.price IS NOT NULL
                             THEN e.quantity * e.price END), 0.0) AS revenue,
           CAST(sum(e.quantity) AS BIGINT) AS quantity,
           count(DISTINCT invoice_id) AS invoices
    FROM items WHERE e.name IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, name) AS BIGINT) AS rank, name, revenue,
       quantity, invoices
FROM per_name ORDER BY revenue DESC, name LIMIT 100
