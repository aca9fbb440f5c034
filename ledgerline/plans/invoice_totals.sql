-- Per current invoice: items, item total, payments, amount paid, balance.
WITH i AS (
SELECT invoice_id, company_id, list_of_items, list_of_payments, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
    FROM raw_invoices
) WHERE rn = 1
), totals AS (
    SELECT invoice_id, company_id,
           CAST(coalesce(len(list_of_items), 0) AS BIGINT) AS item_count,
           coalesce((SELECT sum(x.quantity * x.price) FROM (SELECT unnest(list_of_items) AS x)
                     WHERE x.quantity IS NOT NULL AND x.price IS NOT NULL), 0.0) AS items_total,
           CAST(coalesce(len(list_of_payments), 0) AS BIGINT) AS payment_count,
           coalesce((SELECT sum(y.amount) FROM (SELECT unnest(list_of_payments) AS y)), 0.0) AS paid_total
    FROM i WHERE invoice_id IS NOT NULL
)
SELECT *, items_total - paid_total AS balance FROM totals
