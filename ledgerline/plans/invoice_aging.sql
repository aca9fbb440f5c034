-- Open invoice balances per company by days overdue on 2024-09-22.
WITH i AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST,
            company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
        FROM raw_invoices WHERE invoice_id IS NOT NULL
    ) WHERE rn = 1
), due AS (
    SELECT invoice_id, due_date FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY terms_id DESC, due_date DESC NULLS LAST) AS n
        FROM invoice_terms
    ) WHERE n = 1
), b AS (
    SELECT company_id, DATE '2024-09-22' - CAST(timezone('UTC', due_date) AS DATE) AS age,
           coalesce((SELECT sum(x.quantity * x.price) FROM (SELECT unnest(list_of_items) AS x)), 0.0)
           - coalesce((SELECT sum(y.amount) FROM (SELECT unnest(list_of_payments) AS y)), 0.0) AS balance
    FROM i LEFT JOIN due USING (invoice_id) WHERE company_id IS NOT NULL
)
SELECT company_id, count(*) AS open_invoices, sum(balance) AS amount_due,
       coalesce(sum(balance) FILTER (WHERE age < 0), 0.0) AS not_due,
       coalesce(sum(balance) FILTER (WHERE age BETWEEN 0 AND 30), 0.0) AS days_0_30,
       coalesce(sum(balance) FILTER (WHERE age BETWEEN 31 AND 60), 0.0) AS days_31_60,
       coalesce(sum(balance) FILTER (WHERE age BETWEEN 61 AND 90), 0.0) AS days_61_90,
       coalesce(sum(balance) FILTER (WHERE age > 90), 0.0) AS days_over_90,
       coalesce(sum(balance) FILTER (WHERE age IS NULL), 0.0) AS no_due_date
FROM b WHERE balance > 0.005 GROUP BY company_id
