-- Invoices and payments of each company by date, with a running balance.
WITH i AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY extraction_date DESC NULLS LAST,
            company_id DESC NULLS LAST, list_of_items DESC NULLS LAST, list_of_payments DESC NULLS LAST) AS rn
        FROM raw_invoices WHERE invoice_id IS NOT NULL
    ) WHERE rn = 1 AND company_id IS NOT NULL
), t AS (
    SELECT invoice_id, issue_date FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY terms_id DESC, issue_date DESC NULLS LAST) AS n
        FROM invoice_terms
    ) WHERE n = 1
), entries AS (
    SELECT company_id, issue_date AS entry_date, 'invoice' AS kind, invoice_id, 0 AS place,
           coalesce((SELECT sum(x.quantity * x.price) FROM (SELECT unnest(list_of_items) AS x)), 0.0) AS amount
    FROM i LEFT JOIN t USING (invoice_id)
    UNION ALL
    SELECT company_id, p.date, 'payment', invoice_id, place, coalesce(-p.amount, 0.0)
    FROM (SELECT company_id, invoice_id, unnest(list_of_payments) AS p, generate_subscripts(list_of_payments, 1) AS place FROM i)
), numbered AS (
    SELECT *, row_number() OVER w AS entry, sum(amount) OVER w AS balance FROM entries
    WINDOW w AS (PARTITION BY company_id ORDER BY entry_date NULLS LAST, kind, invoice_id, place ROWS UNBOUNDED PRECEDING)
)
SELECT company_id, entry, entry_date, kind, invoice_id, amount, round(balance, 2) AS balance FROM numbered
