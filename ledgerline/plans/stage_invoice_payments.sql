-- Payment rows flattened from every appended invoice row, dates as UTC days.
SELECT invoice_id, e.amount AS payment_amount, CAST(timezone('UTC', e.date) AS DATE) AS payment_date
FROM (SELECT invoice_id, unnest(list_of_payments) AS e FROM raw_invoices)
