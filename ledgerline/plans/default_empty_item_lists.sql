-- Raw invoices with a NULL item list replaced by an empty list.
SELECT invoice_id, company_id,
       coalesce(list_of_items, CAST([] AS STRUCT(name VARCHAR, quantity BIGINT, price DOUBLE)[])) AS list_of_items,
       list_of_payments, extraction_date
FROM raw_invoices
