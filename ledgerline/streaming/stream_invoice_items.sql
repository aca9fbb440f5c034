-- Final state of the stream_invoice_items stream: equal to the batch job over the same rows.
SELECT invoice_id, e.name AS item_name, e.quantity AS quantity, e.price AS price
FROM (SELECT invoice_id, unnest(list_of_items) AS e FROM raw_invoices)
