-- Item rows flattened from every appended invoice row.
SELECT invoice_id, e.name AS item_name, e.quantity AS quantity, e.price AS price
FROM (SELECT invoice_id, unnest(list_of_items) AS e FROM raw_invoices)
