-- Normalised email addresses (trimmed, NFC, lower case) held by two or more
-- current users, with the sorted list of their ids.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY extraction_date DESC NULLS LAST, email DESC NULLS LAST,
                 default_company DESC NULLS LAST) AS rn
    FROM raw_users
), current AS (
    SELECT user_id,
           nullif(lower(nfc_normalize(regexp_replace(email, '^\s+|\s+$', '', 'g'))), '') AS email_normalized
    FROM ranked WHERE rn = 1 AND user_id IS NOT NULL
)
SELECT email_normalized, count(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM current WHERE email_normalized IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
