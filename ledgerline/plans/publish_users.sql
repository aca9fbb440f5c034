-- Production users: one current row per user_id.
SELECT user_id, email, default_company, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY extraction_date DESC NULLS LAST, email DESC NULLS LAST, default_company DESC NULLS LAST) AS rn
    FROM raw_users
) WHERE rn = 1
