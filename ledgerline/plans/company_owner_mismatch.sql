-- Current companies whose owner's default company is another company.
WITH c AS (
SELECT company_id, owner, company_name, country, state, currency, email, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY company_id
        ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS rn
    FROM raw_companies
) WHERE rn = 1
), u AS (
SELECT user_id, email, default_company, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY extraction_date DESC NULLS LAST, email DESC NULLS LAST, default_company DESC NULLS LAST) AS rn
    FROM raw_users
) WHERE rn = 1
)
SELECT c.company_id, c.owner, u.default_company AS owner_default_company
FROM c JOIN u ON c.owner = u.user_id
WHERE c.company_id IS NOT NULL AND u.default_company IS NOT NULL
  AND u.default_company <> c.company_id
