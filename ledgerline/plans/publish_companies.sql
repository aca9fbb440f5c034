-- Production companies: one current row per company_id.
SELECT company_id, owner, company_name, country, state, currency, email, extraction_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY company_id
        ORDER BY extraction_date DESC NULLS LAST, owner DESC NULLS LAST, company_name DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, currency DESC NULLS LAST, email DESC NULLS LAST) AS rn
    FROM raw_companies
) WHERE rn = 1
