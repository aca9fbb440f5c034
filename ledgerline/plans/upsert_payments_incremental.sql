-- Production payments after merging the export's readable payment documents
-- stamped 2024-09-29 02:00 UTC; status then validated.
WITH lines AS (
    SELECT line, CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (coalesce(json_type(line, '$."Subscription_Payments_ID"') IS NULL OR json_type(line, '$."Subscription_Payments_ID"') = 'NULL' OR (json_type(line, '$."Subscription_Payments_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."Subscription_ID"') IS NULL OR json_type(line, '$."Subscription_ID"') = 'NULL' OR (json_type(line, '$."Subscription_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."date"') IS NULL OR json_type(line, '$."date"') = 'NULL' OR ((json_type(line, '$."date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."date"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."billingPeriod"') IS NULL OR json_type(line, '$."billingPeriod"') = 'NULL' OR (json_type(line, '$."billingPeriod"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."amount"') IS NULL OR json_type(line, '$."amount"') = 'NULL' OR (json_type(line, '$."amount"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')), false) AND coalesce(json_type(line, '$."tax"') IS NULL OR json_type(line, '$."tax"') = 'NULL' OR (json_type(line, '$."tax"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')), false) AND coalesce(json_type(line, '$."totalExcludingTax"') IS NULL OR json_type(line, '$."totalExcludingTax"') = 'NULL' OR (json_type(line, '$."totalExcludingTax"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')), false) AND coalesce(json_type(line, '$."status"') IS NULL OR json_type(line, '$."status"') = 'NULL' OR (json_type(line, '$."status"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)) THEN 'wrong_type' END AS reason
    FROM export_lines WHERE collection = 'Subscription_Payments'
), batch AS (
    SELECT json_extract_string(line, '$."Subscription_Payments_ID"') AS subscription_payments_id,
           json_extract_string(line, '$."Subscription_ID"') AS subscription_id,
           CAST(json_extract_string(line, '$."date"') AS TIMESTAMPTZ) AS date,
           json_extract_string(line, '$."billingPeriod"') AS billing_period,
           CAST(json_extract_string(line, '$."amount"') AS DOUBLE) AS amount,
           CAST(json_extract_string(line, '$."tax"') AS DOUBLE) AS tax,
           CAST(json_extract_string(line, '$."totalExcludingTax"') AS DOUBLE) AS total_excluding_tax,
           json_extract_string(line, '$."status"') AS status,
           TIMESTAMPTZ '2024-09-29 02:00:00+00' AS extraction_date
    FROM lines WHERE reason IS NULL
), history AS (
    SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM raw_subscription_payments
    UNION ALL
    SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax, total_excluding_tax, status, extraction_date FROM batch
), current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_payments_id ORDER BY extraction_date DESC NULLS LAST, subscription_id DESC NULLS LAST, date DESC NULLS LAST, billing_period DESC NULLS LAST, amount DESC NULLS LAST, tax DESC NULLS LAST, total_excluding_tax DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM history
    ) WHERE rn = 1
)
SELECT subscription_payments_id, subscription_id, date, billing_period, amount, tax,
       total_excluding_tax,
       CASE WHEN status IN ('pending', 'success', 'failed') THEN status END AS status,
       extraction_date
FROM current
