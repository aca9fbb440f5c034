-- Churn report after appending the export's readable Subscription documents,
-- stamped 2024-09-29 02:00 UTC, to the raw subscription history.
WITH sub AS (
    SELECT line FROM export_lines WHERE collection = 'Subscription'
), good AS (
    SELECT line FROM sub
    WHERE coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT'
      AND coalesce(json_type(line, '$."Subscription_ID"') IS NULL OR json_type(line, '$."Subscription_ID"') = 'NULL' OR (json_type(line, '$."Subscription_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."ui"') IS NULL OR json_type(line, '$."ui"') = 'NULL' OR (json_type(line, '$."ui"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."status"') IS NULL OR json_type(line, '$."status"') = 'NULL' OR (json_type(line, '$."status"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."subType"') IS NULL OR json_type(line, '$."subType"') = 'NULL' OR (json_type(line, '$."subType"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."billingPeriod"') IS NULL OR json_type(line, '$."billingPeriod"') = 'NULL' OR (json_type(line, '$."billingPeriod"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."startDate"') IS NULL OR json_type(line, '$."startDate"') = 'NULL' OR ((json_type(line, '$."startDate"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."startDate"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."startDate"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."endDate"') IS NULL OR json_type(line, '$."endDate"') = 'NULL' OR ((json_type(line, '$."endDate"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."endDate"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."endDate"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."nextBillingDate"') IS NULL OR json_type(line, '$."nextBillingDate"') = 'NULL' OR ((json_type(line, '$."nextBillingDate"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."nextBillingDate"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."nextBillingDate"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)
), batch AS (
    SELECT json_extract_string(line, '$."Subscription_ID"') AS subscription_id,
       json_extract_string(line, '$."ui"') AS company_id,
       json_extract_string(line, '$."status"') AS status,
       json_extract_string(line, '$."subType"') AS subscription_type,
       json_extract_string(line, '$."billingPeriod"') AS billing_period,
       CAST(json_extract_string(line, '$."startDate"') AS TIMESTAMPTZ) AS start_date,
       CAST(json_extract_string(line, '$."endDate"') AS TIMESTAMPTZ) AS end_date,
       CAST(json_extract_string(line, '$."nextBillingDate"') AS TIMESTAMPTZ) AS next_billing_date,
       TIMESTAMPTZ '2024-09-29 02:00:00+00' AS extraction_date
FROM good
), history AS (
    SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date FROM raw_subscriptions
    UNION ALL
    SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date FROM batch
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY extraction_date DESC NULLS LAST, company_id DESC NULLS LAST, status DESC NULLS LAST, subscription_type DESC NULLS LAST, billing_period DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, next_billing_date DESC NULLS LAST) AS rn FROM history
), current AS (
    SELECT CASE WHEN status IN ('active', 'cancelled', 'terminated') THEN status END AS status,
           CAST(timezone('UTC', start_date) AS DATE) AS start_day
    FROM ranked WHERE rn = 1
)
SELECT CAST(year(start_day) AS BIGINT) AS year,
       CAST(strftime(start_day, '%U') AS BIGINT) AS week,
       count(*) FILTER (WHERE status = 'active') AS total_new_subscriptions,
       count(*) FILTER (WHERE status = 'cancelled') AS total_cancelled_subscriptions,
       count(*) FILTER (WHERE status = 'terminated') AS total_terminated_subscriptions
FROM current
WHERE start_day IS NOT NULL
GROUP BY 1, 2
ORDER BY year DESC, week DESC
