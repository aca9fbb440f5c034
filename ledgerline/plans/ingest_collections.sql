-- Loaded and rejected export lines per collection.
WITH checked AS (
    SELECT line AS record, collection AS stage,
           CASE
           WHEN collection = 'User' THEN (
                CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (coalesce(json_type(line, '$."User_ID"') IS NULL OR json_type(line, '$."User_ID"') = 'NULL' OR (json_type(line, '$."User_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."email"') IS NULL OR json_type(line, '$."email"') = 'NULL' OR (json_type(line, '$."email"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."dci"') IS NULL OR json_type(line, '$."dci"') = 'NULL' OR (json_type(line, '$."dci"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)) THEN 'wrong_type' END)
           WHEN collection = 'Company' THEN (
                CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (coalesce(json_type(line, '$."Company_ID"') IS NULL OR json_type(line, '$."Company_ID"') = 'NULL' OR (json_type(line, '$."Company_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."owner"') IS NULL OR json_type(line, '$."owner"') = 'NULL' OR (json_type(line, '$."owner"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."c"') IS NULL OR json_type(line, '$."c"') = 'NULL' OR (json_type(line, '$."c"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."co"') IS NULL OR json_type(line, '$."co"') = 'NULL' OR (json_type(line, '$."co"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."st"') IS NULL OR json_type(line, '$."st"') = 'NULL' OR (json_type(line, '$."st"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."cr"') IS NULL OR json_type(line, '$."cr"') = 'NULL' OR (json_type(line, '$."cr"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."email"') IS NULL OR json_type(line, '$."email"') = 'NULL' OR (json_type(line, '$."email"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)) THEN 'wrong_type' END)
           WHEN collection = 'Subscription' THEN (
                CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (coalesce(json_type(line, '$."Subscription_ID"') IS NULL OR json_type(line, '$."Subscription_ID"') = 'NULL' OR (json_type(line, '$."Subscription_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."ui"') IS NULL OR json_type(line, '$."ui"') = 'NULL' OR (json_type(line, '$."ui"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."status"') IS NULL OR json_type(line, '$."status"') = 'NULL' OR (json_type(line, '$."status"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."subType"') IS NULL OR json_type(line, '$."subType"') = 'NULL' OR (json_type(line, '$."subType"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."billingPeriod"') IS NULL OR json_type(line, '$."billingPeriod"') = 'NULL' OR (json_type(line, '$."billingPeriod"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."startDate"') IS NULL OR json_type(line, '$."startDate"') = 'NULL' OR ((json_type(line, '$."startDate"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."startDate"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."startDate"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."endDate"') IS NULL OR json_type(line, '$."endDate"') = 'NULL' OR ((json_type(line, '$."endDate"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."endDate"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."endDate"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."nextBillingDate"') IS NULL OR json_type(line, '$."nextBillingDate"') = 'NULL' OR ((json_type(line, '$."nextBillingDate"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."nextBillingDate"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."nextBillingDate"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)) THEN 'wrong_type' END)
           WHEN collection = 'Subscription_Payments' THEN (
                CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (coalesce(json_type(line, '$."Subscription_Payments_ID"') IS NULL OR json_type(line, '$."Subscription_Payments_ID"') = 'NULL' OR (json_type(line, '$."Subscription_Payments_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."Subscription_ID"') IS NULL OR json_type(line, '$."Subscription_ID"') = 'NULL' OR (json_type(line, '$."Subscription_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."date"') IS NULL OR json_type(line, '$."date"') = 'NULL' OR ((json_type(line, '$."date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."date"') AS TIMESTAMPTZ) IS NOT NULL)), false) AND coalesce(json_type(line, '$."billingPeriod"') IS NULL OR json_type(line, '$."billingPeriod"') = 'NULL' OR (json_type(line, '$."billingPeriod"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."amount"') IS NULL OR json_type(line, '$."amount"') = 'NULL' OR (json_type(line, '$."amount"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')), false) AND coalesce(json_type(line, '$."tax"') IS NULL OR json_type(line, '$."tax"') = 'NULL' OR (json_type(line, '$."tax"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')), false) AND coalesce(json_type(line, '$."totalExcludingTax"') IS NULL OR json_type(line, '$."totalExcludingTax"') = 'NULL' OR (json_type(line, '$."totalExcludingTax"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')), false) AND coalesce(json_type(line, '$."status"') IS NULL OR json_type(line, '$."status"') = 'NULL' OR (json_type(line, '$."status"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)) THEN 'wrong_type' END)
           WHEN collection = 'Invoice' THEN (
                CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (coalesce(json_type(line, '$."Invoice_ID"') IS NULL OR json_type(line, '$."Invoice_ID"') = 'NULL' OR (json_type(line, '$."Invoice_ID"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."ui"') IS NULL OR json_type(line, '$."ui"') = 'NULL' OR (json_type(line, '$."ui"') = 'VARCHAR'), false) AND coalesce(json_type(line, '$."it"') IS NULL OR json_type(line, '$."it"') = 'NULL' OR ((json_type(line, '$."it"') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_type(line, '$."it"[*]'), lambda x: x IN ('OBJECT', 'NULL'))), true) AND coalesce(list_bool_and(list_transform(json_type(line, '$."it"[*]."name"'), lambda x: x IS NULL OR x IN ('VARCHAR', 'NULL'))), true) AND coalesce(list_bool_and(list_transform(json_type(line, '$."it"[*]."quantity"'), lambda x: x IS NULL OR x IN ('UBIGINT', 'BIGINT', 'NULL'))), true) AND coalesce(list_bool_and(list_transform(json_type(line, '$."it"[*]."price"'), lambda x: x IS NULL OR x IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'))), true))), false) AND coalesce(json_type(line, '$."pm"') IS NULL OR json_type(line, '$."pm"') = 'NULL' OR ((json_type(line, '$."pm"') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_type(line, '$."pm"[*]'), lambda x: x IN ('OBJECT', 'NULL'))), true) AND coalesce(list_bool_and(list_transform(json_type(line, '$."pm"[*]."amount"'), lambda x: x IS NULL OR x IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'))), true) AND coalesce(list_bool_and(list_transform(list_zip(json_type(line, '$."pm"[*]."date"'), json_extract_string(line, '$."pm"[*]."date"')), lambda x: x[1] IS NULL OR x[1] = 'NULL' OR (x[1] = 'VARCHAR' AND regexp_matches(x[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(x[2] AS TIMESTAMPTZ) IS NOT NULL))), true))), false) AND coalesce(json_type(line, '$."extraction_date"') IS NULL OR json_type(line, '$."extraction_date"') = 'NULL' OR ((json_type(line, '$."extraction_date"') = 'VARCHAR' AND regexp_matches(json_extract_string(line, '$."extraction_date"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') AND try_cast(json_extract_string(line, '$."extraction_date"') AS TIMESTAMPTZ) IS NOT NULL)), false)) THEN 'wrong_type' END)
           ELSE 'malformed' END AS reason
    FROM export_lines
)
SELECT stage AS collection, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM checked GROUP BY 1
