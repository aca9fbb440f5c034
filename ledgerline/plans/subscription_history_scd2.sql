-- Validity intervals of each subscription's distinct consecutive states.
WITH v AS (
    SELECT DISTINCT * FROM raw_subscriptions
    WHERE subscription_id IS NOT NULL AND extraction_date IS NOT NULL
), o AS (
    SELECT *, row_number() OVER w AS n,
           lag(company_id) OVER w AS prev_company_id, lag(status) OVER w AS prev_status, lag(subscription_type) OVER w AS prev_subscription_type, lag(billing_period) OVER w AS prev_billing_period, lag(start_date) OVER w AS prev_start_date, lag(end_date) OVER w AS prev_end_date, lag(next_billing_date) OVER w AS prev_next_billing_date
    FROM v WINDOW w AS (PARTITION BY subscription_id ORDER BY extraction_date ASC NULLS FIRST, company_id ASC NULLS FIRST, status ASC NULLS FIRST, subscription_type ASC NULLS FIRST, billing_period ASC NULLS FIRST, start_date ASC NULLS FIRST, end_date ASC NULLS FIRST, next_billing_date ASC NULLS FIRST)
), runs AS (
    SELECT subscription_id, company_id, status, subscription_type, billing_period, start_date, end_date, next_billing_date, extraction_date AS valid_from
    FROM o WHERE n = 1 OR NOT (company_id IS NOT DISTINCT FROM prev_company_id AND status IS NOT DISTINCT FROM prev_status AND subscription_type IS NOT DISTINCT FROM prev_subscription_type AND billing_period IS NOT DISTINCT FROM prev_billing_period AND start_date IS NOT DISTINCT FROM prev_start_date AND end_date IS NOT DISTINCT FROM prev_end_date AND next_billing_date IS NOT DISTINCT FROM prev_next_billing_date)
)
SELECT *, lead(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from) IS NULL AS is_current
FROM runs
