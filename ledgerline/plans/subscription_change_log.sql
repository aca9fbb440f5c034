-- Subscription versions that differ from the version before them.
WITH v AS (
    SELECT DISTINCT * FROM raw_subscriptions
    WHERE subscription_id IS NOT NULL AND extraction_date IS NOT NULL
), o AS (
    SELECT *, row_number() OVER w AS n,
           lag(company_id) OVER w AS prev_company_id, lag(status) OVER w AS prev_status, lag(subscription_type) OVER w AS prev_subscription_type, lag(billing_period) OVER w AS prev_billing_period, lag(start_date) OVER w AS prev_start_date, lag(end_date) OVER w AS prev_end_date, lag(next_billing_date) OVER w AS prev_next_billing_date
    FROM v WINDOW w AS (PARTITION BY subscription_id ORDER BY extraction_date ASC NULLS FIRST, company_id ASC NULLS FIRST, status ASC NULLS FIRST, subscription_type ASC NULLS FIRST, billing_period ASC NULLS FIRST, start_date ASC NULLS FIRST, end_date ASC NULLS FIRST, next_billing_date ASC NULLS FIRST)
), c AS (
    SELECT subscription_id, extraction_date,
           list_filter([CASE WHEN company_id IS DISTINCT FROM prev_company_id THEN 'company_id' END, CASE WHEN status IS DISTINCT FROM prev_status THEN 'status' END, CASE WHEN subscription_type IS DISTINCT FROM prev_subscription_type THEN 'subscription_type' END, CASE WHEN billing_period IS DISTINCT FROM prev_billing_period THEN 'billing_period' END, CASE WHEN start_date IS DISTINCT FROM prev_start_date THEN 'start_date' END, CASE WHEN end_date IS DISTINCT FROM prev_end_date THEN 'end_date' END, CASE WHEN next_billing_date IS DISTINCT FROM prev_next_billing_date THEN 'next_billing_date' END], lambda x: x IS NOT NULL) AS changed_columns,
           prev_status AS old_status, status AS new_status
    FROM o WHERE n > 1
)
SELECT * FROM c WHERE len(changed_columns) > 0
