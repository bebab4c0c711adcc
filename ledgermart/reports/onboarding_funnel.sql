WITH actions AS (
    SELECT customer_id, 'app ' || event_type AS action, event_timestamp AS moment FROM customer_events
    UNION ALL
    SELECT customer_id, 'purchase', transaction_timestamp FROM purchases
), histories AS (
    SELECT
        registration_date,
        min(moment) FILTER (action = 'app account_creation_success') AS opened_at,
        list(moment) FILTER (action = 'app user_login') AS logins,
        list(moment) FILTER (action = 'purchase') AS buys,
        list(moment) FILTER (action = 'app cashback_selection_updated') AS choices
    FROM stg_customers c
    LEFT JOIN actions a
        ON a.customer_id = c.customer_id AND moment >= registration_date AND moment < registration_date + 30
    WHERE registration_date >= DATE '2023-10-01'
    GROUP BY c.customer_id, registration_date
), second_step AS (
    SELECT *, list_min([t FOR t IN logins IF t >= opened_at]) AS logged_in_at FROM histories
), third_step AS (
    SELECT *, list_min([t FOR t IN buys IF t >= logged_in_at]) AS bought_at FROM second_step
)
SELECT
    date_trunc('month', registration_date)::DATE AS cohort_month,
    count(*) AS registered,
    count(opened_at) AS opened_account,
    count(logged_in_at) AS logged_in,
    count(bought_at) AS purchased,
    count(*) FILTER (list_max(choices) >= bought_at) AS chose_cashback
FROM third_step
GROUP BY ALL
