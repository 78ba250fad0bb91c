-- uses: profile_screens, forward_returns
WITH picks AS (
    SELECT profile_id, date_trunc('month', run_date) AS bought, exit_date, gross_return
    FROM profile_screens JOIN forward_returns USING (run_date, code)
), best AS (
    SELECT month_start, profile_id, count(*) AS n_train, avg(gross_return) AS train_return
    FROM (SELECT DISTINCT date_trunc('month', run_date)::DATE AS month_start FROM run_schedule)
    JOIN picks ON exit_date < month_start
    GROUP BY month_start, profile_id
    QUALIFY max(train_return) OVER (PARTITION BY month_start) - train_return <= 1e-9
)
SELECT c.*, count(gross_return) AS n_test, avg(gross_return) AS test_return
FROM (FROM best QUALIFY profile_id = min(profile_id) OVER (PARTITION BY month_start)) c
LEFT JOIN picks p ON p.profile_id = c.profile_id AND bought = month_start
GROUP BY ALL
