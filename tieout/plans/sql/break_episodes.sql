-- uses: holding_days
SELECT account_id, security_id, min(snapshot_date) AS opened_on, max(snapshot_date) AS last_seen_on,
       last(next_day ORDER BY day_no) AS fixed_on, count(*)::INTEGER AS days_open, max(mv_diff) AS max_mv_diff,
       (row_number() OVER (PARTITION BY account_id, security_id ORDER BY min(snapshot_date)))::INTEGER AS episode_no
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY account_id, security_id ORDER BY day_no) AS run
    FROM holding_days
    WHERE broken
)
GROUP BY account_id, security_id, run
