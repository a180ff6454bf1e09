-- uses: break_episodes
SELECT custodian,
       CASE WHEN days_open >= 30 THEN 30 WHEN days_open >= 10 THEN 10 WHEN days_open >= 5 THEN 5
            WHEN days_open >= 2 THEN 2 ELSE 1 END AS days_open_from,
       count(*) AS breaks, count(DISTINCT account_id) AS accounts, min(opened_on) AS oldest_since
FROM break_episodes
LEFT JOIN (
    SELECT account_code AS account_id, min(custodian_name) AS custodian
    FROM custodian_accounts
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM custodian_accounts)
    GROUP BY ALL
) USING (account_id)
WHERE fixed_on IS NULL
GROUP BY ALL
