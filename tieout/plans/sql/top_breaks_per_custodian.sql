-- uses: broken_holdings
SELECT custodian,
       (row_number() OVER (PARTITION BY custodian ORDER BY mv_diff DESC, account_id, security_id))::INTEGER AS place,
       account_id, security_id, mv_diff
FROM broken_holdings
LEFT JOIN (
    SELECT account_code AS account_id, min(custodian_name) AS custodian
    FROM custodian_accounts
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM custodian_accounts)
    GROUP BY ALL
) USING (account_id)
QUALIFY place <= 20
