-- uses: validate_custodian_transactions
SELECT * EXCLUDE (snapshot_date, problem),
       min(snapshot_date) OVER (PARTITION BY transaction_guid) AS first_seen,
       count(*) OVER (PARTITION BY transaction_guid) AS deliveries
FROM validate_custodian_transactions
WHERE problem IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_guid
    ORDER BY posted_at DESC NULLS LAST, snapshot_date DESC, amount DESC NULLS LAST, quantity DESC, trade_date DESC,
             account_code DESC, security_id1 DESC NULLS LAST, transaction_code DESC NULLS LAST
) = 1
