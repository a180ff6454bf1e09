-- uses: unit_gaps, upsert_custodian_transactions
WITH counted AS (
    SELECT *, (SELECT count(*) FROM book_transactions WHERE is_cancelled = 'f' AND origin_id = transaction_guid || '-1') AS loads
    FROM upsert_custodian_transactions
), expected AS (
    SELECT account_id, security_id, -surplus AS gap, count(*) FILTER (loads <> 1) AS suspects,
           coalesce(sum(quantity::DECIMAL(25, 8) * (1 - loads)::INTEGER), 0) AS effect
    FROM unit_gaps
    LEFT JOIN counted ON account_code = account_id AND security_id1 = if(security_id = 'USD', 'CASH-ID', security_id)
    GROUP BY ALL
)
SELECT account_id, security_id, gap::VARCHAR::DOUBLE AS gap_units, effect::VARCHAR::DOUBLE AS expected_gap, suspects,
       suspects > 0 AND abs(gap - effect) < 0.10 AS explained
FROM expected
