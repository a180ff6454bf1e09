-- uses: position_breaks
SELECT account_id, security_id, max(mv_diff) AS mv_diff
FROM position_breaks
WHERE account_id IS NOT NULL AND security_id IS NOT NULL
GROUP BY ALL
