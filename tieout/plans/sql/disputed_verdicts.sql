-- uses: reconcile_positions, external_verdicts
WITH verdicts AS (
    SELECT side, account_id, security_id, metric,
           CASE WHEN bool_or(NOT flag) THEN 'broken' WHEN bool_or(flag) THEN 'reconciled' ELSE 'unjudged' END AS verdict
    FROM (
        SELECT *, unnest(['units', 'price', 'mv']) AS metric, unnest([units_reconciled, price_reconciled, mv_reconciled]) AS flag
        FROM (SELECT 'own' AS side, * FROM reconcile_positions UNION ALL BY NAME SELECT 'external' AS side, * FROM external_verdicts)
    )
    WHERE account_id IS NOT NULL AND security_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, security_id, metric, coalesce(o.verdict, 'absent') AS own_verdict, coalesce(e.verdict, 'absent') AS external_verdict
FROM (FROM verdicts WHERE side = 'own') o FULL JOIN (FROM verdicts WHERE side = 'external') e USING (account_id, security_id, metric)
WHERE (own_verdict = 'broken') <> (external_verdict = 'broken')
