-- uses: custodian_positions
SELECT * EXCLUDE (snapshot_date)
FROM custodian_positions
WHERE snapshot_date = (SELECT max(snapshot_date) FROM custodian_lots)
