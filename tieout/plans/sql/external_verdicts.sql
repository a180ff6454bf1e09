SELECT account AS account_id, instrument AS security_id, units_reconciled, price_reconciled, mv_clean_reconciled AS mv_reconciled
FROM external_recon
WHERE file_path = (SELECT min(file_path) FROM external_recon WHERE NOT regexp_matches(file_path, 'archive|breaking|exception'))
