-- uses: valued_transfers_by_base
SELECT * EXCLUDE (base, day_rate) FROM valued_transfers_by_base WHERE base = 'USD'
