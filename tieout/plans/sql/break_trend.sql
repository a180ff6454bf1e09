-- uses: break_episodes
SELECT snapshot_date,
       (SELECT count(*) FROM holding_days h WHERE h.snapshot_date = d.snapshot_date) AS holdings,
       (SELECT count(*) FROM holding_days h WHERE h.snapshot_date = d.snapshot_date AND broken) AS open_breaks,
       (SELECT count(*) FROM break_episodes WHERE opened_on = snapshot_date) AS new_breaks,
       (SELECT count(*) FROM break_episodes WHERE opened_on < snapshot_date AND snapshot_date <= last_seen_on) AS continuing_breaks,
       (SELECT count(*) FROM break_episodes WHERE fixed_on = snapshot_date) AS fixed_breaks
FROM custodian_days d
