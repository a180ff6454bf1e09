-- The days of the custodian's position files, with their neighbours.
SELECT snapshot_date,
       row_number() OVER by_day AS day_no,
       lag(snapshot_date) OVER by_day AS previous_day,
       lead(snapshot_date) OVER by_day AS next_day
FROM (SELECT DISTINCT snapshot_date FROM custodian_lots)
WINDOW by_day AS (ORDER BY snapshot_date)
