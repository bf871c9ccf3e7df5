SELECT r.run_date,
       greatest(TIMESTAMP '2000-01-01',
                (SELECT max(status_date) FROM valid_events_by_run e WHERE e.run_date <= r.run_date)
       ) AS last_load_date
FROM mart_runs r
