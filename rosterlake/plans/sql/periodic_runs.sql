-- The clocks of the replayed runs.
SELECT unnest(['2025-04-01', '2025-05-01', '2025-06-01', '2025-06-16', '2025-07-01']::TIMESTAMP[]) AS run_clock
