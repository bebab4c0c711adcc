-- The months of the business year, with the instant at which each ends.
SELECT first_day::DATE AS month, first_day + INTERVAL 1 MONTH AS month_end
FROM generate_series(DATE '2023-10-01', DATE '2024-09-01', INTERVAL 1 MONTH) AS months (first_day)
