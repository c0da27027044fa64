-- Each monitored month for each listed agency, with the three months before it.
SELECT agency_id, first_day, strftime(first_day, '%Y-%m') AS reporting_month,
       [strftime(first_day - to_months(age), '%Y-%m') FOR age IN [1, 2, 3]] AS earlier_months
FROM (
    SELECT agency_id, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT agency_id FROM county_reference)
)
