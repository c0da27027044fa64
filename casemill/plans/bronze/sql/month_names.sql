-- The English months.
SELECT number::INTEGER AS number, lpad(number::VARCHAR, 2, '0') AS digits,
       lower(monthname(make_date(2000, number, 1))) AS name, left(name, 3) AS abbreviation
FROM range(1, 13) AS months(number)
