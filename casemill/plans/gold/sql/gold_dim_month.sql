SELECT replace(reporting_month, '-', '')::INTEGER AS month_key, reporting_month, month_key // 100 AS year,
       'Q' || ((month_key % 100 + 2) // 3) AS quarter, month_key % 100 AS month_number,
       strftime(make_date(2000, month_number, 1), '%b') AS month_name
FROM (SELECT reporting_month FROM timeliness_staged UNION SELECT report_month FROM eligibility_staged)
WHERE regexp_full_match(reporting_month, '\d{4}-(0[1-9]|1[0-2])')
