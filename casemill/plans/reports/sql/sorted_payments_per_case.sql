-- All the values behind each month's approximate quantiles of payment per case, in order.
SELECT report_month, list_sort(list(total_payments::DOUBLE / case_count)) AS payments
FROM eligibility_staged
WHERE regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])') AND case_count > 0 AND total_payments IS NOT NULL
GROUP BY ALL
