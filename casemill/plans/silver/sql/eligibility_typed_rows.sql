-- uses: caseload_numbers
WITH pivoted AS (
    SELECT agency_id, source_file, row_idx,
           max(whole) FILTER (column_name = 'case_count') AS case_count,
           max(whole) FILTER (column_name = 'eligible_individual_count') AS eligible_individual_count,
           max(whole) FILTER (column_name = 'eligible_under_5_count') AS eligible_under_5_count,
           max(whole) FILTER (column_name = 'eligible_5_17_count') AS eligible_5_17_count,
           max(whole) FILTER (column_name = 'eligible_18_59_count') AS eligible_18_59_count,
           max(whole) FILTER (column_name = 'eligible_60_64_count') AS eligible_60_64_count,
           max(whole) FILTER (column_name = 'eligible_65_plus_count') AS eligible_65_plus_count,
           max(amount) FILTER (column_name = 'total_payments') AS total_payments,
           max(unrounded) FILTER (column_name = 'avg_payment_per_case') AS avg_payment_per_case,
           list(column_name) FILTER (outcome = 'error') AS errors
    FROM caseload_numbers
    GROUP BY ALL
)
SELECT * EXCLUDE (errors),
       coalesce(array_to_string([
           name FOR name IN ['case_count', 'eligible_individual_count', 'eligible_under_5_count', 'eligible_5_17_count',
                             'eligible_18_59_count', 'eligible_60_64_count', 'eligible_65_plus_count', 'total_payments']
           IF list_contains(errors, name)
       ], ','), '') AS error_columns
FROM pivoted
