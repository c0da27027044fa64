-- Trimmed caseload rows, marked as empty, non-geographic or kept.
-- uses: trimmed_caseload
SELECT *,
       [county_name, case_count, eligible_individual_count, eligible_under_5_count, eligible_5_17_count,
        eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count, total_payments, avg_payment_per_case]
           AS cells,
       CASE WHEN list_count(cells) = 0 THEN 'empty'
            WHEN label IN ('STATE TOTAL', 'STATE TOTAL1', 'STATE TOTAL¹', 'STATE OFFICE', 'CALL CENTERS')
                THEN 'non-geographic'
            ELSE 'kept' END AS kind
FROM trimmed_caseload
