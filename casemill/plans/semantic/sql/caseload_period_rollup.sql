-- uses: semantic_caseload_metrics
WITH monthly AS (
    SELECT agency_id, coalesce(region_code, 'ALL') AS geography, left(reporting_month, 4) AS year_text, quarter,
           reporting_month, sum(case_count)::BIGINT AS cases, sum(eligible_individual_count)::BIGINT AS individuals,
           sum(total_payments) AS payments
    FROM semantic_caseload_metrics
    GROUP BY agency_id, ROLLUP (region_code), quarter, reporting_month
)
SELECT agency_id, geography, concat_ws('-', year_text, quarter) AS period, count(*) AS month_count,
       last(cases ORDER BY reporting_month) AS closing_cases,
       last(individuals ORDER BY reporting_month) AS closing_individuals,
       avg(cases) AS average_cases, avg(individuals) AS average_individuals, sum(payments) AS total_payments,
       total_payments::DOUBLE / nullif(sum(cases), 0) AS avg_payment_per_case
FROM monthly
GROUP BY agency_id, geography, year_text, ROLLUP (quarter)
