-- uses: regional_caseload
SELECT *, individuals / nullif(sum(individuals) OVER (PARTITION BY agency_id, report_month), 0) AS band_share
FROM (
    SELECT agency_id, report_month, unnest(['under_5', '5_17', '18_59', '60_64', '65_plus']) AS age_band,
           unnest([sum(eligible_under_5_count), sum(eligible_5_17_count), sum(eligible_18_59_count),
                   sum(eligible_60_64_count), sum(eligible_65_plus_count)])::BIGINT AS individuals
    FROM regional_caseload
    GROUP BY agency_id, report_month
)
