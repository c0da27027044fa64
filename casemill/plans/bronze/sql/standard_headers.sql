-- The ten headers of a caseload sheet and their positions.
SELECT unnest(headers) AS header, generate_subscripts(headers, 1)::INTEGER AS expected_position
FROM (SELECT ['County Name', 'Number of Cases', 'Number of Eligible Individuals', 'Individuals: Ages < 5',
              'Individuals: Ages 5 - 17', 'Individuals: Ages 18 - 59', 'Individuals: Ages 60 - 64',
              'Individuals: Ages 65 +', 'Total Payments', 'Avg Payment / Case'] AS headers)
