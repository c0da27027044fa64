-- A walk that is longer than the agency has entries must have gone in a circle.
WITH RECURSIVE defects AS (
    SELECT agency_id, from_name, to_name, count(*) OVER (PARTITION BY agency_id) AS entries
    FROM name_corrections WHERE kind = 'defect'
), walks AS (
    SELECT agency_id, from_name, to_name AS name, 1::BIGINT AS hops FROM defects
    UNION ALL
    SELECT walks.agency_id, walks.from_name, to_name, hops + 1
    FROM walks JOIN defects ON defects.agency_id = walks.agency_id AND defects.from_name = name
    WHERE hops < entries
), ends AS (
    SELECT * FROM walks ANTI JOIN defects ON defects.agency_id = walks.agency_id AND defects.from_name = name
)
SELECT agency_id, from_name, name AS final_name, hops,
       CASE WHEN name IS NULL THEN 'CYCLE'
            WHEN EXISTS (SELECT 1 FROM county_reference AS listed
                         WHERE listed.agency_id = defects.agency_id
                           AND upper(trim(county_name, ' ')) = upper(trim(name, ' '))) THEN 'RESOLVED'
            ELSE 'DEAD_END' END AS outcome
FROM defects LEFT JOIN ends USING (agency_id, from_name)
