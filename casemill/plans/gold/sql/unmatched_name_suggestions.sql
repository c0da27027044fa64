-- Every unmatched name is tried against every listed one. DuckDB's levenshtein counts bytes, so each
-- letter beyond ASCII is first swapped for a lower-case one, which upper-cased names cannot hold.
-- uses: county_crosswalk_report
WITH distances AS (
    SELECT agency_id, unmatched.county_match, listed.county_match AS suggestion,
           coalesce(array_to_string(list_distinct(
               regexp_extract_all(unmatched.county_match || suggestion, '[^\x00-\x7F]')), ''), '') AS wide,
           levenshtein(translate(unmatched.county_match, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(suggestion, wide, 'abcdefghijklmnopqrstuvwxyz'))::INTEGER AS edit_distance
    FROM county_crosswalk_report AS unmatched JOIN county_crosswalk_report AS listed USING (agency_id)
    WHERE unmatched.reference_rows = 0 AND listed.reference_rows > 0
)
SELECT agency_id, county_match, staged_rows AS row_count, suggestion, edit_distance
FROM county_crosswalk_report
LEFT JOIN (SELECT * FROM distances WHERE edit_distance <= 2) USING (agency_id, county_match)
WHERE reference_rows = 0
QUALIFY row_number() OVER (PARTITION BY agency_id, county_match ORDER BY edit_distance, suggestion) = 1
