-- uses: trimmed_caseload, county_labels, eligibility_typed_rows, month_names
WITH counts AS (
    SELECT agency_id, source_file, row_idx, column_name,
           regexp_extract(text, '^([+-]?)(\d*)\.?(\d*)[eE]?(.*)', ['sign', 'whole', 'fraction', 'exponent']) AS part,
           repeat('0', 100) || part['whole'] || part['fraction'] || repeat('0', 100) AS digits,
           100 + length(part['whole'])
               + least(greatest(coalesce(try_cast(part['exponent'] AS DOUBLE), 0), -99), 99)::INTEGER AS point,
           try_cast(left(digits, point) AS HUGEINT) AS units, rtrim(substr(digits, point + 1), '0') AS rest,
           units + (rest > '5' OR rest = '5' AND units % 2 = 1)::INTEGER AS magnitude,
           try_cast(CASE WHEN part['sign'] = '-' THEN -magnitude ELSE magnitude END AS BIGINT) AS value
    FROM trimmed_caseload UNPIVOT (text FOR column_name IN (case_count, eligible_individual_count))
    WHERE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
), file_months AS (
    SELECT source_file, arg_min(number, place) AS month_number
    FROM (
        SELECT source_file, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT DISTINCT source_file, string_split(lower(source_file), '-') AS pieces FROM eligibility_bronze)
    )
    JOIN month_names ON piece IN (name, abbreviation)
    GROUP BY ALL
)
SELECT agency_id, source_file, row_idx, month_number,
       max(value) FILTER (column_name = 'case_count') AS case_count,
       max(value) FILTER (column_name = 'eligible_individual_count') AS eligible_individual_count,
       eligibility_typed_rows.total_payments
FROM trimmed_caseload
JOIN county_labels USING (agency_id, label)
JOIN eligibility_typed_rows USING (agency_id, source_file, row_idx)
LEFT JOIN counts USING (agency_id, source_file, row_idx)
LEFT JOIN file_months USING (source_file)
GROUP BY ALL
