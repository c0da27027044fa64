-- Every figure of a caseload sheet, read digit by digit: the decimal point is moved by the exponent,
-- and the digits behind it decide whether the number is whole and how it rounds to cents.
WITH cells AS (
    SELECT agency_id, source_file, row_idx, column_name, cell, ends_with(column_name, '_count') AS is_count,
           regexp_replace(translate(cell, '$,', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM eligibility_bronze UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_count$|payment')))
), split AS (
    SELECT *, regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_amount,
           is_amount AND NOT (is_count AND contains(cell, '$')) AS is_number,
           regexp_extract(text, '^([+-]?)(\d*)\.?(\d*)[eE]?(.*)', ['sign', 'whole', 'fraction', 'exponent']) AS part,
           repeat('0', 100) || part['whole'] || part['fraction'] || repeat('0', 103) AS digits,
           100 + length(part['whole'])
               + least(greatest(coalesce(try_cast(part['exponent'] AS DOUBLE), 0), -99), 99)::INTEGER AS point,
           CASE WHEN part['sign'] = '-' THEN -1 ELSE 1 END AS signum,
           try_cast(left(digits, point + 2) AS HUGEINT) AS cents,
           rtrim(substr(digits, point + 3), '0') AS rest
    FROM cells
), converted AS (
    SELECT *,
           CASE WHEN is_number AND rtrim(substr(digits, point + 1), '0') = ''
                THEN try_cast(signum * try_cast(left(digits, point) AS HUGEINT) AS BIGINT) END AS whole,
           cents + (rest > '5' OR rest = '5' AND cents % 2 = 1)::INTEGER AS even_cents,
           CASE WHEN is_amount AND even_cents < 1000000000000000000
                THEN ((signum * even_cents)::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) END AS amount,
           CASE WHEN is_number AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS unrounded
    FROM split
)
SELECT agency_id, source_file, row_idx, column_name, whole, amount, unrounded,
       CASE WHEN text IS NULL OR text = '' AND NOT (is_count AND contains(cell, '$')) THEN 'blank'
            WHEN is_count AND is_number AND whole IS NULL THEN 'error'
            WHEN column_name = 'total_payments' AND amount IS NULL THEN 'error'
            WHEN NOT is_number THEN 'nulled'
            ELSE 'parsed' END AS outcome
FROM converted
