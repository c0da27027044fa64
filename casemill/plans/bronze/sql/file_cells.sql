-- Every cell of every opened file. A cell's record is the number of line ends before it.
-- uses: dated_files
WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') AS text FROM dated_files WHERE is_opened
), token_lists AS (
    SELECT file_id, regexp_extract_all(text || CASE WHEN ends_with(text, chr(10)) THEN '' ELSE chr(10) END,
                                       '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)') AS tokens
    FROM texts
    WHERE text <> ''
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS number FROM token_lists
), placed AS (
    SELECT file_id, number, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )::INTEGER AS row_idx
    FROM tokens
)
SELECT file_id, row_idx, row_number() OVER (PARTITION BY file_id, row_idx ORDER BY number)::INTEGER AS position,
       CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
FROM placed
