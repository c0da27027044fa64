SELECT file_id, agency_id, dataset,
       regexp_matches(upper(content), 'TIMELINESS|APPLICATIONS|REDETERMINATIONS') AS has_marker,
       len([word FOR word IN ['REGION', 'DISPOSED', 'TIMELY', 'PERCENT'] IF contains(upper(content), word)])::INTEGER
           AS header_tokens,
       has_marker AND header_tokens >= 3 AS is_timeliness,
       is_timeliness <> (dataset = 'timeliness') AS misfiled
FROM landed_files
WHERE content <> ''
