-- The ingested rows stand in for the Bronze table, and the published ones for the staged table.
-- uses: bronze_timeliness_ingest as timeliness_bronze, silver_timeliness_publish as timeliness_staged
-- uses: monthly_timeliness_trend
SELECT * EXCLUDE (timeliness_pct) RENAME (row_count AS region_count) FROM monthly_timeliness_trend
