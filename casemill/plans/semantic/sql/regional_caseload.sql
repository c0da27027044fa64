-- The caseload facts whose county has a region.
-- uses: caseload_facts
SELECT * FROM caseload_facts WHERE region_key IS NOT NULL
