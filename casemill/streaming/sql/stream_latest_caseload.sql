-- uses: latest_caseload
SELECT * FROM latest_caseload
