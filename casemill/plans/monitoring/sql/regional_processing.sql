-- Staged processing rows without those of offices or of no unit.
SELECT * FROM timeliness_staged WHERE region_code NOT IN ('CCC', 'DATA INT', 'MEPD', 'PERFORMANC', 'ST OFFICE', 'VIC')
