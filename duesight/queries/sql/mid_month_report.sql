-- uses: full_report
-- period: 2026-06-01 2026-06-15
SELECT * FROM full_report
