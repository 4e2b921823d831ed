-- Exact distinct addresses per district and year of dated reports.
SELECT pddistrict, year(dates)::INTEGER AS year, count(*) AS row_count, count(DISTINCT address) AS addresses
FROM incidents WHERE dates IS NOT NULL GROUP BY 1, 2
