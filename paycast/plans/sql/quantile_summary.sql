-- Exact discrete quantiles and maximum of the parseable raw pay values.
WITH v AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(replace(ConvertedCompYearly, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(ConvertedCompYearly, ',', '') AS DOUBLE) END AS v FROM survey_responses) WHERE v IS NOT NULL),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM v),
wanted AS (SELECT * FROM (VALUES ('p1', 1), ('p25', 25), ('p50', 50), ('p75', 75), ('p95', 95), ('p99', 99)) t(stat, pct))
SELECT wanted.stat, ranked.v AS value FROM wanted LEFT JOIN ranked ON ranked.rn = (ranked.n * wanted.pct + 99) // 100
UNION ALL SELECT 'max' AS stat, (SELECT max(v) FROM v) AS value
