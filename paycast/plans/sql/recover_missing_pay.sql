-- Yearly dollar pay derived from local pay and the median dollar rate of its currency.
WITH once AS (
  SELECT DISTINCT ON (ResponseId) ResponseId, Currency,
    CASE WHEN regexp_full_match(replace(ConvertedCompYearly, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(ConvertedCompYearly, ',', '') AS DOUBLE) END AS label,
    CASE WHEN regexp_full_match(replace(CompTotal, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(CompTotal, ',', '') AS DOUBLE) END
      * CASE CompFreq WHEN 'Yearly' THEN 1 WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 END AS annual_local
  FROM survey_responses
),
paid AS (SELECT * FROM once WHERE annual_local > 0 AND NOT (Currency IS NULL OR trim(Currency, ' ') IN ('', 'NA'))),
ranked AS (SELECT Currency, label / annual_local AS rate,
                  row_number() OVER (PARTITION BY Currency ORDER BY label / annual_local) AS rn,
                  count(*) OVER (PARTITION BY Currency) AS n FROM paid WHERE label BETWEEN 1000 AND 1000000),
rates AS (SELECT Currency, rate AS dollar_rate FROM ranked WHERE rn = (n + 1) // 2)
SELECT ResponseId, Currency, annual_local, dollar_rate, annual_local * dollar_rate AS recovered_pay
FROM paid JOIN rates USING (Currency) WHERE label IS NULL
