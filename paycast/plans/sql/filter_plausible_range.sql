-- Parsed pay within the default plausible bounds.
SELECT ResponseId, label FROM (SELECT ResponseId, CASE WHEN regexp_full_match(replace(ConvertedCompYearly, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(ConvertedCompYearly, ',', '') AS DOUBLE) END AS label FROM survey_responses)
WHERE label IS NOT NULL AND label > 0 AND label BETWEEN 1000 AND 1000000
