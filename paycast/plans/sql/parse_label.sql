-- Rows whose pay parses after comma removal.
SELECT * FROM (SELECT ResponseId, ConvertedCompYearly, CASE WHEN regexp_full_match(replace(ConvertedCompYearly, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(ConvertedCompYearly, ',', '') AS DOUBLE) END AS label FROM survey_responses) WHERE label IS NOT NULL
