-- Raw pay text parsed by the plain decimal grammar.
SELECT ResponseId, ConvertedCompYearly, CASE WHEN regexp_full_match(ConvertedCompYearly, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ConvertedCompYearly AS DOUBLE) END AS value FROM survey_responses
