-- Years of professional coding as numbers, with the two sentinels.
SELECT ResponseId, YearsCodePro, CASE WHEN YearsCodePro = 'Less than 1 year' THEN 0.5 WHEN YearsCodePro = 'More than 50 years' THEN 51.0 ELSE CASE WHEN regexp_full_match(YearsCodePro, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(YearsCodePro AS DOUBLE) END END AS years FROM survey_responses
