-- Occurrences of every token of the four list columns.
WITH cells AS (
  SELECT 'Employment' AS column_name, Employment AS cell FROM survey_responses WHERE NOT (Employment IS NULL OR trim(Employment, ' ') IN ('', 'NA'))
  UNION ALL
  SELECT 'LanguageHaveWorkedWith' AS column_name, LanguageHaveWorkedWith AS cell FROM survey_responses WHERE NOT (LanguageHaveWorkedWith IS NULL OR trim(LanguageHaveWorkedWith, ' ') IN ('', 'NA'))
  UNION ALL
  SELECT 'DatabaseHaveWorkedWith' AS column_name, DatabaseHaveWorkedWith AS cell FROM survey_responses WHERE NOT (DatabaseHaveWorkedWith IS NULL OR trim(DatabaseHaveWorkedWith, ' ') IN ('', 'NA'))
  UNION ALL
  SELECT 'PlatformHaveWorkedWith' AS column_name, PlatformHaveWorkedWith AS cell FROM survey_responses WHERE NOT (PlatformHaveWorkedWith IS NULL OR trim(PlatformHaveWorkedWith, ' ') IN ('', 'NA'))
),
tokens AS (SELECT column_name, unnest(string_split(cell, ';')) AS token FROM cells),
counts AS (SELECT column_name, token, count(*)::BIGINT AS count FROM tokens WHERE NOT (token IS NULL OR trim(token, ' ') IN ('', 'NA')) GROUP BY column_name, token)
SELECT column_name, token, count FROM counts
