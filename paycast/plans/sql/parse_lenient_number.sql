-- Local-currency pay parsed as a floating-point literal after comma removal.
SELECT ResponseId, CompTotal,
  CASE WHEN (CompTotal IS NULL OR trim(CompTotal, ' ') IN ('', 'NA')) THEN NULL
       WHEN regexp_matches(replace(CompTotal, ',', ''), '(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$') THEN TRY_CAST(trim(replace(CompTotal, ',', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS amount
FROM survey_responses
