-- Pay columns present and rows carrying a target.
SELECT count(*)::BIGINT AS row_count, 19::INTEGER AS column_count,
  ['CompTotal', 'Currency', 'ConvertedCompYearly', 'CompFreq'] AS present, []::VARCHAR[] AS absent,
  count(*) FILTER (WHERE NOT (ConvertedCompYearly IS NULL OR trim(ConvertedCompYearly, ' ') IN ('', 'NA')))::BIGINT AS rows_with_target,
  count(*) FILTER (WHERE (ConvertedCompYearly IS NULL OR trim(ConvertedCompYearly, ' ') IN ('', 'NA')))::BIGINT AS rows_without_target
FROM survey_responses
