-- Distinct raw values per categorical column, null counted as one.
SELECT 'Country' AS column_name, (count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'Age' AS column_name, (count(DISTINCT Age) + max(CASE WHEN Age IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'EdLevel' AS column_name, (count(DISTINCT EdLevel) + max(CASE WHEN EdLevel IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'Employment' AS column_name, (count(DISTINCT Employment) + max(CASE WHEN Employment IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'RemoteWork' AS column_name, (count(DISTINCT RemoteWork) + max(CASE WHEN RemoteWork IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'DevType' AS column_name, (count(DISTINCT DevType) + max(CASE WHEN DevType IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'OrgSize' AS column_name, (count(DISTINCT OrgSize) + max(CASE WHEN OrgSize IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
UNION ALL
SELECT 'Industry' AS column_name, (count(DISTINCT Industry) + max(CASE WHEN Industry IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values FROM survey_responses
