-- The survey profile as long (section, column_name, item, value) rows.
WITH cells AS (
  SELECT 'LanguageHaveWorkedWith' AS column_name, LanguageHaveWorkedWith AS cell FROM survey_responses WHERE NOT (LanguageHaveWorkedWith IS NULL OR trim(LanguageHaveWorkedWith, ' ') IN ('', 'NA'))
  UNION ALL
  SELECT 'DatabaseHaveWorkedWith' AS column_name, DatabaseHaveWorkedWith AS cell FROM survey_responses WHERE NOT (DatabaseHaveWorkedWith IS NULL OR trim(DatabaseHaveWorkedWith, ' ') IN ('', 'NA'))
  UNION ALL
  SELECT 'PlatformHaveWorkedWith' AS column_name, PlatformHaveWorkedWith AS cell FROM survey_responses WHERE NOT (PlatformHaveWorkedWith IS NULL OR trim(PlatformHaveWorkedWith, ' ') IN ('', 'NA'))
),
tokens AS (SELECT column_name, unnest(string_split(cell, ';')) AS token FROM cells),
counts AS (SELECT column_name, token, count(*)::BIGINT AS count FROM tokens WHERE NOT (token IS NULL OR trim(token, ' ') IN ('', 'NA')) GROUP BY column_name, token),
top_ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, token) AS rank FROM counts),
totals AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE (Country IS NULL OR trim(Country, ' ') IN ('', 'NA'))) AS m_Country,
    count(*) FILTER (WHERE (Age IS NULL OR trim(Age, ' ') IN ('', 'NA'))) AS m_Age,
    count(*) FILTER (WHERE (EdLevel IS NULL OR trim(EdLevel, ' ') IN ('', 'NA'))) AS m_EdLevel,
    count(*) FILTER (WHERE (Employment IS NULL OR trim(Employment, ' ') IN ('', 'NA'))) AS m_Employment,
    count(*) FILTER (WHERE (RemoteWork IS NULL OR trim(RemoteWork, ' ') IN ('', 'NA'))) AS m_RemoteWork,
    count(*) FILTER (WHERE (YearsCodePro IS NULL OR trim(YearsCodePro, ' ') IN ('', 'NA'))) AS m_YearsCodePro,
    count(*) FILTER (WHERE (DevType IS NULL OR trim(DevType, ' ') IN ('', 'NA'))) AS m_DevType,
    count(*) FILTER (WHERE (OrgSize IS NULL OR trim(OrgSize, ' ') IN ('', 'NA'))) AS m_OrgSize,
    count(*) FILTER (WHERE (Industry IS NULL OR trim(Industry, ' ') IN ('', 'NA'))) AS m_Industry,
    count(*) FILTER (WHERE (LanguageHaveWorkedWith IS NULL OR trim(LanguageHaveWorkedWith, ' ') IN ('', 'NA'))) AS m_LanguageHaveWorkedWith,
    count(*) FILTER (WHERE (DatabaseHaveWorkedWith IS NULL OR trim(DatabaseHaveWorkedWith, ' ') IN ('', 'NA'))) AS m_DatabaseHaveWorkedWith,
    count(*) FILTER (WHERE (PlatformHaveWorkedWith IS NULL OR trim(PlatformHaveWorkedWith, ' ') IN ('', 'NA'))) AS m_PlatformHaveWorkedWith,
    count(*) FILTER (WHERE (ConvertedCompYearly IS NULL OR trim(ConvertedCompYearly, ' ') IN ('', 'NA'))) AS m_ConvertedCompYearly,
    (count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END)) AS d_Country,
    (count(DISTINCT Age) + max(CASE WHEN Age IS NULL THEN 1 ELSE 0 END)) AS d_Age,
    (count(DISTINCT EdLevel) + max(CASE WHEN EdLevel IS NULL THEN 1 ELSE 0 END)) AS d_EdLevel,
    (count(DISTINCT Employment) + max(CASE WHEN Employment IS NULL THEN 1 ELSE 0 END)) AS d_Employment,
    (count(DISTINCT RemoteWork) + max(CASE WHEN RemoteWork IS NULL THEN 1 ELSE 0 END)) AS d_RemoteWork,
    (count(DISTINCT DevType) + max(CASE WHEN DevType IS NULL THEN 1 ELSE 0 END)) AS d_DevType,
    (count(DISTINCT OrgSize) + max(CASE WHEN OrgSize IS NULL THEN 1 ELSE 0 END)) AS d_OrgSize,
    (count(DISTINCT Industry) + max(CASE WHEN Industry IS NULL THEN 1 ELSE 0 END)) AS d_Industry
  FROM survey_responses
),
v AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(replace(ConvertedCompYearly, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(ConvertedCompYearly, ',', '') AS DOUBLE) END AS v FROM survey_responses) WHERE v IS NOT NULL),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM v),
wanted AS (SELECT * FROM (VALUES ('p1', 1), ('p25', 25), ('p50', 50), ('p75', 75), ('p95', 95), ('p99', 99)) t(stat, pct)),
quants AS (SELECT wanted.stat, ranked.v AS value FROM wanted LEFT JOIN ranked ON ranked.rn = (ranked.n * wanted.pct + 99) // 100
UNION ALL SELECT 'max' AS stat, (SELECT max(v) FROM v) AS value)
SELECT 'shape' AS section, '' AS column_name, 'row_count' AS item, n::DOUBLE AS value FROM totals
UNION ALL SELECT 'shape', '', 'column_count', 19.0 FROM totals
UNION ALL SELECT 'shape', '', 'rows_with_target_present', (n - m_ConvertedCompYearly)::DOUBLE FROM totals
UNION ALL SELECT 'shape', '', 'rows_with_target_missing', m_ConvertedCompYearly::DOUBLE FROM totals
UNION ALL SELECT 'target_columns', 'CompTotal', 'present', 1.0
UNION ALL SELECT 'target_columns', 'Currency', 'present', 1.0
UNION ALL SELECT 'target_columns', 'ConvertedCompYearly', 'present', 1.0
UNION ALL SELECT 'target_columns', 'CompFreq', 'present', 1.0
UNION ALL SELECT 'missing', 'Country', 'missing_count', m_Country::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'Country', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_Country * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'Age', 'missing_count', m_Age::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'Age', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_Age * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'EdLevel', 'missing_count', m_EdLevel::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'EdLevel', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_EdLevel * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'Employment', 'missing_count', m_Employment::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'Employment', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_Employment * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'RemoteWork', 'missing_count', m_RemoteWork::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'RemoteWork', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_RemoteWork * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'YearsCodePro', 'missing_count', m_YearsCodePro::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'YearsCodePro', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_YearsCodePro * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'DevType', 'missing_count', m_DevType::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'DevType', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_DevType * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'OrgSize', 'missing_count', m_OrgSize::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'OrgSize', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_OrgSize * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'Industry', 'missing_count', m_Industry::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'Industry', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_Industry * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'LanguageHaveWorkedWith', 'missing_count', m_LanguageHaveWorkedWith::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'LanguageHaveWorkedWith', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_LanguageHaveWorkedWith * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'DatabaseHaveWorkedWith', 'missing_count', m_DatabaseHaveWorkedWith::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'DatabaseHaveWorkedWith', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_DatabaseHaveWorkedWith * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'PlatformHaveWorkedWith', 'missing_count', m_PlatformHaveWorkedWith::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'PlatformHaveWorkedWith', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_PlatformHaveWorkedWith * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'missing', 'ConvertedCompYearly', 'missing_count', m_ConvertedCompYearly::DOUBLE FROM totals
UNION ALL SELECT 'missing', 'ConvertedCompYearly', 'missing_percentage', CASE WHEN n = 0 THEN 0.0 ELSE ((m_ConvertedCompYearly * 20000 + n) // (2 * n)) / 100.0 END FROM totals
UNION ALL SELECT 'cardinality', 'Country', 'distinct', d_Country::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'Age', 'distinct', d_Age::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'EdLevel', 'distinct', d_EdLevel::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'Employment', 'distinct', d_Employment::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'RemoteWork', 'distinct', d_RemoteWork::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'DevType', 'distinct', d_DevType::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'OrgSize', 'distinct', d_OrgSize::DOUBLE FROM totals
UNION ALL SELECT 'cardinality', 'Industry', 'distinct', d_Industry::DOUBLE FROM totals
UNION ALL SELECT 'top_values', column_name, token, count::DOUBLE FROM top_ranked WHERE rank <= CASE column_name WHEN 'LanguageHaveWorkedWith' THEN 20 WHEN 'DatabaseHaveWorkedWith' THEN 15 WHEN 'PlatformHaveWorkedWith' THEN 15 END
UNION ALL SELECT 'quantiles', 'ConvertedCompYearly', stat, value FROM quants
