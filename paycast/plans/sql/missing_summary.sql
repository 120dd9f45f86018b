-- Missing count and half-up rounded percentage per modelling column.
WITH totals AS (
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
    count(*) FILTER (WHERE (ConvertedCompYearly IS NULL OR trim(ConvertedCompYearly, ' ') IN ('', 'NA'))) AS m_ConvertedCompYearly
  FROM survey_responses
)
SELECT 'Country' AS column_name, m_Country::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_Country * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'Age' AS column_name, m_Age::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_Age * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'EdLevel' AS column_name, m_EdLevel::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_EdLevel * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'Employment' AS column_name, m_Employment::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_Employment * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'RemoteWork' AS column_name, m_RemoteWork::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_RemoteWork * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'YearsCodePro' AS column_name, m_YearsCodePro::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_YearsCodePro * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'DevType' AS column_name, m_DevType::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_DevType * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'OrgSize' AS column_name, m_OrgSize::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_OrgSize * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'Industry' AS column_name, m_Industry::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_Industry * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'LanguageHaveWorkedWith' AS column_name, m_LanguageHaveWorkedWith::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_LanguageHaveWorkedWith * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'DatabaseHaveWorkedWith' AS column_name, m_DatabaseHaveWorkedWith::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_DatabaseHaveWorkedWith * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'PlatformHaveWorkedWith' AS column_name, m_PlatformHaveWorkedWith::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_PlatformHaveWorkedWith * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
UNION ALL
SELECT 'ConvertedCompYearly' AS column_name, m_ConvertedCompYearly::BIGINT AS missing_count, CASE WHEN n = 0 THEN 0.0 ELSE ((m_ConvertedCompYearly * 20000 + n) // (2 * n)) / 100.0 END AS missing_percentage FROM totals
