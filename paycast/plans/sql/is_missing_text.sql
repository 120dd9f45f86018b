-- Missing flag of every modelling cell of every survey row.
WITH projected AS (
  SELECT ResponseId, Country, Age, EdLevel, Employment, RemoteWork, YearsCodePro, DevType, OrgSize, Industry,
         LanguageHaveWorkedWith, DatabaseHaveWorkedWith, PlatformHaveWorkedWith, ConvertedCompYearly
  FROM survey_responses
), cells AS (
  SELECT * FROM projected UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    Country, Age, EdLevel, Employment, RemoteWork, YearsCodePro, DevType, OrgSize, Industry,
    LanguageHaveWorkedWith, DatabaseHaveWorkedWith, PlatformHaveWorkedWith, ConvertedCompYearly))
)
SELECT ResponseId, column_name, value, (value IS NULL OR trim(value, ' ') IN ('', 'NA')) AS is_missing FROM cells
