-- The clean training table.
WITH norm AS (
  SELECT ResponseId,
    CASE WHEN NOT (Country IS NULL OR trim(Country, ' ') IN ('', 'NA')) THEN Country END AS Country,
    CASE WHEN NOT (Age IS NULL OR trim(Age, ' ') IN ('', 'NA')) THEN Age END AS Age,
    CASE WHEN NOT (EdLevel IS NULL OR trim(EdLevel, ' ') IN ('', 'NA')) THEN EdLevel END AS EdLevel,
    CASE WHEN NOT (Employment IS NULL OR trim(Employment, ' ') IN ('', 'NA')) THEN Employment END AS Employment,
    CASE WHEN NOT (RemoteWork IS NULL OR trim(RemoteWork, ' ') IN ('', 'NA')) THEN RemoteWork END AS RemoteWork,
    CASE WHEN NOT (YearsCodePro IS NULL OR trim(YearsCodePro, ' ') IN ('', 'NA')) THEN YearsCodePro END AS YearsCodePro,
    CASE WHEN NOT (DevType IS NULL OR trim(DevType, ' ') IN ('', 'NA')) THEN DevType END AS DevType,
    CASE WHEN NOT (OrgSize IS NULL OR trim(OrgSize, ' ') IN ('', 'NA')) THEN OrgSize END AS OrgSize,
    CASE WHEN NOT (Industry IS NULL OR trim(Industry, ' ') IN ('', 'NA')) THEN Industry END AS Industry,
    CASE WHEN NOT (LanguageHaveWorkedWith IS NULL OR trim(LanguageHaveWorkedWith, ' ') IN ('', 'NA')) THEN LanguageHaveWorkedWith END AS LanguageHaveWorkedWith,
    CASE WHEN NOT (DatabaseHaveWorkedWith IS NULL OR trim(DatabaseHaveWorkedWith, ' ') IN ('', 'NA')) THEN DatabaseHaveWorkedWith END AS DatabaseHaveWorkedWith,
    CASE WHEN NOT (PlatformHaveWorkedWith IS NULL OR trim(PlatformHaveWorkedWith, ' ') IN ('', 'NA')) THEN PlatformHaveWorkedWith END AS PlatformHaveWorkedWith,
    CASE WHEN NOT (ConvertedCompYearly IS NULL OR trim(ConvertedCompYearly, ' ') IN ('', 'NA')) THEN ConvertedCompYearly END AS ConvertedCompYearly
  FROM survey_responses
),
dedup AS (
  SELECT min(ResponseId) AS ResponseId, Country, Age, EdLevel, Employment, RemoteWork, YearsCodePro, DevType, OrgSize, Industry, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, PlatformHaveWorkedWith, ConvertedCompYearly
  FROM norm GROUP BY Country, Age, EdLevel, Employment, RemoteWork, YearsCodePro, DevType, OrgSize, Industry, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, PlatformHaveWorkedWith, ConvertedCompYearly
),
labelled AS (
  SELECT *, CASE WHEN regexp_full_match(replace(ConvertedCompYearly, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(ConvertedCompYearly, ',', '') AS DOUBLE) END AS label FROM dedup
),
clean AS (
  SELECT ResponseId,
    coalesce(Country, 'Unknown') AS Country,
    coalesce(Age, 'Unknown') AS Age,
    coalesce(EdLevel, 'Unknown') AS EdLevel,
    coalesce(RemoteWork, 'Unknown') AS RemoteWork,
    coalesce(DevType, 'Unknown') AS DevType,
    coalesce(OrgSize, 'Unknown') AS OrgSize,
    coalesce(Industry, 'Unknown') AS Industry,
    coalesce(Employment, 'Unknown') AS Employment,
    coalesce(LanguageHaveWorkedWith, 'Unknown') AS LanguageHaveWorkedWith,
    coalesce(DatabaseHaveWorkedWith, 'Unknown') AS DatabaseHaveWorkedWith,
    coalesce(PlatformHaveWorkedWith, 'Unknown') AS PlatformHaveWorkedWith,
    CASE WHEN YearsCodePro = 'Less than 1 year' THEN 0.5 WHEN YearsCodePro = 'More than 50 years' THEN 51.0 ELSE CASE WHEN regexp_full_match(YearsCodePro, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(YearsCodePro AS DOUBLE) END END AS YearsCodeProNumeric,
    label,
    ln(1 + label) AS log_label
  FROM labelled
  WHERE label IS NOT NULL AND label > 0 AND label BETWEEN 1000 AND 1000000
)
SELECT Country, Age, EdLevel, RemoteWork, DevType, OrgSize, Industry, Employment, LanguageHaveWorkedWith, DatabaseHaveWorkedWith, PlatformHaveWorkedWith, YearsCodeProNumeric, label, log_label FROM clean
