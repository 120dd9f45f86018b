-- Non-zero slots of the full feature vector of each clean row, encoders fitted on all clean rows.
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
),
fit_cells AS (SELECT ResponseId, 'Country' AS column_name, 0 AS ord, Country AS value FROM clean UNION ALL SELECT ResponseId, 'Age' AS column_name, 1 AS ord, Age AS value FROM clean UNION ALL SELECT ResponseId, 'EdLevel' AS column_name, 2 AS ord, EdLevel AS value FROM clean UNION ALL SELECT ResponseId, 'RemoteWork' AS column_name, 3 AS ord, RemoteWork AS value FROM clean UNION ALL SELECT ResponseId, 'DevType' AS column_name, 4 AS ord, DevType AS value FROM clean UNION ALL SELECT ResponseId, 'OrgSize' AS column_name, 5 AS ord, OrgSize AS value FROM clean UNION ALL SELECT ResponseId, 'Industry' AS column_name, 6 AS ord, Industry AS value FROM clean),
idx AS (SELECT column_name, ord, value, count(*)::BIGINT AS count,
               (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value COLLATE "C" ASC) - 1)::INTEGER AS category_index
        FROM fit_cells GROUP BY column_name, ord, value),
blocks AS (SELECT ord, column_name, (count(*) + 1)::INTEGER AS size FROM idx GROUP BY ord, column_name),
block_offsets AS (SELECT ord, column_name, size, (coalesce(sum(size) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INTEGER AS off FROM blocks),
onehot_total AS (SELECT sum(size)::INTEGER AS total FROM blocks),
med_vals AS (SELECT YearsCodeProNumeric AS v, row_number() OVER (ORDER BY YearsCodeProNumeric) AS rn, count(*) OVER () AS m FROM clean WHERE YearsCodeProNumeric IS NOT NULL),
med AS (SELECT v AS median FROM med_vals WHERE rn = (m + 1) // 2),
fit_tokens AS (SELECT column_name, ord, cap, tok FROM (SELECT column_name, ord, cap, unnest(string_split(cell, ';')) AS tok FROM (SELECT ResponseId, 'Employment' AS column_name, 0 AS ord, 10 AS cap, Employment AS cell FROM clean UNION ALL SELECT ResponseId, 'LanguageHaveWorkedWith' AS column_name, 1 AS ord, 20 AS cap, LanguageHaveWorkedWith AS cell FROM clean UNION ALL SELECT ResponseId, 'DatabaseHaveWorkedWith' AS column_name, 2 AS ord, 15 AS cap, DatabaseHaveWorkedWith AS cell FROM clean UNION ALL SELECT ResponseId, 'PlatformHaveWorkedWith' AS column_name, 3 AS ord, 15 AS cap, PlatformHaveWorkedWith AS cell FROM clean)) WHERE length(tok) > 0),
vocab AS (SELECT * FROM (SELECT column_name, ord, cap, tok, count(*)::BIGINT AS occurrences,
                 row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, tok COLLATE "C" ASC)::INTEGER AS rank
          FROM fit_tokens GROUP BY column_name, ord, cap, tok) WHERE rank <= cap),
vblocks AS (SELECT ord, column_name, count(*)::INTEGER AS size FROM vocab GROUP BY ord, column_name),
vblock_offsets AS (SELECT ord, column_name, size, (coalesce(sum(size) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INTEGER AS off FROM vblocks),
total AS (SELECT (SELECT total FROM onehot_total) + 1 + (SELECT coalesce(sum(size), 0) FROM vblocks) AS vector_size),
onehot_slots AS (
  SELECT c.ResponseId, (o.off + coalesce(i.category_index, o.size - 1))::INTEGER AS slot, 1.0::DOUBLE AS value
  FROM (SELECT ResponseId, 'Country' AS column_name, 0 AS ord, Country AS value FROM clean UNION ALL SELECT ResponseId, 'Age' AS column_name, 1 AS ord, Age AS value FROM clean UNION ALL SELECT ResponseId, 'EdLevel' AS column_name, 2 AS ord, EdLevel AS value FROM clean UNION ALL SELECT ResponseId, 'RemoteWork' AS column_name, 3 AS ord, RemoteWork AS value FROM clean UNION ALL SELECT ResponseId, 'DevType' AS column_name, 4 AS ord, DevType AS value FROM clean UNION ALL SELECT ResponseId, 'OrgSize' AS column_name, 5 AS ord, OrgSize AS value FROM clean UNION ALL SELECT ResponseId, 'Industry' AS column_name, 6 AS ord, Industry AS value FROM clean) c JOIN block_offsets o ON o.column_name = c.column_name
  LEFT JOIN idx i ON i.column_name = c.column_name AND i.value = c.value),
num_slot AS (
  SELECT ResponseId, (SELECT total FROM onehot_total)::INTEGER AS slot, coalesce(YearsCodeProNumeric, (SELECT median FROM med)) AS value FROM clean),
row_tokens AS (SELECT DISTINCT ResponseId, column_name, tok FROM (SELECT ResponseId, column_name, unnest(string_split(cell, ';')) AS tok FROM (SELECT ResponseId, 'Employment' AS column_name, 0 AS ord, 10 AS cap, Employment AS cell FROM clean UNION ALL SELECT ResponseId, 'LanguageHaveWorkedWith' AS column_name, 1 AS ord, 20 AS cap, LanguageHaveWorkedWith AS cell FROM clean UNION ALL SELECT ResponseId, 'DatabaseHaveWorkedWith' AS column_name, 2 AS ord, 15 AS cap, DatabaseHaveWorkedWith AS cell FROM clean UNION ALL SELECT ResponseId, 'PlatformHaveWorkedWith' AS column_name, 3 AS ord, 15 AS cap, PlatformHaveWorkedWith AS cell FROM clean))),
multihot_slots AS (
  SELECT t.ResponseId, ((SELECT total FROM onehot_total) + 1 + o.off + v.rank - 1)::INTEGER AS slot, 1.0::DOUBLE AS value
  FROM row_tokens t JOIN vocab v ON v.column_name = t.column_name AND v.tok = t.tok
  JOIN vblock_offsets o ON o.column_name = t.column_name),
slots AS (SELECT * FROM onehot_slots UNION ALL SELECT * FROM num_slot WHERE value <> 0 UNION ALL SELECT * FROM multihot_slots)
SELECT ResponseId, slot, value, (SELECT vector_size FROM total)::INTEGER AS vector_size FROM slots
