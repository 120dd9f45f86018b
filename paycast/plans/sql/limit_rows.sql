-- First 20 survey rows by ResponseId.
SELECT ResponseId, MainBranch, Country, ConvertedCompYearly FROM survey_responses ORDER BY ResponseId LIMIT 20
