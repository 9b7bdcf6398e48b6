SELECT 'stored' AS origin, * EXCLUDE (src_seq) FROM weather
UNION ALL BY NAME
SELECT 'fetched' AS origin, * EXCLUDE (is_answer, is_object) FROM weather_records WHERE is_answer
