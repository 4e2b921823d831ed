-- Sparse term counts of labelled latest descriptions over the vocabulary.
WITH latest AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1),
docs AS (SELECT incident_id, list_filter(regexp_extract_all(lower(coalesce(descript, '')), '[A-Za-z0-9_]+'), lambda w: lower(w) NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')) AS filtered FROM latest WHERE (CASE WHEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> '' THEN upper(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) END) IS NOT NULL),
terms AS (SELECT incident_id, unnest(filtered) AS term FROM docs),
stats AS (SELECT term, count(DISTINCT incident_id) AS doc_freq, count(*) AS total_count FROM terms GROUP BY term),
vocab AS (SELECT term, (row_number() OVER (ORDER BY total_count DESC, term ASC) - 1)::INTEGER AS term_index,
                 doc_freq, total_count FROM stats WHERE doc_freq >= 5)
SELECT t.incident_id, v.term_index, count(*) AS count
FROM terms t JOIN vocab v ON t.term = v.term
WHERE v.term_index < 10000
GROUP BY t.incident_id, v.term_index
