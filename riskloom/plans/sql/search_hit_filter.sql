-- search_hit_filter: reference result in DuckDB SQL over the delivered tables.
SELECT _id, COALESCE(_source.root_forms[1], _source.form_type) AS form, CASE WHEN regexp_matches(_source.file_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(_source.file_date AS DATE) END AS file_date, poll_timestamp
FROM search_hits
WHERE COALESCE(_source.root_forms[1], _source.form_type) IN ('10-K', '10-Q', '8-K') AND CASE WHEN regexp_matches(_source.file_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(_source.file_date AS DATE) END BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
