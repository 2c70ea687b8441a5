-- filings_per_accession: reference result in DuckDB SQL over the delivered tables.
WITH hits AS (
    SELECT split_part(_id, ':', 1) AS accession, substr(_id, strpos(_id, ':') + 1) AS file_name, poll_timestamp,
           CASE WHEN regexp_matches(_source.file_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(_source.file_date AS DATE) END AS filed
    FROM search_hits WHERE strpos(_id, ':') > 0
)
SELECT accession, count(*) AS hits, count(DISTINCT file_name) AS distinct_files, min(poll_timestamp) AS first_poll,
       max(poll_timestamp) AS last_poll,
       COALESCE(min(poll_timestamp) > CAST(min(filed) AS TIMESTAMP) + INTERVAL 2 DAY, false) AS late
FROM hits GROUP BY accession
