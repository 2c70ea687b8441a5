-- filing_event_parse: reference result in DuckDB SQL over the delivered tables.
WITH m AS (
    SELECT *, try(decode(value)) AS v FROM filing_events
), j AS (
    SELECT *, COALESCE(json_valid(v) AND try(json_type(v)) = 'OBJECT', false) AS ok FROM m
)
SELECT try(decode(key)) AS message_key, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS message_time,
       ok AS parse_ok, CASE WHEN ok THEN try(json_extract_string(v, '$.ingestion_id')) END AS ingestion_id, CASE WHEN ok THEN try(json_extract_string(v, '$.ingestion_timestamp')) END AS ingestion_timestamp, CASE WHEN ok THEN try(json_extract_string(v, '$.company_name')) END AS company_name, CASE WHEN ok THEN try(json_extract_string(v, '$.ticker')) END AS ticker, CASE WHEN ok THEN try(json_extract_string(v, '$.cik')) END AS cik, CASE WHEN ok THEN try(json_extract_string(v, '$.filing_type')) END AS filing_type, CASE WHEN ok THEN try(json_extract_string(v, '$.filed_date')) END AS filed_date, CASE WHEN ok THEN try(json_extract_string(v, '$.period_of_report')) END AS period_of_report, CASE WHEN ok THEN try(json_extract_string(v, '$.filing_url')) END AS filing_url, CASE WHEN ok THEN try(json_extract_string(v, '$.source')) END AS source
FROM j
