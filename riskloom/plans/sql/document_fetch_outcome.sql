-- document_fetch_outcome: reference result in DuckDB SQL over the delivered tables.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(value)) AS v FROM filing_events
), j AS (
    SELECT *, COALESCE(json_valid(v) AND try(json_type(v)) = 'OBJECT', false) AS ok FROM m
), docs AS (
    SELECT filing_url, arg_max(raw_payload, fetched_at) AS raw_payload FROM filing_documents GROUP BY filing_url
), raw AS (
    SELECT j."partition" AS kafka_partition, j."offset" AS kafka_offset, CASE WHEN ok THEN try(json_extract_string(j.v, '$.ingestion_id')) END AS ingestion_id, CASE WHEN ok THEN try(json_extract_string(j.v, '$.ingestion_timestamp')) END AS ingestion_timestamp, CASE WHEN ok THEN try(json_extract_string(j.v, '$.company_name')) END AS company_name, CASE WHEN ok THEN try(json_extract_string(j.v, '$.ticker')) END AS ticker, CASE WHEN ok THEN try(json_extract_string(j.v, '$.cik')) END AS cik, CASE WHEN ok THEN try(json_extract_string(j.v, '$.filing_type')) END AS filing_type, CASE WHEN ok THEN try(json_extract_string(j.v, '$.filed_date')) END AS filed_date, CASE WHEN ok THEN try(json_extract_string(j.v, '$.period_of_report')) END AS period_of_report, CASE WHEN ok THEN try(json_extract_string(j.v, '$.filing_url')) END AS filing_url, CASE WHEN ok THEN try(json_extract_string(j.v, '$.source')) END AS source,
           d.raw_payload
    FROM j LEFT JOIN docs d ON d.filing_url = CASE WHEN j.ok THEN try(json_extract_string(j.v, '$.filing_url')) END
)
SELECT kafka_partition, count(*) AS messages, count(*) FILTER (WHERE raw_payload IS NOT NULL) AS fetched,
       count(*) FILTER (WHERE raw_payload IS NULL) AS not_fetched,
       count(*) FILTER (WHERE COALESCE(strpos(filing_url, '/cgi-bin/') > 0, false)) AS page_addresses
FROM raw GROUP BY kafka_partition
