-- ticker_event_order: reference result in DuckDB SQL over the delivered tables.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(key)) AS message_key, "timestamp" AS ts,
           try(decode(value)) AS v
    FROM filing_events
), j AS (
    SELECT *, COALESCE(json_valid(v) AND try(json_type(v)) = 'OBJECT', false) AS ok FROM m
)
SELECT message_key, "partition" AS kafka_partition, "offset" AS kafka_offset,
       row_number() OVER (PARTITION BY message_key ORDER BY "partition", "offset") AS key_sequence,
       CAST(floor((epoch_us(ts) - epoch_us(try_cast(CASE WHEN ok THEN try(json_extract_string(v, '$.ingestion_timestamp')) END AS TIMESTAMPTZ)))
            / 1000000.0) AS BIGINT) AS delay_seconds
FROM j
