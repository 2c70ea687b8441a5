WITH landed AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, min(timestamp) AS reported_at, any_value(try(decode(value))) AS v
  FROM filing_events GROUP BY ALL
), events AS (
  SELECT kafka_partition, kafka_offset, reported_at,
         CASE WHEN json_valid(v) AND try(json_type(v)) = 'OBJECT' THEN v END AS event
  FROM landed
), filings AS (
  SELECT kafka_partition, kafka_offset, reported_at, event ->> 'ingestion_id' AS ingestion_id,
         replace(regexp_extract(event ->> 'filing_url', '/Archives/data/[^/]*/([^/]+)/', 1), '-', '') AS accession,
         coalesce(event ->> 'ingestion_id' IS NOT NULL AND trim(event ->> 'filing_type') <> '' AND event ->> 'filed_date' IS NOT NULL, false) AS valid
  FROM events
), latest AS (
  SELECT accession, max(reported_at) AS recovered_at FROM filings WHERE valid AND accession <> '' GROUP BY accession
)
SELECT kafka_partition, kafka_offset, ingestion_id, accession, reported_at, recovered_at,
       cast(floor((epoch_us(recovered_at) - epoch_us(reported_at)) / 1000000) AS bigint) AS wait_seconds
FROM filings JOIN latest USING (accession)
WHERE NOT valid AND recovered_at > reported_at
