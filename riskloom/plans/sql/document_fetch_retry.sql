with landed as (
    select distinct partition as kafka_partition, "offset" as kafka_offset, timestamp as landed_at,
        case when json_valid(decode(value)) and json_type(decode(value)) = 'OBJECT' then decode(value) end as event
    from filing_events
), raw as (
    select kafka_partition, kafka_offset, landed_at, event ->> 'ingestion_id' as ingestion_id, event ->> 'filing_url' as filing_url from landed
), fetches as (
    select filing_url, min(fetched_at) as fetched_at from filing_documents where raw_payload is not null group by filing_url
)
select kafka_partition, kafka_offset, ingestion_id, raw.filing_url, fetched_at is not null as recovered, fetched_at,
    cast(floor((epoch_us(fetched_at) - epoch_us(landed_at)) / 1000000) as bigint) as wait_seconds
from raw left join fetches on raw.filing_url = fetches.filing_url
where fetched_at is null or fetched_at > landed_at
