select distinct on (partition, "offset") partition as kafka_partition, "offset" as kafka_offset, timestamp as message_time,
    decode(key) as message_key, value
from filing_events
join (select partition, min("offset") as first from filing_events where timestamp >= timestamp '2024-04-01' group by partition) using (partition)
where "offset" >= first
