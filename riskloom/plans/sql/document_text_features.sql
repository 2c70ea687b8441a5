-- document_text_features: reference result in DuckDB SQL over the delivered tables.
WITH c AS (
    SELECT filing_url, fetched_at, raw_payload,
           regexp_replace(
               trim(regexp_replace(regexp_replace(raw_payload, '<[^>]*>', ' ', 'g'), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '),
               '[^\pL\pM\pN_\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}.,;:!?()\-]', ' ', 'g') AS clean
    FROM filing_documents
)
SELECT filing_url, fetched_at,
       CASE WHEN raw_payload IS NULL OR raw_payload = '' THEN NULL ELSE substr(clean, 1, 500000) END AS raw_text,
       CAST(CASE WHEN raw_payload IS NULL OR raw_payload = '' THEN 0
            ELSE len(list_filter(regexp_split_to_array(clean, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '')) END AS INTEGER) AS word_count,
       COALESCE(raw_payload <> '' AND regexp_matches(lower(clean), 'risk[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+factors|item[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+1a'), false) AS has_risk_section,
       COALESCE(raw_payload <> '' AND regexp_matches(lower(clean),
           'forward(?s:.)looking[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+statements?|future[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+results|may[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+differ[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+materially'), false)
           AS has_forward_looking,
       CASE WHEN raw_payload IS NULL OR raw_payload = '' THEN 'empty_payload' END AS parse_error
FROM c
