-- claims_date_violations: reference result in DuckDB SQL over the delivered tables.
SELECT 'inpatient' AS source, ClaimID AS claim_id, Provider AS provider_id, 'ClaimStartDt' AS column_name, ClaimStartDt AS raw_value FROM inpatient_claims WHERE ClaimStartDt IS NOT NULL AND (CASE WHEN regexp_matches(ClaimStartDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimStartDt AS DATE) END) IS NULL
UNION ALL
SELECT 'inpatient' AS source, ClaimID AS claim_id, Provider AS provider_id, 'ClaimEndDt' AS column_name, ClaimEndDt AS raw_value FROM inpatient_claims WHERE ClaimEndDt IS NOT NULL AND (CASE WHEN regexp_matches(ClaimEndDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimEndDt AS DATE) END) IS NULL
UNION ALL
SELECT 'inpatient' AS source, ClaimID AS claim_id, Provider AS provider_id, 'AdmissionDt' AS column_name, AdmissionDt AS raw_value FROM inpatient_claims WHERE AdmissionDt IS NOT NULL AND (CASE WHEN regexp_matches(AdmissionDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(AdmissionDt AS DATE) END) IS NULL
UNION ALL
SELECT 'inpatient' AS source, ClaimID AS claim_id, Provider AS provider_id, 'DischargeDt' AS column_name, DischargeDt AS raw_value FROM inpatient_claims WHERE DischargeDt IS NOT NULL AND (CASE WHEN regexp_matches(DischargeDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DischargeDt AS DATE) END) IS NULL
UNION ALL
SELECT 'outpatient' AS source, ClaimID AS claim_id, Provider AS provider_id, 'ClaimStartDt' AS column_name, ClaimStartDt AS raw_value FROM outpatient_claims WHERE ClaimStartDt IS NOT NULL AND (CASE WHEN regexp_matches(ClaimStartDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimStartDt AS DATE) END) IS NULL
UNION ALL
SELECT 'outpatient' AS source, ClaimID AS claim_id, Provider AS provider_id, 'ClaimEndDt' AS column_name, ClaimEndDt AS raw_value FROM outpatient_claims WHERE ClaimEndDt IS NOT NULL AND (CASE WHEN regexp_matches(ClaimEndDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimEndDt AS DATE) END) IS NULL
