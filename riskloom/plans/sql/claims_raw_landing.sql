-- claims_raw_landing: reference result in DuckDB SQL over the delivered tables.
SELECT 'outpatient_claims' AS table_name, count(*) AS row_count FROM outpatient_claims UNION ALL
SELECT 'inpatient_claims', count(*) FROM inpatient_claims UNION ALL
SELECT 'beneficiaries', count(*) FROM beneficiaries UNION ALL
SELECT 'provider_labels', count(*) FROM provider_labels
