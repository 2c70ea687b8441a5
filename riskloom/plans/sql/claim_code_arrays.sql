-- claim_code_arrays: reference result in DuckDB SQL over the delivered tables.
SELECT ClaimID AS claim_id, Provider AS provider_id, 'inpatient' AS claim_type,
       list_filter([ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10], lambda x: x IS NOT NULL AND x <> '' AND x <> 'NA') AS diagnosis_codes, list_filter([ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6], lambda x: x IS NOT NULL AND x <> '' AND x <> 'NA') AS procedure_codes
FROM inpatient_claims
UNION ALL
SELECT ClaimID, Provider, 'outpatient', list_filter([ClmDiagnosisCode_1, ClmDiagnosisCode_2, ClmDiagnosisCode_3, ClmDiagnosisCode_4, ClmDiagnosisCode_5, ClmDiagnosisCode_6, ClmDiagnosisCode_7, ClmDiagnosisCode_8, ClmDiagnosisCode_9, ClmDiagnosisCode_10], lambda x: x IS NOT NULL AND x <> '' AND x <> 'NA'), list_filter([ClmProcedureCode_1, ClmProcedureCode_2, ClmProcedureCode_3, ClmProcedureCode_4, ClmProcedureCode_5, ClmProcedureCode_6], lambda x: x IS NOT NULL AND x <> '' AND x <> 'NA') FROM outpatient_claims
