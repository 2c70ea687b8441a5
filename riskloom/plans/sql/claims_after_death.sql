-- claims_after_death: reference result in DuckDB SQL over the delivered tables.
WITH claims AS (
    SELECT BeneID AS beneficiary_id, ClaimID AS claim_id, Provider AS provider_id, 'inpatient' AS claim_type,
           CASE WHEN regexp_matches(ClaimStartDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimStartDt AS DATE) END AS claim_start_date, CASE WHEN regexp_matches(ClaimEndDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimEndDt AS DATE) END AS claim_end_date,
           CASE WHEN regexp_matches(AdmissionDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(AdmissionDt AS DATE) END AS admission_date,
           COALESCE(CASE WHEN regexp_matches(trim(InscClaimAmtReimbursed), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(InscClaimAmtReimbursed) AS DOUBLE) END, 0.0) AS reimbursement_amount, COALESCE(CASE WHEN regexp_matches(trim(DeductibleAmtPaid), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(DeductibleAmtPaid) AS DOUBLE) END, 0.0) AS deductible_paid,
           CAST(COALESCE(date_diff('day', CASE WHEN regexp_matches(ClaimStartDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimStartDt AS DATE) END, CASE WHEN regexp_matches(ClaimEndDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimEndDt AS DATE) END), 0) AS INTEGER) AS claim_duration_days,
           COALESCE(AttendingPhysician, 'UNKNOWN') AS attending_physician,
           ClmDiagnosisCode_1 AS primary_diagnosis_code, ClmProcedureCode_1 AS primary_procedure_code
    FROM inpatient_claims
    UNION ALL
    SELECT BeneID, ClaimID, Provider, 'outpatient', CASE WHEN regexp_matches(ClaimStartDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimStartDt AS DATE) END, CASE WHEN regexp_matches(ClaimEndDt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ClaimEndDt AS DATE) END, CAST(NULL AS DATE),
           COALESCE(CASE WHEN regexp_matches(trim(InscClaimAmtReimbursed), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(InscClaimAmtReimbursed) AS DOUBLE) END, 0.0), COALESCE(CASE WHEN regexp_matches(trim(DeductibleAmtPaid), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(DeductibleAmtPaid) AS DOUBLE) END, 0.0), 0,
           COALESCE(AttendingPhysician, 'UNKNOWN'), ClmDiagnosisCode_1, ClmProcedureCode_1
    FROM outpatient_claims
),
typed_patients AS (
    SELECT BeneID AS beneficiary_id, CASE WHEN regexp_matches(DOD, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DOD AS DATE) END AS dod, CASE WHEN regexp_matches(DOB, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(DOB AS DATE) END AS dob,
           CAST(COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_Alzheimer), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_Alzheimer) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_Heartfailure), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_Heartfailure) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_KidneyDisease), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_KidneyDisease) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_Cancer), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_Cancer) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_ObstrPulmonary), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_ObstrPulmonary) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_Depression), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_Depression) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_Diabetes), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_Diabetes) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_IschemicHeart), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_IschemicHeart) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_Osteoporasis), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_Osteoporasis) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_rheumatoidarthritis), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_rheumatoidarthritis) AS INTEGER) END, 0) + COALESCE(CASE WHEN regexp_matches(trim(ChronicCond_stroke), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ChronicCond_stroke) AS INTEGER) END, 0) AS INTEGER) AS chronic_condition_count,
           Gender AS beneficiary_gender, State AS beneficiary_state
    FROM beneficiaries
),
picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY dod DESC NULLS LAST, dob DESC NULLS LAST,
               chronic_condition_count DESC, beneficiary_gender DESC NULLS LAST, beneficiary_state DESC NULLS LAST) AS rn
        FROM typed_patients
    ) WHERE rn = 1
),
patients AS (
    SELECT beneficiary_id, dob, dod, dod IS NOT NULL AS is_deceased,
           CAST(CASE WHEN dob IS NULL THEN 0 ELSE year(DATE '2025-01-01') - year(dob)
                - CASE WHEN month(dob) > 1 OR (month(dob) = 1 AND day(dob) > 1) THEN 1 ELSE 0 END END AS INTEGER)
               AS beneficiary_age,
           chronic_condition_count, beneficiary_gender, beneficiary_state
    FROM picked
),
clean AS (
    SELECT c.*, p.dob, p.dod, p.is_deceased, p.beneficiary_age,
           p.chronic_condition_count, p.beneficiary_gender, p.beneficiary_state,
           dayofweek(c.claim_start_date) IN (0, 6) AS is_weekend_claim
    FROM claims c LEFT JOIN patients p USING (beneficiary_id)
)
SELECT provider_id, count(*) AS post_death_claims, count(DISTINCT beneficiary_id) AS distinct_patients,
       min(claim_start_date) AS first_post_death_date, sum(reimbursement_amount) AS amount
FROM clean WHERE claim_start_date > dod GROUP BY provider_id
