-- feature_standardization: reference result in DuckDB SQL over the delivered tables.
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
),
features AS (
    SELECT provider_id, count(*) AS total_claims, count(DISTINCT beneficiary_id) AS unique_patients,
           count(DISTINCT attending_physician) AS unique_physicians, sum(reimbursement_amount) AS total_reimbursement,
           avg(reimbursement_amount) AS avg_claim_amount, avg(claim_duration_days) AS avg_claim_duration_days,
           avg(chronic_condition_count) AS avg_chronic_conditions,
           count(DISTINCT primary_diagnosis_code) AS distinct_diagnosis_codes,
           count(DISTINCT primary_procedure_code) AS distinct_procedure_codes,
           count(*) FILTER (WHERE claim_type = 'inpatient') AS total_inpatient_claims,
           count(*) FILTER (WHERE claim_type = 'outpatient') AS total_outpatient_claims,
           (count(*) - count(DISTINCT claim_id)) / count(*)::DOUBLE AS duplicate_claim_ratio,
           count(*) FILTER (WHERE is_weekend_claim) / count(*)::DOUBLE AS weekend_claim_ratio,
           count(*) FILTER (WHERE primary_procedure_code IN ('4154','1761','3995','0106','3310','3722','5119'))
               / count(*)::DOUBLE AS high_cost_procedure_ratio,
           count(*) FILTER (WHERE is_deceased) AS deceased_patient_claims
    FROM clean GROUP BY provider_id
),
profile AS (
    SELECT f.*, CASE WHEN unique_patients > 0 THEN total_reimbursement / unique_patients ELSE 0.0 END
               AS reimbursement_per_patient,
           COALESCE(l.PotentialFraud = 'Yes', false) AS is_fraud
    FROM features f LEFT JOIN provider_labels l ON l.Provider = f.provider_id
),
filled AS (SELECT provider_id, COALESCE(total_claims::DOUBLE, 0.0) AS total_claims, COALESCE(unique_patients::DOUBLE, 0.0) AS unique_patients, COALESCE(unique_physicians::DOUBLE, 0.0) AS unique_physicians, COALESCE(avg_claim_amount::DOUBLE, 0.0) AS avg_claim_amount, COALESCE(avg_claim_duration_days::DOUBLE, 0.0) AS avg_claim_duration_days, COALESCE(avg_chronic_conditions::DOUBLE, 0.0) AS avg_chronic_conditions, COALESCE(duplicate_claim_ratio::DOUBLE, 0.0) AS duplicate_claim_ratio, COALESCE(weekend_claim_ratio::DOUBLE, 0.0) AS weekend_claim_ratio, COALESCE(high_cost_procedure_ratio::DOUBLE, 0.0) AS high_cost_procedure_ratio, COALESCE(reimbursement_per_patient::DOUBLE, 0.0) AS reimbursement_per_patient FROM profile),
stats AS (SELECT avg(total_claims) AS m_total_claims, CASE WHEN stddev_pop(total_claims) > 0 THEN stddev_pop(total_claims) ELSE 1.0 END AS s_total_claims, avg(unique_patients) AS m_unique_patients, CASE WHEN stddev_pop(unique_patients) > 0 THEN stddev_pop(unique_patients) ELSE 1.0 END AS s_unique_patients, avg(unique_physicians) AS m_unique_physicians, CASE WHEN stddev_pop(unique_physicians) > 0 THEN stddev_pop(unique_physicians) ELSE 1.0 END AS s_unique_physicians, avg(avg_claim_amount) AS m_avg_claim_amount, CASE WHEN stddev_pop(avg_claim_amount) > 0 THEN stddev_pop(avg_claim_amount) ELSE 1.0 END AS s_avg_claim_amount, avg(avg_claim_duration_days) AS m_avg_claim_duration_days, CASE WHEN stddev_pop(avg_claim_duration_days) > 0 THEN stddev_pop(avg_claim_duration_days) ELSE 1.0 END AS s_avg_claim_duration_days, avg(avg_chronic_conditions) AS m_avg_chronic_conditions, CASE WHEN stddev_pop(avg_chronic_conditions) > 0 THEN stddev_pop(avg_chronic_conditions) ELSE 1.0 END AS s_avg_chronic_conditions, avg(duplicate_claim_ratio) AS m_duplicate_claim_ratio, CASE WHEN stddev_pop(duplicate_claim_ratio) > 0 THEN stddev_pop(duplicate_claim_ratio) ELSE 1.0 END AS s_duplicate_claim_ratio, avg(weekend_claim_ratio) AS m_weekend_claim_ratio, CASE WHEN stddev_pop(weekend_claim_ratio) > 0 THEN stddev_pop(weekend_claim_ratio) ELSE 1.0 END AS s_weekend_claim_ratio, avg(high_cost_procedure_ratio) AS m_high_cost_procedure_ratio, CASE WHEN stddev_pop(high_cost_procedure_ratio) > 0 THEN stddev_pop(high_cost_procedure_ratio) ELSE 1.0 END AS s_high_cost_procedure_ratio, avg(reimbursement_per_patient) AS m_reimbursement_per_patient, CASE WHEN stddev_pop(reimbursement_per_patient) > 0 THEN stddev_pop(reimbursement_per_patient) ELSE 1.0 END AS s_reimbursement_per_patient FROM filled)
SELECT provider_id, (total_claims - m_total_claims) / s_total_claims AS z_total_claims, (unique_patients - m_unique_patients) / s_unique_patients AS z_unique_patients, (unique_physicians - m_unique_physicians) / s_unique_physicians AS z_unique_physicians, (avg_claim_amount - m_avg_claim_amount) / s_avg_claim_amount AS z_avg_claim_amount, (avg_claim_duration_days - m_avg_claim_duration_days) / s_avg_claim_duration_days AS z_avg_claim_duration_days, (avg_chronic_conditions - m_avg_chronic_conditions) / s_avg_chronic_conditions AS z_avg_chronic_conditions, (duplicate_claim_ratio - m_duplicate_claim_ratio) / s_duplicate_claim_ratio AS z_duplicate_claim_ratio, (weekend_claim_ratio - m_weekend_claim_ratio) / s_weekend_claim_ratio AS z_weekend_claim_ratio, (high_cost_procedure_ratio - m_high_cost_procedure_ratio) / s_high_cost_procedure_ratio AS z_high_cost_procedure_ratio, (reimbursement_per_patient - m_reimbursement_per_patient) / s_reimbursement_per_patient AS z_reimbursement_per_patient FROM filled, stats
