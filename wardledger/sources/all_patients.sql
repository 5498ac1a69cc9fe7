-- Both patient registers in one schema.
SELECT *, source || '_' || patient_id AS unified_patient_id
FROM (
    SELECT *, 'hospital_a' AS source FROM patients_a
    UNION ALL
    SELECT *, 'hospital_b' FROM patients_b
)
