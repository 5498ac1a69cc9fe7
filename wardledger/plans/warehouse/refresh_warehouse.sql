-- uses: charges, refreshed_patient_versions, procedure_descriptions
SELECT source, transaction_id, patient_sk, amount, version AS patient_version, address AS patient_address,
    provider_id, coalesce(description, 'Unknown Procedure') AS procedure_description,
    service_date, (isodow(service_date) - 1)::INT AS day_of_week
FROM charges
LEFT JOIN refreshed_patient_versions USING (patient_key)
LEFT JOIN procedure_descriptions ON code = procedure_code::TEXT
