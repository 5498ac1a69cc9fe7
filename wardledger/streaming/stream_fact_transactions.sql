-- uses: distinct_transaction_updates, current_patient_versions, procedure_descriptions
SELECT update_id, feed.source, transaction_id, patient_sk,
    coalesce(description, 'Unknown Procedure') AS procedure_description, service_date, amount,
    if(amount <= 0 OR service_date IS NULL, 'quarantine', 'fact') AS route
FROM distinct_transaction_updates AS feed
LEFT JOIN current_patient_versions ON patient_key = lower(trim(feed.source || '_' || feed.patient_id, $blank))
LEFT JOIN procedure_descriptions ON code = procedure_code::TEXT
