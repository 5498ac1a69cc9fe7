-- uses: charges
SELECT source, encounter_id,
    CASE
        WHEN count(transaction_id) = 0 THEN 'unbilled'
        WHEN count(visit.encounter_id) = 0 THEN 'no_encounter'
        WHEN bool_or(lower(trim(charges.patient_id, $blank)) <> lower(trim(visit.patient_id, $blank)))
            THEN 'patient_mismatch'
    END AS issue,
    encounter_date,
    count(transaction_id) AS n_charges,
    coalesce(sum(amount_in_cents), 0)::BIGINT AS billed_cents
FROM encounters AS visit
FULL JOIN charges USING (source, encounter_id)
WHERE encounter_id IS NOT NULL
GROUP BY source, encounter_id, encounter_date
HAVING issue IS NOT NULL
