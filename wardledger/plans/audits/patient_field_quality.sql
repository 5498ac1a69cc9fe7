-- uses: patient_field_states
SELECT source, field,
    count(*) FILTER (state = 'usable') AS n_usable,
    count(*) FILTER (state = 'missing') AS n_missing,
    count(*) FILTER (state = 'blank') AS n_blank,
    count(*) FILTER (state = 'invalid') AS n_invalid,
    n_usable / count(*) AS usable_share
FROM patient_field_states
GROUP BY source, field
