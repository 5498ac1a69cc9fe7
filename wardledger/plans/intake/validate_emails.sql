SELECT update_id, email,
    coalesce(regexp_full_match(email, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+\n?'), false) AS email_valid
FROM patient_updates
