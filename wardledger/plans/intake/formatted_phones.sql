-- Every phone number of at least ten digits, in the registers or the update feed, with its standard form.
-- uses: all_patients
SELECT phone_number, concat_ws('-', '+1', digits[-10:-8], digits[-7:-5], digits[-4:]) AS formatted
FROM (
    SELECT phone_number, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM (SELECT phone_number FROM all_patients UNION SELECT phone_number FROM patient_updates)
)
WHERE length(digits) >= 10
