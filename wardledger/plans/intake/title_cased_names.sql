-- Every spelling of a patient's name, in the registers or the update feed, with its title case.
-- uses: all_patients
SELECT name,
    array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(name, '\pL+|\PL+')], ''
    ) AS titled
FROM (
    SELECT unnest([first_name, last_name, middle_name]) AS name FROM all_patients
    UNION
    SELECT unnest([first_name, last_name, middle_name]) FROM patient_updates
)
