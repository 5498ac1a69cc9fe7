SELECT upper(trim(cpt_code, $blank)) AS procedure_code,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], '') AS procedure_description,
    category
FROM (SELECT *, regexp_extract_all(trim(description, $blank), '\pL+|\PL+') AS runs FROM procedure_lookup)
