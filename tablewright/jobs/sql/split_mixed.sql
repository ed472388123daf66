SELECT application_id,
       try_cast(regexp_extract(desk_code, '[0-9]+') AS DOUBLE) AS desk_codenum,
       left(desk_code, 1) AS desk_codecat
FROM loan_applications
