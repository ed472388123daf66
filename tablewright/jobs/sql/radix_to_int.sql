SELECT application_id,
       CASE WHEN regexp_full_match(literal, '0b[01]+|0x[0-9a-f]+|[+-]?[0-9]+')
            THEN try_cast(literal AS BIGINT) END AS dec_flags
FROM (SELECT *, lower(regexp_replace(flags, '^[\s\v]+|[\s\v]+$', '', 'g')) AS literal FROM loan_applications)
