WITH objects AS (
    SELECT application_id, CASE WHEN json_valid(details) THEN details::JSON END AS document FROM loan_applications
), members AS (
    SELECT application_id, 'details_' || member.key AS column_name, member.value, json_type(member.value) AS kind
    FROM objects, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY application_id, member.key ORDER BY member.id DESC) = 1
)
SELECT application_id,
       column_name,
       CASE WHEN bool_and(kind = 'BOOLEAN') OVER same_key THEN 'boolean'
            WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL) OVER same_key THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OVER same_key THEN 'double'
            ELSE 'string' END AS column_type,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number_value,
       CASE WHEN kind = 'BOOLEAN' THEN value::BOOLEAN END AS bool_value,
       CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END AS text_value,
       CASE WHEN kind IN ('OBJECT', 'ARRAY') THEN value::VARCHAR END AS nested_json
FROM members
WHERE kind <> 'NULL'
WINDOW same_key AS (PARTITION BY column_name)
