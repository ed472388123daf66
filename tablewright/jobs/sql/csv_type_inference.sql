WITH lines AS (
    SELECT file_name, site_id, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM heat_feed_files)
), divided AS (
    SELECT *,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
    WHERE line <> ''
), headed AS (
    SELECT *, [lower(name) FOR name IN first(fields) OVER own] AS header, row_number() OVER own = 1 AS is_header
    FROM divided
    WINDOW own AS (PARTITION BY file_name ORDER BY line_no)
), cells AS (
    SELECT file_name, is_header, unnest(header) AS column_name, unnest(fields) AS cell
    FROM headed
    WHERE len(fields) = len(header)
), judged AS (
    SELECT *,
           cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
           regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_integer,
           regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number
    FROM cells
)
SELECT column_name,
       count(DISTINCT file_name) AS n_files,
       count(*) FILTER (NOT is_header) AS n_cells,
       count(*) FILTER (NOT is_header AND missing) AS n_missing,
       CASE WHEN n_cells > 0 AND bool_and(is_header OR is_integer) THEN 'bigint'
            WHEN bool_and(is_header OR missing OR is_number) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM judged
GROUP BY column_name
