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
), named AS (
    SELECT *,
           fields[list_position(header, 'date')] AS date_text,
           [if(isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM headed
    WHERE NOT is_header AND len(fields) = len(header)
), good AS (
    SELECT file_name, line_no, site_id,
           try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS moment,
           numbers[list_position(header, 'heat_demand_hour_mean')] AS heat_demand_hour_mean,
           numbers[list_position(header, 'heat_demand_hour_max')] AS heat_demand_hour_max,
           numbers[list_position(header, 'heat_demand_hour_min')] AS heat_demand_hour_min,
           numbers[list_position(header, 'heat_demand_hour_total')] AS heat_demand_hour_total,
           nullif(fields[list_position(header, 'reg_dt')], '') AS reg_dt
    FROM named
    WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = date_text
)
SELECT file_name, site_id, strftime(moment, '%Y-%m-%dT%H:%M:%S.000') AS date, COLUMNS('^heat_demand'), reg_dt
FROM good
