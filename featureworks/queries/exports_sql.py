"""DuckDB reference SQL for the CSV export reports, reading file contents from the ``car_csv_files`` table."""

_INTEGER_PATTERN = r"'[+-]?\d+'"
_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)'"

_LINES_CTE = r"""
split AS (
    SELECT file_name, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines
    FROM car_csv_files
),
numbered AS (SELECT file_name, unnest(lines) || ',' AS line, generate_subscripts(lines, 1) = 1 AS is_header FROM split),
lines AS (
    SELECT file_name, is_header, regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           list_transform(
               regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM numbered
)
"""

_VALIDATED_LINES = f"""
WITH {_LINES_CTE}
SELECT file_name, fields,
       is_well_quoted AND len(fields) = 9 AND fields[1] IS NOT NULL
       AND regexp_full_match(fields[1], {_INTEGER_PATTERN}) AND try_cast(fields[1] AS BIGINT) IS NOT NULL
       AND (fields[3] IS NULL OR regexp_full_match(fields[3], {_INTEGER_PATTERN}) AND try_cast(fields[3] AS INT) IS NOT NULL)
       AND (fields[4] IS NULL OR regexp_full_match(fields[4], {_INTEGER_PATTERN}) AND try_cast(fields[4] AS INT) IS NOT NULL)
       AND (fields[5] IS NULL OR regexp_full_match(fields[5], {_DECIMAL_PATTERN})) AS is_accepted
FROM lines WHERE NOT is_header
"""

ACCEPTED_LINES = f"""
SELECT file_name, fields[1]::BIGINT AS listing_id, fields[2] AS car_model, fields[3]::INT AS year,
       fields[4]::INT AS selling_price, fields[5]::DOUBLE AS km_driven, fields[6] AS fuel,
       fields[7] AS seller_type, fields[8] AS transmission, fields[9] AS owner
FROM ({_VALIDATED_LINES}) WHERE is_accepted
"""

LINE_COUNTS = f"""
SELECT file_name, count(*) FILTER (is_accepted) AS n_accepted, count(*) FILTER (NOT is_accepted) AS n_rejected
FROM ({_VALIDATED_LINES}) GROUP BY file_name
"""

INFERRED_COLUMNS = f"""
WITH {_LINES_CTE},
header AS (SELECT fields FROM lines WHERE is_header ORDER BY file_name LIMIT 1),
named AS (SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name FROM header),
cells AS (SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS cell FROM lines WHERE NOT is_header)
SELECT (place - 1)::INT AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(try_cast(whole AS INT)) = count(cell) THEN 'int'
            WHEN count(try_cast(whole AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {_DECIMAL_PATTERN})) THEN 'double'
            ELSE 'string' END AS data_type,
       true AS is_nullable
FROM named LEFT JOIN (SELECT *, if(regexp_full_match(cell, {_INTEGER_PATTERN}), cell, NULL) AS whole FROM cells) USING (place)
GROUP BY place, column_name
"""
