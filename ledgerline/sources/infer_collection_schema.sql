-- Per collection and top-level field: the widened type of its non-null values.
WITH objects AS (
    SELECT collection, line FROM export_lines
    WHERE coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT'
), fields AS (
    SELECT collection, line, unnest(json_keys(line)) AS field FROM objects
), classed AS (
    SELECT collection, field,
           CASE json_type(line, '$."' || replace(field, '"', '\"') || '"')
                WHEN 'NULL' THEN NULL
                WHEN 'UBIGINT' THEN 'int' WHEN 'BIGINT' THEN 'int'
                WHEN 'DOUBLE' THEN 'float'
                WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array'
                WHEN 'OBJECT' THEN 'struct'
                WHEN 'VARCHAR' THEN CASE
                    WHEN regexp_matches(json_extract_string(line, '$."' || field || '"'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                     AND try_cast(json_extract_string(line, '$."' || field || '"') AS TIMESTAMPTZ) IS NOT NULL
                    THEN 'timestamp' ELSE 'text' END
                ELSE 'text' END AS class
    FROM fields
), counts AS (
    SELECT collection, field, count(class) AS n,
           count(*) FILTER (WHERE class = 'int') AS i, count(*) FILTER (WHERE class = 'float') AS f,
           count(*) FILTER (WHERE class = 'boolean') AS b, count(*) FILTER (WHERE class = 'timestamp') AS t,
           count(*) FILTER (WHERE class = 'array') AS a, count(*) FILTER (WHERE class = 'struct') AS s
    FROM classed GROUP BY 1, 2
)
SELECT collection, field,
       CASE WHEN n = 0 THEN 'string' WHEN i = n THEN 'bigint' WHEN i + f = n THEN 'double'
            WHEN b = n THEN 'boolean' WHEN t = n THEN 'timestamp' WHEN a = n THEN 'array'
            WHEN s = n THEN 'struct' ELSE 'string' END AS data_type
FROM counts
