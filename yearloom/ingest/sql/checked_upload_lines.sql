-- The data lines of the uploads with their fields, their header's fields and the reason to refuse them.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM (SELECT DISTINCT * FROM upload_lines)
), headers AS (
    SELECT upload_id, line AS header, fields AS header_fields,
           fields[1:5] = ['Model', 'Scenario', 'Region', 'Variable', 'Unit'] AND len(fields) > 5
           AND len(list_distinct(list_filter(fields[6:], lambda f: regexp_full_match(f, '[0-9]{4}'))))
               = len(fields) - 5 AS sound
    FROM parsed
    WHERE line_no = 1
)
SELECT upload_id, line_no, scale, line, fields, header_fields,
       CASE WHEN sound IS NOT TRUE THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header_fields) THEN 'shape'
            WHEN list_contains(fields[1:4], '') THEN 'key'
            WHEN len(list_filter(fields[6:], lambda f: f <> '' AND NOT (
                     regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)))) > 0 THEN 'number'
       END AS reason
FROM parsed LEFT JOIN headers USING (upload_id)
WHERE line_no > 1 AND line <> '' AND line IS DISTINCT FROM header
