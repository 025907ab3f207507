-- Each landed record with its texts by column name (cells), its key and any reason to refuse it.
WITH texts AS (
    SELECT record_id, unnest([true, false]) AS is_header,
           unnest([regexp_replace(header_text, '^\x{FEFF}', ''), record_text]) || ',' AS text
    FROM extract_records
), lists AS (
    SELECT record_id, is_header, list_transform(
        regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM texts
    WHERE regexp_full_match(text, '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),)+')
), split AS (
    SELECT r.record_id, delivery_id, target_table, h.fields AS names, b.fields, declared
    FROM extract_records r
    LEFT JOIN (SELECT * FROM lists WHERE is_header) h ON h.record_id = r.record_id
    LEFT JOIN (SELECT * FROM lists WHERE NOT is_header) b ON b.record_id = r.record_id
    LEFT JOIN (SELECT table_name, list(column_name) AS declared FROM staging_columns GROUP BY ALL)
        ON table_name = target_table
), fields AS (
    SELECT record_id, column_name, ordinal_position, is_key,
           nullif(fields[list_position(names, column_name)], '') AS text,
           CASE data_type
               WHEN 'VARCHAR' THEN true
               WHEN 'INTEGER' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS INT) IS NOT NULL
               WHEN 'DECIMAL(10,2)' THEN text SIMILAR TO '-?\d+(\.\d+)?'
                   AND text NOT SIMILAR TO '-?0*([1-9]\d{8}|9{8}\.99[5-9]).*'
               WHEN 'DECIMAL(18,4)' THEN text SIMILAR TO '-?\d+(\.\d+)?'
                   AND text NOT SIMILAR TO '-?0*([1-9]\d{14}|9{14}\.9999[5-9]).*'
               ELSE text SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'
                   AND coalesce(starts_with(try_cast(text AS TIMESTAMP)::VARCHAR, text), false)
           END AS fits
    FROM split JOIN staging_columns ON table_name = target_table
), contents AS (
    SELECT record_id, map_from_entries(list((column_name, text))) AS cells,
           any_value(text) FILTER (is_key AND ordinal_position = 1) AS key_id,
           any_value(try_cast(text AS INT)) FILTER (is_key AND ordinal_position = 2) AS key_no,
           min_by(column_name, ordinal_position) FILTER (text IS NOT NULL AND NOT fits) AS misfit,
           min_by(column_name, ordinal_position) FILTER (text IS NULL AND is_key) AS empty_key
    FROM fields
    GROUP BY record_id
)
SELECT record_id, delivery_id, target_table, cells, key_id, key_no,
       CASE WHEN declared IS NULL THEN 'unknown_table'
            WHEN names IS NULL OR list_unique(names) < len(names)
                OR NOT list_has_all(declared, names)
                THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN misfit IS NOT NULL THEN 'bad_value'
            WHEN empty_key IS NOT NULL THEN 'null_key' END AS reason,
       CASE reason WHEN 'bad_value' THEN misfit WHEN 'null_key' THEN empty_key END AS column_name
FROM split LEFT JOIN contents USING (record_id)
