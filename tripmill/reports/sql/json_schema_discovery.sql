WITH objects AS MATERIALIZED (
    SELECT line_id, line_text::JSON AS document
    FROM trip_json_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
),
fields AS (
    SELECT line_id, field.key AS field_name, arg_max(field.type, field.id) AS stored_as
    FROM objects, LATERAL json_each(document) AS field
    GROUP BY ALL
)
SELECT field_name,
       CASE WHEN stored_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN stored_as = 'VARCHAR' THEN 'string' ELSE lower(stored_as) END AS json_type,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM fields
GROUP BY ALL
