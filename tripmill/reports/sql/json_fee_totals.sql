WITH lists AS MATERIALIZED (
    SELECT line_id, line_text -> '$.fees' AS fees
    FROM trip_json_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text, '$.fees') = 'ARRAY' END
),
fees AS (SELECT line_id, unnest(fees::JSON[]) AS fee FROM lists)
SELECT CASE WHEN json_type(fee, '$.kind') = 'VARCHAR' THEN lower(trim(fee ->> '$.kind', ' ')) END
           AS fee_kind,
       count(*) AS fee_count, count(DISTINCT line_id) AS line_count,
       sum(CASE WHEN json_type(fee, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (fee ->> '$.amount')::DOUBLE END) AS total_amount
FROM fees
WHERE json_type(fee) = 'OBJECT'
GROUP BY 1
