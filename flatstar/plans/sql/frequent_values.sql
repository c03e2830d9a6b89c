-- Values that at least one row in a hundred has, per column of the star tables.
WITH held AS (
    SELECT 'lineorder' AS table_name, column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lineorder) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'customers', column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM customers) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'suppliers', column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM suppliers) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'parts', column_name, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM parts) ON COLUMNS(*) INTO NAME column_name VALUE value)
),
sizes AS (
    SELECT 'lineorder' AS table_name, count(*) AS row_count FROM lineorder
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'suppliers', count(*) FROM suppliers
    UNION ALL SELECT 'parts', count(*) FROM parts
)
SELECT table_name, column_name, value, count(*) AS value_rows, any_value(row_count) AS row_count
FROM held JOIN sizes USING (table_name)
GROUP BY table_name, column_name, value
HAVING 100 * count(*) >= any_value(row_count)
