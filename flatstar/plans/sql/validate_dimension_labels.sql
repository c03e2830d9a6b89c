-- Dimension values outside the closed nation, region and manufacturer lists, and whether a line references the row.
WITH bad AS (
    SELECT DISTINCT 'customers' AS table_name, c_custkey AS row_key, 'c_nation' AS column_name, c_nation AS value FROM customers WHERE c_nation NOT IN ('ALGERIA','ARGENTINA','BRAZIL','CANADA','CHINA','EGYPT','ETHIOPIA','FRANCE','GERMANY','INDIA','INDONESIA','IRAN','IRAQ','JAPAN','JORDAN','KENYA','MOROCCO','MOZAMBIQUE','PERU','ROMANIA','RUSSIA','SAUDI ARABIA','UNITED KINGDOM','UNITED STATES','VIETNAM')
    UNION SELECT 'customers', c_custkey, 'c_region', c_region FROM customers WHERE c_region NOT IN ('AFRICA','AMERICA','ASIA','EUROPE','MIDDLE EAST')
    UNION SELECT 'suppliers', s_suppkey, 's_nation', s_nation FROM suppliers WHERE s_nation NOT IN ('ALGERIA','ARGENTINA','BRAZIL','CANADA','CHINA','EGYPT','ETHIOPIA','FRANCE','GERMANY','INDIA','INDONESIA','IRAN','IRAQ','JAPAN','JORDAN','KENYA','MOROCCO','MOZAMBIQUE','PERU','ROMANIA','RUSSIA','SAUDI ARABIA','UNITED KINGDOM','UNITED STATES','VIETNAM')
    UNION SELECT 'suppliers', s_suppkey, 's_region', s_region FROM suppliers WHERE s_region NOT IN ('AFRICA','AMERICA','ASIA','EUROPE','MIDDLE EAST')
    UNION SELECT 'parts', p_partkey, 'p_mfgr', p_mfgr FROM parts WHERE p_mfgr NOT IN ('MFGR#1','MFGR#2','MFGR#3','MFGR#4','MFGR#5')
)
SELECT table_name, row_key, column_name, value,
       CASE table_name
           WHEN 'customers' THEN EXISTS (SELECT 1 FROM lineorder WHERE lo_custkey = row_key)
           WHEN 'suppliers' THEN EXISTS (SELECT 1 FROM lineorder WHERE lo_suppkey = row_key)
           ELSE EXISTS (SELECT 1 FROM lineorder WHERE lo_partkey = row_key)
       END AS referenced
FROM bad
