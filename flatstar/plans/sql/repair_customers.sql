-- Customers with repaired labels, one row per key; keys whose rows differ are left out.
WITH mended AS (
    SELECT DISTINCT c_custkey, c_name, c_address, c_city,
           translate(trim(c_nation, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c_nation,
           translate(trim(c_region, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c_region,
           c_phone, c_mktsegment
    FROM customers
)
SELECT * FROM mended
WHERE (c_nation IS NULL OR c_nation IN (
        'ALGERIA', 'ARGENTINA', 'BRAZIL', 'CANADA', 'CHINA', 'EGYPT', 'ETHIOPIA', 'FRANCE', 'GERMANY',
        'INDIA', 'INDONESIA', 'IRAN', 'IRAQ', 'JAPAN', 'JORDAN', 'KENYA', 'MOROCCO',
        'MOZAMBIQUE', 'PERU', 'ROMANIA', 'RUSSIA', 'SAUDI ARABIA', 'UNITED KINGDOM', 'UNITED STATES', 'VIETNAM'))
  AND (c_region IS NULL OR c_region IN ('AFRICA', 'AMERICA', 'ASIA', 'EUROPE', 'MIDDLE EAST'))
QUALIFY count(*) OVER (PARTITION BY c_custkey) = 1
