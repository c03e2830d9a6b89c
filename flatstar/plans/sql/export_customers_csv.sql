-- One CSV line per customer: every field followed by a comma; NULL empty;
-- text quoted (inner quotes doubled) when empty, holding a comma, quote, CR or LF,
-- or beginning or ending with white space.
SELECT concat(coalesce(CAST(c_custkey AS VARCHAR), ''),
       ',', CASE WHEN c_name IS NULL THEN ''
                WHEN c_name = '' OR regexp_matches(c_name, '[,"\r\n]')
                  OR regexp_matches(c_name, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_name, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_name, '"', '""') || '"' ELSE c_name END,
       ',', CASE WHEN c_address IS NULL THEN ''
                WHEN c_address = '' OR regexp_matches(c_address, '[,"\r\n]')
                  OR regexp_matches(c_address, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_address, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_address, '"', '""') || '"' ELSE c_address END,
       ',', CASE WHEN c_city IS NULL THEN ''
                WHEN c_city = '' OR regexp_matches(c_city, '[,"\r\n]')
                  OR regexp_matches(c_city, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_city, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_city, '"', '""') || '"' ELSE c_city END,
       ',', CASE WHEN c_nation IS NULL THEN ''
                WHEN c_nation = '' OR regexp_matches(c_nation, '[,"\r\n]')
                  OR regexp_matches(c_nation, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_nation, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_nation, '"', '""') || '"' ELSE c_nation END,
       ',', CASE WHEN c_region IS NULL THEN ''
                WHEN c_region = '' OR regexp_matches(c_region, '[,"\r\n]')
                  OR regexp_matches(c_region, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_region, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_region, '"', '""') || '"' ELSE c_region END,
       ',', CASE WHEN c_phone IS NULL THEN ''
                WHEN c_phone = '' OR regexp_matches(c_phone, '[,"\r\n]')
                  OR regexp_matches(c_phone, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_phone, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_phone, '"', '""') || '"' ELSE c_phone END,
       ',', CASE WHEN c_mktsegment IS NULL THEN ''
                WHEN c_mktsegment = '' OR regexp_matches(c_mktsegment, '[,"\r\n]')
                  OR regexp_matches(c_mktsegment, '^[ \t\n\x0B\f\r]') OR regexp_matches(c_mktsegment, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(c_mktsegment, '"', '""') || '"' ELSE c_mktsegment END,
       ',') AS line
FROM customers
