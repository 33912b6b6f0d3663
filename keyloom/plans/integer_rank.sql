-- Distinct valid 32-bit integers ranked ascending.
WITH t AS (SELECT unnest(regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t\n\r\f]+')) AS tok FROM int_lines),
v AS (SELECT DISTINCT TRY_CAST(tok AS HUGEINT) AS v FROM t WHERE regexp_full_match(tok, '[+-]?[0-9]+'))
SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS rank, CAST(v AS INTEGER) AS value
FROM v WHERE v BETWEEN -2147483648 AND 2147483647
