-- Station keys that are other spellings of a more frequent one.
WITH k AS (SELECT line[1:strpos(line, ',') - 1] AS spelling, count(*) AS n FROM reading_lines WHERE strpos(line, ',') > 0 GROUP BY 1),
s AS (SELECT *, regexp_replace(regexp_replace(spelling, '[ "]', '', 'g'), '^0+(.)', '\1', 's') AS station FROM k),
r AS (SELECT *, first_value(spelling) OVER w AS preferred, first_value(n) OVER w AS preferred_n FROM s WINDOW w AS (PARTITION BY station ORDER BY n DESC, spelling))
SELECT spelling, preferred, n, preferred_n FROM r WHERE spelling <> preferred
