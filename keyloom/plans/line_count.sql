-- Number of lines, blank and repeated lines included.
SELECT count(*) AS lines FROM text_lines
