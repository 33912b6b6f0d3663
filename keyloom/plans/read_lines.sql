-- Text lines as read back from files, trailing CR removed.
SELECT file, line_no, regexp_replace(line, '\r$', '') AS line FROM text_lines
