-- Lines matching '.*101.*' in full, where '.' excludes LF, CR, U+0085, U+2028 and U+2029.
SELECT line_id, regexp_replace(line, '\r$', '') AS line FROM reading_lines
WHERE regexp_full_match(regexp_replace(line, '\r$', ''), '[^\n\r\x{85}\x{2028}\x{2029}]*101[^\n\r\x{85}\x{2028}\x{2029}]*')
