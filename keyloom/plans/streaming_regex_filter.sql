-- Lines matching '.*101.*' in full; the stream's final output equals the batch filter.
SELECT line_id, regexp_replace(line, '\r$', '') AS line FROM reading_lines
WHERE regexp_full_match(regexp_replace(line, '\r$', ''), '[^\n\r\x{85}\x{2028}\x{2029}]*101[^\n\r\x{85}\x{2028}\x{2029}]*')
