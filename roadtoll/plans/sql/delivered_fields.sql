SELECT delivery_id, kind,
       list_transform(regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1),
                      lambda field: nullif(trim(field, '"'), '')) AS f
FROM (
    SELECT delivery_id, kind, regexp_replace(line_text, '[^\x{00}-\x{FF}]', '?', 'g') AS line_text
    FROM delivery_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY delivery_id, kind)
) lines
JOIN {bronze_header_check} files USING (delivery_id, kind)
WHERE accepted AND trim(line_text, ' ') <> ''
