WITH fields AS (
    SELECT delivery_id, kind, list_transform(f, lambda text: nullif(trim(text, ' '), '')) AS f FROM {delivered_fields}
)
SELECT * FROM {parsed_persons}
