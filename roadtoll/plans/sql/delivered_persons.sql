WITH fields AS {delivered_fields}
SELECT * EXCLUDE (delivery_id) FROM {parsed_persons}
