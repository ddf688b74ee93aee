SELECT *, list_transform(digits, lambda text: TRY_CAST(text AS INT)) AS i, TRY_CAST(digits[1] AS BIGINT) AS num_acc
FROM (SELECT *, list_transform(f, lambda text: regexp_extract(text, '^[+-]?[0-9]+$')) AS digits FROM fields)
