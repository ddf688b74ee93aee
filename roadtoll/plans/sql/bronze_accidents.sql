WITH fields AS {delivered_fields}
SELECT delivery_id, num_acc, i[2] AS jour, i[3] AS mois, i[4] AS an, f[5] AS hrmn, i[6] AS lum, f[7] AS dep,
       f[8] AS com, i[9] AS agg, i[10] AS inter, i[11] AS atm, i[12] AS col, f[13] AS adr, f[14] AS lat, f[15] AS lon
FROM {parsed_fields} WHERE kind = 'accidents'
