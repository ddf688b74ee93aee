WITH fields AS {delivered_fields}
SELECT num_acc, f[2] AS id_vehicule, f[3] AS num_veh, i[4] AS senc, i[5] AS catv, i[6] AS obs, i[7] AS obsm,
       i[8] AS choc, i[9] AS manv, i[10] AS motor, i[11] AS occutc
FROM {parsed_fields} WHERE kind = 'vehicles'
