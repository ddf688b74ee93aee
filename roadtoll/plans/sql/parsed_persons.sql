SELECT delivery_id, num_acc, f[2] AS id_usager, f[3] AS id_vehicule, f[4] AS num_veh, i[5] AS place, i[6] AS catu,
       i[7] AS grav, i[8] AS sexe, i[9] AS an_nais, i[10] AS trajet, i[11] AS secu1, i[12] AS secu2, i[13] AS secu3,
       i[14] AS locp, i[15] AS actp, i[16] AS etatp
FROM {parsed_fields} WHERE kind = 'persons'
