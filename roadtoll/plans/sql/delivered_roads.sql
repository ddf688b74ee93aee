WITH fields AS {delivered_fields}
SELECT num_acc, i[2] AS catr, f[3] AS voie, i[4] AS v1, f[5] AS v2, i[6] AS circ, i[7] AS nbv, i[8] AS vosp,
       i[9] AS prof, f[10] AS pr, f[11] AS pr1, i[12] AS plan, i[13] AS lartpc, i[14] AS larrout, i[15] AS surf,
       i[16] AS infra, i[17] AS situ, i[18] AS vma
FROM {parsed_fields} WHERE kind = 'roads'
