WITH expected(kind, names) AS (
    VALUES ('accidents', 'num_acc;jour;mois;an;hrmn;lum;dep;com;agg;int;atm;col;adr;lat;long'),
           ('roads', 'num_acc;catr;voie;v1;v2;circ;nbv;vosp;prof;pr;pr1;plan;lartpc;larrout;surf;infra;situ;vma'),
           ('vehicles', 'num_acc;id_vehicule;num_veh;senc;catv;obs;obsm;choc;manv;motor;occutc'),
           ('persons', 'num_acc;id_usager;id_vehicule;num_veh;place;catu;grav;sexe;an_nais;trajet;'
                       || 'secu1;secu2;secu3;locp;actp;etatp')
),
files AS (
    SELECT delivery_id, kind, count(*) - 1 AS n_lines,
           translate(arg_min(line_text, line_no), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ"', 'abcdefghijklmnopqrstuvwxyz') AS line
    FROM delivery_lines GROUP BY delivery_id, kind
),
compared AS (
    SELECT delivery_id, kind, n_lines,
           min(i) FILTER (string_split(regexp_replace(line, '^accident_id(;|$)', 'num_acc\1'), ';')[i]
                          IS DISTINCT FROM string_split(names, ';')[i])::INT AS first_mismatch
    FROM (SELECT *, unnest(range(1, 20)) AS i FROM files LEFT JOIN expected USING (kind))
    GROUP BY delivery_id, kind, n_lines
)
SELECT *, first_mismatch IS NULL AS accepted FROM compared
