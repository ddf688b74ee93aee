SELECT kind, generate_subscripts(string_split(names, ' '), 1) AS position,
       unnest(string_split(names, ' ')) AS column_name
FROM (
    -- The integer columns of each kind at their places; a dash stands for a text column.
    VALUES ('accidents', 'num_acc jour mois an - lum - - agg inter atm col - - -'),
           ('roads', 'num_acc catr - v1 - circ nbv vosp prof - - plan lartpc larrout surf infra situ vma'),
           ('vehicles', 'num_acc - - senc catv obs obsm choc manv motor occutc'),
           ('persons', 'num_acc - - - place catu grav sexe an_nais trajet secu1 secu2 secu3 locp actp etatp')
) kinds(kind, names)
