WITH placed AS (
    SELECT num_acc, dep, com, dep_name IS NOT NULL AS listed FROM {silver_accidents} a LEFT JOIN departments USING (dep)
),
communes AS (
    SELECT com, first(dep ORDER BY n DESC, dep) AS voted
    FROM (SELECT com, dep, count(*) AS n FROM placed WHERE listed AND com <> '' GROUP BY com, dep)
    GROUP BY com
)
SELECT num_acc, p.dep, com, coalesce(voted, d.dep) AS dep_repaired,
       CASE WHEN voted IS NOT NULL THEN 'commune' WHEN d.dep IS NOT NULL THEN 'spelling' END AS evidence
FROM placed p
LEFT JOIN departments d ON d.dep = regexp_replace(upper(trim(p.dep, ' ')), '^(.)$', '0\1')
LEFT JOIN communes USING (com)
WHERE NOT listed
