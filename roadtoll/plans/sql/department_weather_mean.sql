SELECT dep, atm, count(*) AS nb, sum(grav)::DOUBLE / count(*) AS grav_moy FROM {involved_persons} GROUP BY dep, atm
