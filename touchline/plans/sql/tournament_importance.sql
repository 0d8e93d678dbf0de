-- Importance by ordered substring rules, with distinct match counts per tournament.
SELECT tournament,
       CAST(CASE WHEN contains(tournament, 'FIFA World Cup') THEN 4
                 WHEN contains(tournament, 'UEFA Euro') OR contains(tournament, 'Copa América') THEN 3
                 WHEN contains(tournament, 'qualification') THEN 2 ELSE 1 END AS INT) AS importance,
       count(DISTINCT match_id) AS n_matches
FROM match_results GROUP BY tournament
