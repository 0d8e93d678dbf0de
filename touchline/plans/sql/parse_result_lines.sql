-- Tab-separated result lines: non-blank lines, three fields, dd/MM/yyyy date, ' vs. ' teams, h-a score.
WITH l AS (SELECT line_id, string_split(line, chr(9)) AS f FROM result_lines WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''),
p AS (SELECT line_id, len(f) AS n,
             trim(f[1], ' ' || chr(9) || chr(10) || chr(13)) AS f1,
             trim(f[2], ' ' || chr(9) || chr(10) || chr(13)) AS f2,
             trim(f[3], ' ' || chr(9) || chr(10) || chr(13)) AS f3 FROM l),
q AS (SELECT *, CASE WHEN regexp_full_match(f1, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(f1, '%d/%m/%Y')::DATE END AS d,
             CASE WHEN strpos(f2, ' vs. ') > 0 THEN trim(f2[1:strpos(f2, ' vs. ') - 1]) END AS h,
             CASE WHEN strpos(f2, ' vs. ') > 0 THEN trim(f2[strpos(f2, ' vs. ') + 5:]) END AS a,
             regexp_full_match(f3, '[0-9]+ *[-–] *[0-9]+') AS score_ok FROM p),
r AS (SELECT *, CASE WHEN n <> 3 THEN 'fields' WHEN d IS NULL THEN 'date'
                     WHEN h IS NULL OR h = '' OR a = '' THEN 'teams' WHEN NOT score_ok THEN 'score' END AS reject_reason FROM q)
SELECT line_id,
       CASE WHEN reject_reason IS NULL THEN d END AS match_date,
       CASE WHEN reject_reason IS NULL THEN h END AS home_team,
       CASE WHEN reject_reason IS NULL THEN a END AS away_team,
       CASE WHEN reject_reason IS NULL THEN TRY_CAST(regexp_extract(f3, '^([0-9]+)', 1) AS INT) END AS home_score,
       CASE WHEN reject_reason IS NULL THEN TRY_CAST(regexp_extract(f3, '([0-9]+)$', 1) AS INT) END AS away_score,
       reject_reason
FROM r
