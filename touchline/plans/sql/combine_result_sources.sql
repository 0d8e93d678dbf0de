-- Archive rows (repeats kept) stacked with the good parsed lines.
WITH l AS (SELECT line_id, string_split(line, chr(9)) AS f FROM result_lines WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13)) <> ''),
p AS (SELECT line_id, len(f) AS n,
             trim(f[1], ' ' || chr(9) || chr(10) || chr(13)) AS f1,
             trim(f[2], ' ' || chr(9) || chr(10) || chr(13)) AS f2,
             trim(f[3], ' ' || chr(9) || chr(10) || chr(13)) AS f3 FROM l),
q AS (SELECT *, CASE WHEN regexp_full_match(f1, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(f1, '%d/%m/%Y')::DATE END AS d,
             CASE WHEN strpos(f2, ' vs. ') > 0 THEN trim(f2[1:strpos(f2, ' vs. ') - 1]) END AS h,
             CASE WHEN strpos(f2, ' vs. ') > 0 THEN trim(f2[strpos(f2, ' vs. ') + 5:]) END AS a FROM p),
good AS (SELECT * FROM q WHERE n = 3 AND d IS NOT NULL AND h IS NOT NULL AND h <> '' AND a <> ''
                           AND regexp_full_match(f3, '[0-9]+ *[-–] *[0-9]+'))
SELECT 'archive' AS source, match_id, NULL::BIGINT AS line_id, match_date, home_team, away_team, home_score, away_score,
       tournament, neutral FROM match_results
UNION ALL
SELECT 'lines', NULL, line_id, d, h, a, TRY_CAST(regexp_extract(f3, '^([0-9]+)', 1) AS INT),
       TRY_CAST(regexp_extract(f3, '([0-9]+)$', 1) AS INT), NULL, NULL FROM good
