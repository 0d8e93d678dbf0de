-- Latest valid report per match; all reports counted.
WITH v AS (SELECT * FROM score_reports WHERE home_score >= 0 AND away_score >= 0
           QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY reported_at DESC, report_id DESC) = 1),
n AS (SELECT match_id, count(*) AS n_reports FROM score_reports GROUP BY match_id)
SELECT v.match_id, v.home_score, v.away_score, v.report_id, v.reported_at, n.n_reports FROM v JOIN n USING (match_id)
