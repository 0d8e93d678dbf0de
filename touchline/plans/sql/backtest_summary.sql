-- Summary of the recursively replayed bankroll.
WITH RECURSIVE cards AS (
  SELECT page_id, fetched_at, unnest(m) AS card, unnest(generate_series(1, len(m))) AS card_no
  FROM (SELECT page_id, fetched_at, regexp_extract_all(html,
          '(?i)<div class="card match-row" data-id="[^"]*" data-home="[^"]*" data-away="[^"]*" data-odds="[^"]*"') AS m
        FROM (SELECT DISTINCT * FROM odds_pages))),
board AS (
  SELECT page_id, fetched_at, CAST(card_no AS INT) AS card_no,
         TRY_CAST(regexp_extract(card, '(?i)data-id="([^"]*)"', 1) AS BIGINT) AS match_id,
         trim(regexp_extract(card, '(?i)data-home="([^"]*)"', 1)) AS home,
         trim(regexp_extract(card, '(?i)data-away="([^"]*)"', 1)) AS away,
         list_transform(string_split(regexp_extract(card, '(?i)data-odds="([^"]*)"', 1), ','), lambda x: trim(x)) AS parts
  FROM cards),
priced AS (
  SELECT *, len(parts) = 3 AND list_bool_and(list_transform(parts,
              lambda x: regexp_full_match(x, '[0-9]+([.][0-9]+)?') AND TRY_CAST(x AS DOUBLE) > 0)) AS ok
  FROM board),
odds_board AS (
  SELECT page_id, fetched_at, card_no, match_id, home, away,
         CASE WHEN ok THEN CAST(parts[1] AS DOUBLE) END AS odds_home,
         CASE WHEN ok THEN CAST(parts[2] AS DOUBLE) END AS odds_draw,
         CASE WHEN ok THEN CAST(parts[3] AS DOUBLE) END AS odds_away
  FROM priced),
valid AS (SELECT * FROM odds_board WHERE match_id IS NOT NULL AND odds_home IS NOT NULL),
latest AS (SELECT match_id, fetched_at, page_id, odds_home, odds_draw, odds_away,
                  count(*) OVER (PARTITION BY match_id) AS n_quotes
           FROM valid QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, page_id DESC, card_no DESC) = 1),
implied AS (SELECT match_id, (1 / odds_home) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_home,
                   (1 / odds_draw) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_draw,
                   (1 / odds_away) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_away,
                   1 / odds_home + 1 / odds_draw + 1 / odds_away - 1 AS overround FROM latest),
picks AS (SELECT match_id, p_home, p_draw, p_away,
                 CASE WHEN p_draw >= p_home AND p_draw >= p_away THEN 'draw'
                      WHEN p_home >= p_away THEN 'home' ELSE 'away' END AS pick,
                 greatest(p_home, p_draw, p_away) AS confidence FROM implied),
m AS (SELECT DISTINCT match_id, match_date, home_score, away_score FROM match_results),
b AS (SELECT p.match_id, 10 * p.confidence AS stake,
             m.home_score IS NOT NULL AND m.away_score IS NOT NULL AS settled,
             CASE WHEN m.home_score IS NULL OR m.away_score IS NULL THEN 0.0
                  WHEN (CASE WHEN m.home_score > m.away_score THEN 'home' WHEN m.home_score = m.away_score THEN 'draw' ELSE 'away' END) = p.pick
                  THEN 10 * p.confidence * (CASE p.pick WHEN 'home' THEN l.odds_home WHEN 'draw' THEN l.odds_draw ELSE l.odds_away END)
                  ELSE 0.0 END AS win,
             row_number() OVER (ORDER BY m.match_date, p.match_id) AS i
      FROM picks p JOIN latest l USING (match_id) JOIN m USING (match_id)),
run(i, bal, status, payout, stake) AS (
  SELECT 0, 1000.0::DOUBLE, NULL::VARCHAR, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT b.i,
         CASE WHEN b.stake > r.bal THEN r.bal ELSE r.bal - b.stake + CASE WHEN b.settled THEN b.win ELSE 0 END END,
         CASE WHEN b.stake > r.bal THEN 'skipped' WHEN NOT b.settled THEN 'open' WHEN b.win > 0 THEN 'won' ELSE 'lost' END,
         CASE WHEN b.stake > r.bal OR NOT b.settled THEN 0.0 ELSE b.win END, b.stake
  FROM run r JOIN b ON b.i = r.i + 1)
SELECT 1000.0 AS opening, arg_max(bal, i) AS closing, arg_max(bal, i) - 1000.0 AS net, arg_max(bal, i) > 1000.0 AS winning,
       count(*) FILTER (WHERE status <> 'skipped' AND i > 0) AS placed, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'won') AS won, count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'open') AS open,
       coalesce(sum(stake) FILTER (WHERE status <> 'skipped' AND i > 0), 0.0) AS staked, coalesce(sum(payout), 0.0) AS paid
FROM run
