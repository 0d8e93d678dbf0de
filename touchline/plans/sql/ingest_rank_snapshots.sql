-- One ranking row per team and date: the highest snapshot_id wins.
SELECT r.team_name, r.rank_date, r.rank AS team_rank, r.snapshot_id AS seq, r.points, r.confederation
FROM rank_snapshots r
WHERE r.snapshot_id = (SELECT max(s.snapshot_id) FROM rank_snapshots s
                       WHERE s.team_name = r.team_name AND s.rank_date = r.rank_date)
