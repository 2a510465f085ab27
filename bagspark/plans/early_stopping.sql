-- Best epoch and the epoch where patience 10 on validation loss stops.
WITH h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run, epoch ORDER BY logged_at DESC) AS rn FROM epoch_log
    ) WHERE rn = 1
),
c AS (
    SELECT run, epoch, train_loss, valid_loss,
           min(valid_loss) OVER (PARTITION BY run ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
           min(valid_loss) OVER (PARTITION BY run ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
    FROM h
),
cur AS (
    SELECT run, epoch, train_loss, valid_loss, best_so_far,
           valid_loss IS NOT NULL AND (prev_best IS NULL OR valid_loss < prev_best) AS improved
    FROM c
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY epoch) - 1 AS pos FROM cur
),
w AS (
    SELECT *, pos - coalesce(max(CASE WHEN improved THEN pos END) OVER (PARTITION BY run ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS wait
    FROM p
),
s AS (
    SELECT run, count(*) AS n_epochs, min(epoch) FILTER (WHERE NOT improved AND wait = 10) AS stop_epoch FROM w GROUP BY run
),
b AS (
    SELECT w.run, max(w.epoch) AS best_epoch FROM w JOIN s USING (run)
    WHERE w.improved AND (s.stop_epoch IS NULL OR w.epoch <= s.stop_epoch) GROUP BY w.run
)
SELECT s.run, s.n_epochs, CAST(b.best_epoch AS INTEGER) AS best_epoch, w.valid_loss AS best_loss, CAST(s.stop_epoch AS INTEGER) AS stop_epoch
FROM s LEFT JOIN b USING (run) LEFT JOIN w ON w.run = b.run AND w.epoch = b.best_epoch
