-- Cleaned curves with the best loss so far and improvement flags.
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
)
SELECT run, epoch, train_loss, valid_loss, best_so_far, improved FROM cur
