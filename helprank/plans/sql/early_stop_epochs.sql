WITH watched AS (
    SELECT run_id, epoch, val_loss,
        val_loss < least(min(val_loss) OVER earlier, 'infinity'::DOUBLE) AS improves
    FROM (SELECT DISTINCT * FROM training_history WHERE epoch >= 200 AND val_loss IS NOT NULL)
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stops AS (
    SELECT run_id, min(epoch) AS stop_epoch
    FROM (
        FROM watched
        QUALIFY count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY epoch ROWS 49 PRECEDING) = 50
    )
    GROUP BY run_id
),
walks AS (
    SELECT run_id, max(epoch) AS best_epoch, min(val_loss) AS best_val_loss
    FROM watched LEFT JOIN stops USING (run_id)
    WHERE improves AND (stop_epoch IS NULL OR epoch < stop_epoch)
    GROUP BY run_id
)
SELECT run_id, stop_epoch, best_epoch, best_val_loss, max(epoch) AS last_epoch
FROM training_history LEFT JOIN stops USING (run_id) LEFT JOIN walks USING (run_id)
GROUP BY ALL
