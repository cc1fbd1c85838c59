"""DuckDB reference SQL for the queries in `history`."""

from cellweave.plans.inputs_sql import EPOCH_VIEWS

EPOCH_MEANS_FROM_STEPS_SQL = f"""WITH {EPOCH_VIEWS},
steps AS (
    SELECT run_id, fold, epoch, tag, step, first(v ORDER BY logged_at DESC, v DESC NULLS LAST) AS v
    FROM logged WHERE regexp_full_match(tag, '(train|val)/(loss|mae|mse)_step') GROUP BY ALL)
SELECT run_id, fold, epoch, split_part(tag, '/', 1) AS phase, count(DISTINCT step) AS n_steps,
       count(*) - count(v) AS n_missing, avg(v) FILTER (tag LIKE '%/loss%') AS loss,
       avg(v) FILTER (tag LIKE '%/mae%') AS mae, avg(v) FILTER (tag LIKE '%/mse%') AS mse
FROM steps GROUP BY ALL"""

_STOP_VIEWS = f"""{EPOCH_VIEWS},
running AS (
    SELECT *, max(score) OVER (PARTITION BY run_id, fold ORDER BY epoch) AS best_score FROM epochs),
bests AS (
    SELECT *, if(best_score IS NULL, NULL, min(epoch) OVER (PARTITION BY run_id, fold, best_score))
                  AS best_epoch
    FROM running),
traced AS (
    SELECT *, min(epoch) FILTER (epoch >= 11 AND epoch - best_epoch > 5)
                  OVER (PARTITION BY run_id, fold) AS stop_epoch
    FROM bests),
results AS (
    SELECT run_id, fold,
           max(best_epoch) FILTER (epoch <= coalesce(stop_epoch, epoch)) AS best_epoch,
           max(best_score) FILTER (epoch <= coalesce(stop_epoch, epoch)) AS best_score,
           stop_epoch, count(*) FILTER (epoch > stop_epoch) AS epochs_after_stop
    FROM traced GROUP BY run_id, fold, stop_epoch)"""

EARLY_STOP_TRACE_SQL = f"""WITH {_STOP_VIEWS}
SELECT run_id, fold, epoch, score, best_epoch, best_score, epoch - best_epoch AS since_best,
       epoch IS NOT DISTINCT FROM stop_epoch AS stops
FROM traced WHERE epoch <= coalesce(stop_epoch, epoch)"""

BEST_EPOCH_PER_FOLD_SQL = f"WITH {_STOP_VIEWS} SELECT * FROM results"

CV_SUMMARY_SQL = f"""WITH {_STOP_VIEWS}
SELECT run_id, count(*) AS n_folds, avg(best_score) AS mean_score, min(best_score) AS min_score,
       max(best_score) AS max_score,
       row_number() OVER (ORDER BY avg(best_score) DESC, run_id) AS place
FROM results WHERE best_score IS NOT NULL GROUP BY run_id"""
