"""DuckDB reference SQL for the streaming jobs' results after all rows have been processed."""

from cellweave.plans.inputs_sql import EPOCH_VIEWS, MATRIX_VIEWS, VECTOR_VIEWS

STREAM_BLEND_PREDICTIONS_SQL = f"""WITH {VECTOR_VIEWS}
SELECT cell_id, target_pos, count(*)::INT AS n_models,
       count(*) = (SELECT count(*) FROM model_scores WHERE run_name = 'alpha') AS complete,
       max(scored_at) AS updated_at, avg(score * z) AS blend
FROM z_values JOIN model_scores USING (run_name, fold) JOIN matrix_rows USING (cell_id)
WHERE run_name = 'alpha' AND split = 'test' AND pred_varies GROUP BY cell_id, target_pos"""

STREAM_DAILY_PEARSON_SQL = f"""WITH {VECTOR_VIEWS}
SELECT run_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, count(*) AS n_pairs,
       count(*) - count(pearson) AS n_undefined, avg(pearson) AS mean_pearson
FROM pairs GROUP BY ALL"""

STREAM_GENE_TOTALS_SQL = f"""WITH {MATRIX_VIEWS}
SELECT gene_id, train_nonzero AS n_cells, train_sum, train_sum <> 0 AS kept FROM gene_usage"""

STREAM_BEST_EPOCH_SQL = f"""WITH {EPOCH_VIEWS}
SELECT run_id, fold, count(*) AS n_epochs, max(epoch) AS last_epoch,
       first(epoch ORDER BY score DESC, epoch) FILTER (score IS NOT NULL) AS best_epoch,
       max(score) AS best_score,
       coalesce(last_epoch >= 11 AND last_epoch - best_epoch > 5, false) AS out_of_patience
FROM epochs GROUP BY run_id, fold"""
