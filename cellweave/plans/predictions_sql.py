"""DuckDB SQL equivalents of the queries in `predictions`."""

from cellweave.plans.inputs_sql import VECTOR_VIEWS, is_non_constant_sql

STORE_FOLD_MODELS_SQL = """
SELECT run_name, fold, t.tensor_name, score,
       try(if(json_type(config, '$.layers') LIKE '%INT', (config ->> '$.layers')::INT, NULL))
           AS layers,
       t.shape, len(t.weights) AS n_weights,
       list_sum(list_transform(t.weights, lambda w: abs(w::DOUBLE))) AS abs_sum
FROM (SELECT run_name, fold, score, config, unnest(tensors) AS t FROM fold_models)"""

STANDARDIZE_PREDICTIONS_SQL = f"""WITH {VECTOR_VIEWS}
SELECT cell_id, run_name, fold, target_pos, z AS z_score FROM z_values"""

BLEND_FOLD_PREDICTIONS_SQL = f"""WITH {VECTOR_VIEWS}
SELECT cell_id, target_pos, count(*)::INT AS n_models, avg(score * z) AS blend
FROM z_values JOIN model_scores USING (run_name, fold) WHERE pred_varies GROUP BY ALL"""

DECODE_LATENT_PREDICTIONS_SQL = f"WITH {VECTOR_VIEWS} SELECT * FROM decoded_values"

CHECK_PREDICTIONS_COMPLETE_SQL = f"""WITH {VECTOR_VIEWS},
expected AS (
    SELECT cell_id, run_name, fold
    FROM (SELECT cell_id, 'alpha' AS run_name FROM matrix_rows WHERE split = 'test')
    JOIN model_scores USING (run_name)),
found AS (
    SELECT *, len(pred)::INT AS n_values,
           (len(pred) - len(list_filter(pred, lambda x: isfinite(x))))::INT AS n_bad
    FROM expected LEFT JOIN predictions USING (cell_id, run_name, fold))
SELECT cell_id, fold,
       CASE WHEN scored_at IS NULL THEN 'absent' WHEN pred IS NULL THEN 'null'
            WHEN n_values <> 140 THEN 'width' WHEN n_bad > 0 THEN 'non_finite'
            WHEN NOT {is_non_constant_sql("pred")} THEN 'constant' END AS problem,
       n_values, n_bad
FROM found WHERE problem IS NOT NULL"""

CHECK_CONFORMABLE_SQL = """
WITH t AS (SELECT DISTINCT cell_id, len(targets)::INT AS target_width FROM cell_targets),
p AS (
    SELECT cell_id, first(len(pred)::INT ORDER BY fold) AS pred_width
    FROM fold_predictions WHERE run_name = 'beta' GROUP BY cell_id)
SELECT coalesce(t.cell_id, p.cell_id) AS cell_id,
       CASE WHEN p.cell_id IS NULL THEN 'no_prediction' WHEN t.cell_id IS NULL THEN 'no_target'
            WHEN target_width IS NULL OR pred_width IS NULL THEN 'null_vector'
            WHEN target_width <> pred_width THEN 'width' END AS problem,
       target_width, pred_width
FROM t FULL JOIN p ON t.cell_id = p.cell_id WHERE problem IS NOT NULL"""
