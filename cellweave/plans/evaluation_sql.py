"""DuckDB reference SQL for the queries in `evaluation`."""

from cellweave.plans.inputs_sql import COHORT_VIEW, VECTOR_VIEWS

ROW_PEARSON_SQL = (
    f"WITH {VECTOR_VIEWS} SELECT cell_id, run_name, fold, pearson FROM pairs"
)

MEAN_PEARSON_BY_MODEL_SQL = f"""WITH {VECTOR_VIEWS}
SELECT run_name, fold, count(*) AS n_cells, count(*) - count(pearson) AS n_undefined,
       if(count(*) = count(pearson), avg(pearson), NULL) AS score, avg(pearson) AS defined_score
FROM pairs GROUP BY ALL"""

ADJUSTED_MAPE_SQL = f"""WITH {VECTOR_VIEWS}
SELECT run_name, fold, count(*) AS n_values, count(*) FILTER (y = 0) AS n_zero,
       100 * sum(if(y = 0, 0, abs((p - y) / y))) / count(*) AS mape_term,
       avg((p - y) ^ 2) AS mse, mape_term + mse AS loss
FROM paired_values GROUP BY run_name, fold"""

MAE_MSE_BY_MODEL_SQL = f"""WITH {VECTOR_VIEWS}
SELECT run_name, fold, count(*) // 140 AS n_pairs, avg(abs(p - y)) AS mae, avg((p - y) ^ 2) AS mse
FROM paired_values GROUP BY GROUPING SETS ((run_name, fold), (run_name))"""

ERRORS_BY_TARGET_SQL = f"""WITH {VECTOR_VIEWS}
SELECT run_name, target_pos, count(*) AS n_pairs, avg(abs(p - y)) AS mae, avg((p - y) ^ 2) AS mse,
       if(min(p) < max(p) AND min(y) < max(y), corr(p, y), NULL) AS pearson
FROM paired_values GROUP BY ALL"""


def _batches_cte(condition: str) -> str:
    return f"""
batches AS (
    SELECT run_name, fold, batch_id, count(*)::INT AS n_cells,
           (count(*) - count(pearson))::INT AS n_undefined,
           if(count(*) = count(pearson), -avg(pearson), NULL) AS loss,
           avg(mae) AS mae, avg(mse) AS mse, sum(pearson) AS total
    FROM (SELECT *, (row_number() OVER (PARTITION BY run_name, fold ORDER BY line_no) - 1) // 128
                        AS batch_id
          FROM pairs JOIN matrix_rows USING (cell_id) WHERE split = 'train' AND {condition})
    GROUP BY run_name, fold, batch_id)"""


BATCH_PEARSON_LOSS_SQL = f"""WITH {VECTOR_VIEWS}, {_batches_cte("true")}
SELECT run_name, fold, batch_id, n_cells, n_undefined, loss FROM batches"""

VALIDATION_REPORT_SQL = f"""WITH {VECTOR_VIEWS}, {_batches_cte("pearson IS NOT NULL")}
SELECT run_name, fold, sum(n_cells)::BIGINT AS n_cells, count(*) AS n_batches, avg(loss) AS loss,
       avg(mae) AS mae, avg(mse) AS mse, sum(total) / sum(n_cells) AS score
FROM batches GROUP BY run_name, fold"""

DECODED_LATENT_SCORE_SQL = f"""WITH {VECTOR_VIEWS},
cells AS (
    SELECT fold, if(min(decoded) < max(decoded) AND min(y) < max(y), corr(decoded, y), NULL) AS r
    FROM decoded_values JOIN true_values USING (cell_id, target_pos) GROUP BY fold, cell_id)
SELECT fold, count(*) AS n_cells, count(*) - count(r) AS n_undefined, avg(r) AS score
FROM cells GROUP BY fold"""

WORST_CELLS_PER_DONOR_SQL = f"""WITH {VECTOR_VIEWS}, {COHORT_VIEW}
SELECT donor,
       (row_number() OVER (PARTITION BY donor ORDER BY pearson, cell_id, fold))::INT AS place,
       cell_id, fold, cell_type, pearson
FROM pairs JOIN cohort USING (cell_id)
WHERE run_name = 'alpha' AND pearson IS NOT NULL AND donor IS NOT NULL QUALIFY place <= 10"""

BLENDED_SCORE_BY_DONOR_SQL = f"""WITH {VECTOR_VIEWS}, {COHORT_VIEW},
blends AS (
    SELECT cell_id, target_pos, avg(score * z) AS blend
    FROM z_values JOIN model_scores USING (run_name, fold) WHERE pred_varies GROUP BY ALL),
cells AS (
    SELECT cell_id, corr(blend, y) AS r FROM blends JOIN true_values USING (cell_id, target_pos)
    WHERE targets_vary GROUP BY cell_id HAVING min(blend) < max(blend))
SELECT donor, count(*) AS n_cells, avg(r) AS mean_pearson
FROM cells JOIN cohort USING (cell_id) GROUP BY donor"""

_TWO_RUN_VIEWS = f"""{VECTOR_VIEWS},
lowest AS (
    SELECT * FROM z_values WHERE pred_varies
    QUALIFY fold = min(fold) OVER (PARTITION BY cell_id, run_name)),
both_runs AS (
    SELECT cell_id, y, a.z AS a, b.z AS b
    FROM true_values JOIN lowest a USING (cell_id, target_pos)
    JOIN lowest b USING (cell_id, target_pos)
    WHERE targets_vary AND a.run_name = 'alpha' AND b.run_name = 'beta')"""

BLEND_WEIGHT_SEARCH_SQL = f"""WITH {_TWO_RUN_VIEWS},
mixes AS (
    SELECT *, tenths / 10 * a + (1 - tenths / 10) * b AS mix
    FROM (SELECT *, unnest(range(11))::INT AS tenths FROM both_runs)),
cells AS (
    SELECT tenths, if(var_pop(mix) > 1e-13, corr(mix, y), 0) AS r
    FROM mixes GROUP BY tenths, cell_id)
SELECT tenths AS alpha_tenths, count(*) AS n_cells, avg(r) AS mean_pearson,
       row_number() OVER (ORDER BY avg(r) DESC, tenths) = 1 AS is_best
FROM cells GROUP BY tenths"""

COMPARE_RUNS_BY_CELL_TYPE_SQL = f"""WITH {_TWO_RUN_VIEWS}, {COHORT_VIEW},
cells AS (SELECT cell_id, corr(a, y) AS a, corr(b, y) AS b FROM both_runs GROUP BY cell_id)
SELECT cell_type, count(*) AS n_cells, avg(a) AS alpha_pearson, avg(b) AS beta_pearson,
       count(*) FILTER (a - b > 1e-9) AS alpha_wins
FROM cells JOIN cohort USING (cell_id) GROUP BY cell_type"""
