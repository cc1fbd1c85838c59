"""DuckDB SQL equivalents of the queries in `submission` that can be expressed in SQL."""

from cellweave.plans.inputs_sql import ROW_INDEX_VIEW, VECTOR_VIEWS

EXPORT_SUBMISSION_SQL = f"""WITH {ROW_INDEX_VIEW}, {VECTOR_VIEWS},
blends AS (
    SELECT split_pos * 140 + target_pos AS pos, avg(score * z) AS blend
    FROM z_values JOIN model_scores USING (run_name, fold) JOIN row_index USING (cell_id)
    WHERE run_name = 'alpha' AND split = 'test' AND pred_varies GROUP BY pos
    HAVING count(*) = (SELECT count(*) FROM model_scores WHERE run_name = 'alpha'))
SELECT row_id, pos, coalesce(blend, target) AS target, blend IS NOT NULL AS replaced
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM result_template)
LEFT JOIN blends USING (pos)"""
