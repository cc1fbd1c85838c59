"""DuckDB reference SQL for the queries in `features` that can be expressed in SQL."""

from cellweave.plans.inputs_sql import VECTOR_VIEWS

ENCODE_TARGETS_TO_LATENT_SQL = f"""WITH {VECTOR_VIEWS},
codes AS (
    SELECT cell_id, component, sum(y * loading) AS coordinate
    FROM true_values JOIN loadings USING (target_pos) GROUP BY ALL),
decoded AS (
    SELECT cell_id, target_pos, sum(coordinate * loading) AS d
    FROM codes JOIN loadings USING (component) GROUP BY ALL),
errors AS (
    SELECT cell_id, avg((d - y) ^ 2) AS roundtrip_mse
    FROM decoded JOIN true_values USING (cell_id, target_pos) GROUP BY cell_id)
SELECT * FROM codes JOIN errors USING (cell_id)"""
