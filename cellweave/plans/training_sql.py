"""DuckDB equivalents of the `training` queries that can be expressed in SQL."""

from cellweave.plans.inputs_sql import (
    COHORT_VIEW,
    VECTOR_VIEWS,
    donor_folds_cte,
    is_non_constant_sql,
)

CELL_TYPE_MEAN_BASELINE_SQL = f"""WITH RECURSIVE {VECTOR_VIEWS}, {COHORT_VIEW},
cells AS (
    SELECT cell_id, donor, cell_type FROM sound_targets JOIN cohort USING (cell_id)
    WHERE {is_non_constant_sql("targets")} AND donor IS NOT NULL AND cell_type IS NOT NULL),
{donor_folds_cte("cells")},
known AS (
    SELECT cell_id, cell_type, fold, target_pos, y
    FROM cells JOIN folds USING (donor) JOIN true_values USING (cell_id)),
training AS (
    SELECT unnest(list_filter([0, 1, 2], lambda f: f <> fold)) AS fold, cell_type, target_pos, y
    FROM known),
overall AS (SELECT fold, target_pos, avg(y) AS o FROM training GROUP BY ALL),
by_type AS (SELECT fold, cell_type, target_pos, avg(y) AS own FROM training GROUP BY ALL),
scores AS (
    SELECT fold, cell_type, if(min(o) < max(o), corr(o, y), 0) AS overall_pearson,
           if(min(t) < max(t), corr(t, y), 0) AS type_pearson
    FROM (SELECT *, coalesce(own, o) AS t FROM known LEFT JOIN overall USING (fold, target_pos)
          LEFT JOIN by_type USING (fold, cell_type, target_pos))
    GROUP BY fold, cell_type, cell_id)
SELECT fold, cell_type, count(*) AS n_cells, avg(overall_pearson) AS overall_pearson,
       avg(type_pearson) AS type_pearson
FROM scores GROUP BY fold, cell_type"""
