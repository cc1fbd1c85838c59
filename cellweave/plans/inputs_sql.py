"""DuckDB CTEs for the cleaned input views, shared by the `*_sql` modules.

Those modules provide a reference SQL implementation of each query, independent of the Spark code.
The tests compare the results of the two.
"""


def sound(vector_col: str, width: int) -> str:
    """Return a SQL predicate checking that `vector_col` holds exactly `width` finite values."""
    finite_values = f"list_filter({vector_col}, lambda x: isfinite(x))"
    return f"(len({vector_col}) = {width} AND len({finite_values}) = {width})"


def is_non_constant_sql(vector_col: str) -> str:
    """Return a SQL predicate checking that the values of `vector_col` are not all equal."""
    return f"(list_min({vector_col}) < list_max({vector_col}))"


def donor_folds_cte(cells_view: str) -> str:
    """Return recursive CTEs that greedily assign the donors in `cells_view` to three `folds`."""
    return f"""
donors AS (
    SELECT donor, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, donor DESC) AS turn
    FROM {cells_view} GROUP BY donor),
dealt(turn, donor, n, fold, a, b, c) AS (
    SELECT 0::BIGINT, NULL::BIGINT, 0::BIGINT, 0, 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT turn, donor, n, f, a + if(f = 0, n, 0), b + if(f = 1, n, 0), c + if(f = 2, n, 0)
    FROM (SELECT d.*, a, b, c, CASE least(a, b, c) WHEN a THEN 0 WHEN b THEN 1 ELSE 2 END AS f
          FROM dealt JOIN donors d ON d.turn = dealt.turn + 1)),
folds AS (SELECT donor, n, fold FROM dealt WHERE turn > 0)"""


ROW_INDEX_VIEW = """
row_index AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY line_no) - 1 AS split_pos,
           row_number() OVER (ORDER BY split <> 'train', line_no) - 1 AS row_pos
    FROM matrix_rows)"""

MATRIX_VIEWS = f"""{ROW_INDEX_VIEW},
entries AS (
    SELECT DISTINCT cell_id, split, split_pos, row_pos, gene_id, col_pos, reading
    FROM matrix_entries JOIN row_index USING (cell_id) JOIN genes USING (gene_id)
    WHERE isfinite(reading) AND reading <> 0),
gene_usage AS (
    SELECT gene_id, gene_name, genes.col_pos,
           coalesce(sum(reading::DOUBLE) FILTER (split = 'train'), 0) AS train_sum,
           count(*) FILTER (split = 'train') AS train_nonzero,
           count(*) FILTER (split = 'test') AS test_nonzero
    FROM genes LEFT JOIN entries USING (gene_id) GROUP BY ALL),
kept AS (
    SELECT gene_id, (row_number() OVER (ORDER BY col_pos) - 1)::INT AS kept_pos
    FROM gene_usage WHERE train_sum <> 0)"""

COHORT_VIEW = """
cohort AS (
    SELECT DISTINCT cell_id, donor, cell_type,
           if(cell_type IS NULL, NULL, dense_rank() OVER (ORDER BY cell_type NULLS LAST) - 1)::INT
               AS type_code,
           if(donor = 13176, 0, 1) AS gender
    FROM cell_metadata WHERE technology = 'citeseq')"""

VECTOR_VIEWS = f"""
sound_targets AS (SELECT DISTINCT ON (cell_id) * FROM cell_targets WHERE {sound("targets", 140)}),
sound_features AS (
    SELECT DISTINCT ON (cell_id) * FROM cell_features WHERE {sound("features", 256)}),
predictions AS (SELECT DISTINCT ON (cell_id, run_name, fold) * FROM fold_predictions),
predicted_values AS (
    SELECT cell_id, run_name, fold, scored_at, {is_non_constant_sql("pred")} AS pred_varies,
           unnest(range(140))::INT AS target_pos, unnest(pred)::DOUBLE AS p
    FROM predictions WHERE {sound("pred", 140)}),
true_values AS (
    SELECT cell_id, {is_non_constant_sql("targets")} AS targets_vary,
           unnest(range(140))::INT AS target_pos, unnest(targets)::DOUBLE AS y
    FROM sound_targets),
z_values AS (
    SELECT *, if(pred_varies, (p - avg(p) OVER own) / stddev_pop(p) OVER own, NULL) AS z
    FROM predicted_values WINDOW own AS (PARTITION BY cell_id, run_name, fold)),
paired_values AS (SELECT * FROM predicted_values JOIN true_values USING (cell_id, target_pos)),
pairs AS (
    SELECT cell_id, run_name, fold, scored_at, avg(abs(p - y)) AS mae, avg((p - y) ^ 2) AS mse,
           if(bool_and(pred_varies AND targets_vary), corr(p, y), NULL) AS pearson
    FROM paired_values GROUP BY ALL),
loadings AS (
    SELECT component, unnest(range(140))::INT AS target_pos, unnest(loading)::DOUBLE AS loading
    FROM target_basis),
decoded_values AS (
    SELECT cell_id, fold, target_pos, sum(p * loading) AS decoded
    FROM (SELECT cell_id, fold, unnest(range(16)) AS component, unnest(pred)::DOUBLE AS p
          FROM predictions WHERE run_name = 'latent' AND {sound("pred", 16)})
    JOIN loadings USING (component) GROUP BY ALL),
model_scores AS (SELECT run_name, fold, score FROM fold_models)"""

EPOCH_VIEWS = """
logged AS (SELECT *, if(isfinite(metric_value), metric_value::DOUBLE, NULL) AS v FROM training_log),
epochs AS (
    SELECT run_id, fold, epoch, first(v ORDER BY logged_at DESC, v DESC NULLS LAST) AS score
    FROM logged WHERE tag = 'val/pearson' GROUP BY ALL)"""
