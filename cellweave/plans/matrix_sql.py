"""DuckDB SQL equivalents of the queries in `matrix`."""

from cellweave.plans.inputs_sql import COHORT_VIEW, MATRIX_VIEWS

PREPROCESS_MATRIX_SQL = f"""WITH {MATRIX_VIEWS}
SELECT row_pos, kept_pos AS col_pos, cell_id, gene_id, split, reading
FROM entries JOIN kept USING (gene_id)"""

STACKED_ROW_INDEX_SQL = f"""WITH {MATRIX_VIEWS}
SELECT cell_id, split, split_pos, row_pos FROM row_index"""

STORE_SPARSE_ROWS_SQL = f"""WITH {MATRIX_VIEWS},
packed AS (
    SELECT cell_id, count(*) AS n, list(col_pos ORDER BY col_pos) AS positions,
           list(reading ORDER BY col_pos) AS amounts
    FROM entries GROUP BY cell_id)
SELECT cell_id, row_pos,
       (sum(coalesce(n, 0)) OVER (ORDER BY row_pos) - coalesce(n, 0))::BIGINT AS first_offset,
       coalesce(n, 0)::INT AS n_entries, coalesce(positions, []) AS col_positions,
       coalesce(amounts, []) AS readings
FROM row_index LEFT JOIN packed USING (cell_id)"""

SPARSIFY_TARGETS_SQL = """
SELECT DISTINCT * FROM (
    SELECT cell_id, unnest(range(len(targets)))::INT AS target_pos, unnest(targets) AS amount
    FROM cell_targets)
WHERE isfinite(amount) AND amount <> 0"""

SLICE_MATRIX_ROWS_SQL = f"""WITH {MATRIX_VIEWS}
SELECT * FROM (
    SELECT row_pos - (SELECT count(*) // 2 FROM matrix_rows) AS out_row, col_pos, cell_id, reading
    FROM entries)
WHERE out_row >= 0"""

GATHER_MATRIX_ROWS_SQL = f"""WITH {MATRIX_VIEWS},
picks AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pick_no) - 1 AS out_row
    FROM row_picks)
SELECT list_id, out_row, col_pos, cell_id, reading FROM picks JOIN entries USING (cell_id)"""

SLICE_STORED_ROWS_SQL = SLICE_MATRIX_ROWS_SQL
GATHER_STORED_ROWS_SQL = GATHER_MATRIX_ROWS_SQL

ZERO_SUM_GENES_SQL = f"""WITH {MATRIX_VIEWS}
SELECT gene_id, gene_name, col_pos, train_nonzero, test_nonzero
FROM gene_usage WHERE train_sum = 0"""

KEPT_GENE_COLUMNS_SQL = f"""WITH {MATRIX_VIEWS},
used AS (
    SELECT gene_id, (row_number() OVER (ORDER BY col_pos) - 1)::INT AS any_rule_pos
    FROM gene_usage WHERE train_nonzero > 0)
SELECT gene_id, col_pos, kept_pos AS sum_rule_pos, any_rule_pos
FROM genes LEFT JOIN kept USING (gene_id) LEFT JOIN used USING (gene_id)"""

MATRIX_PROFILE_SQL = f"""WITH {MATRIX_VIEWS},
cells AS (
    SELECT cell_id, r.split, count(gene_id) AS n, count(kept_pos) AS n_kept
    FROM row_index r LEFT JOIN entries USING (cell_id) LEFT JOIN kept USING (gene_id) GROUP BY ALL),
splits AS (
    SELECT split, count(*) AS n_cells, (SELECT count(*) FROM genes) AS n_genes,
           (SELECT count(*) FROM kept) AS n_kept_genes, sum(n)::BIGINT AS n_entries,
           sum(n_kept)::BIGINT AS n_kept_entries, count(*) FILTER (n_kept = 0) AS n_empty_cells
    FROM (SELECT unnest([split, 'all']) AS split, n, n_kept FROM cells) GROUP BY split)
SELECT *, n_kept_entries / nullif(n_cells * n_kept_genes, 0) AS density FROM splits"""

AUDIT_MATRIX_ENTRIES_SQL = """
SELECT donor,
       CASE WHEN split IS NULL THEN 'unknown_cell' WHEN col_pos IS NULL THEN 'unknown_gene'
            WHEN reading IS NULL OR isnan(reading) THEN 'missing'
            WHEN isinf(reading) THEN 'infinite' WHEN reading = 0 THEN 'zero' ELSE 'ok'
       END AS status,
       count(*) AS n_rows, count(DISTINCT (cell_id, gene_id)) AS n_entries,
       count(DISTINCT cell_id) AS n_cells
FROM matrix_entries LEFT JOIN matrix_rows USING (cell_id) LEFT JOIN genes USING (gene_id)
GROUP BY ALL"""

PRUNING_LOSS_BY_CELL_SQL = f"""WITH {MATRIX_VIEWS}
SELECT cell_id, count(gene_id) AS n_entries, count(gene_id) - count(kept_pos) AS n_lost,
       sum(if(kept_pos IS NULL, reading::DOUBLE ^ 2, 0)) / sum(reading::DOUBLE ^ 2) AS lost_share
FROM row_index r LEFT JOIN entries USING (cell_id) LEFT JOIN kept USING (gene_id)
WHERE r.split = 'test' GROUP BY cell_id"""

GENE_VARIANCE_BY_SPLIT_SQL = f"""WITH {MATRIX_VIEWS},
sizes AS (
    SELECT split, count(*) AS n FROM (SELECT unnest([split, 'all']) AS split FROM matrix_rows)
    GROUP BY split),
sums AS (
    SELECT gene_id, split, count(*) AS k, sum(v) AS total, sum(v * v) AS squares
    FROM (SELECT gene_id, unnest([split, 'all']) AS split, reading::DOUBLE AS v FROM entries)
    GROUP BY ALL)
SELECT gene_id, split, coalesce(k, 0) AS n_nonzero, coalesce(total / n, 0) AS mean_reading,
       coalesce(squares / n - (total / n) ^ 2, 0) AS var_reading
FROM (SELECT gene_id, unnest(['train', 'test', 'all']) AS split FROM genes)
JOIN sizes USING (split) LEFT JOIN sums USING (gene_id, split)"""

DONOR_GENE_PROFILE_SQL = f"""WITH {MATRIX_VIEWS}, {COHORT_VIEW},
cells AS (
    SELECT cell_id, donor, count(*) OVER (PARTITION BY donor) AS n_cells
    FROM cohort JOIN matrix_rows USING (cell_id) WHERE donor IS NOT NULL)
SELECT donor, gene_id, n_cells, count(*) AS n_nonzero,
       sum(reading::DOUBLE) / n_cells AS mean_reading
FROM cells JOIN entries USING (cell_id) GROUP BY donor, gene_id, n_cells"""

DUPLICATE_MATRIX_ROWS_SQL = f"""WITH {MATRIX_VIEWS},
pruned AS (
    SELECT cell_id, list({{'at': kept_pos, 'reading': reading}} ORDER BY kept_pos) AS content
    FROM entries JOIN kept USING (gene_id) GROUP BY cell_id)
SELECT cell_id, split, arg_min(cell_id, row_pos) OVER equal AS first_cell_id,
       count(*) OVER equal AS group_size, count(*) FILTER (split = 'train') OVER equal AS n_train
FROM row_index LEFT JOIN pruned USING (cell_id)
WINDOW equal AS (PARTITION BY content) QUALIFY group_size > 1"""
