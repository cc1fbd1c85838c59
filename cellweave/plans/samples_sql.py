"""DuckDB SQL equivalents of the queries in `samples`."""

from cellweave.plans.inputs_sql import (
    COHORT_VIEW,
    MATRIX_VIEWS,
    ROW_INDEX_VIEW,
    VECTOR_VIEWS,
    donor_folds_cte,
    sound,
)

ENCODE_COHORT_METADATA_SQL = f"WITH {COHORT_VIEW} SELECT * FROM cohort"

ATTACH_METADATA_SQL = f"""WITH {COHORT_VIEW}
SELECT cell_id, split, donor, cell_type,
       CASE WHEN cell_id NOT IN (SELECT cell_id FROM cell_metadata) THEN 'absent'
            WHEN gender IS NULL THEN 'other_technology'
            WHEN donor IS NULL OR cell_type IS NULL THEN 'incomplete' ELSE 'ok' END AS status
FROM matrix_rows LEFT JOIN cohort USING (cell_id)"""

ASSEMBLE_MODEL_INPUTS_SQL = f"""WITH {COHORT_VIEW}, {VECTOR_VIEWS}
SELECT cell_id, split, features || [gender::FLOAT, type_code::FLOAT] AS inputs,
       gender IS NOT NULL AND type_code IS NOT NULL AS complete
FROM matrix_rows JOIN sound_features USING (cell_id) LEFT JOIN cohort USING (cell_id)"""

ZERO_DUPLICATE_TEST_FEATURES_SQL = """
WITH block AS (
    SELECT DISTINCT ON (cell_id) cell_id,
           list_transform(features, lambda x: coalesce(x + 0, 'NaN')::FLOAT) AS v
    FROM cell_features WHERE len(features) = 256),
cells AS (
    SELECT cell_id, v,
           CASE WHEN v IS NULL THEN 'missing'
                WHEN line_no > min(line_no) OVER (PARTITION BY v) THEN 'duplicate'
                ELSE 'kept' END AS status
    FROM matrix_rows LEFT JOIN block USING (cell_id) WHERE split = 'test')
SELECT cell_id, status,
       if(status = 'kept', list_transform(v, lambda x: if(isnan(x), 0, x)),
          repeat([0], 256))::FLOAT[] AS features
FROM cells"""

STORE_FEATURE_BLOCKS_SQL = f"""WITH {ROW_INDEX_VIEW}
SELECT cell_id, unnest([0, 1]) AS block_no, split, split_pos,
       unnest([features[:128], features[129:]]) AS vec
FROM row_index JOIN (SELECT DISTINCT ON (cell_id) * FROM cell_features) USING (cell_id)
WHERE len(features) = 256"""

PAIR_INPUTS_WITH_TARGETS_SQL = f"""WITH {VECTOR_VIEWS}
SELECT cell_id, row_number() OVER (ORDER BY line_no) - 1 AS sample_pos, features, targets
FROM matrix_rows JOIN sound_features USING (cell_id) JOIN sound_targets USING (cell_id)
WHERE split = 'train'"""

FUSE_STACKING_INPUTS_SQL = f"""
WITH lowest AS (
    SELECT DISTINCT ON (cell_id, run_name) * FROM fold_predictions
    WHERE if(run_name = 'latent', {sound("pred", 16)}, {sound("pred", 140)}) ORDER BY fold)
SELECT cell_id, a.fold AS alpha_fold, b.fold AS beta_fold, l.fold AS latent_fold,
       a.pred || b.pred || l.pred AS fused
FROM matrix_rows JOIN lowest a USING (cell_id) JOIN lowest b USING (cell_id)
JOIN lowest l USING (cell_id)
WHERE split = 'train' AND a.run_name = 'alpha' AND b.run_name = 'beta' AND l.run_name = 'latent'"""

_TRAIN_FOLD_VIEWS = f"""{COHORT_VIEW},
cells AS (
    SELECT cell_id, donor, line_no FROM matrix_rows JOIN cohort USING (cell_id)
    WHERE split = 'train' AND donor IS NOT NULL),
{donor_folds_cte("cells")}"""

DONOR_GROUP_FOLDS_SQL = f"""WITH RECURSIVE {_TRAIN_FOLD_VIEWS}
SELECT donor, n AS n_cells, fold, (sum(n) OVER (PARTITION BY fold))::BIGINT AS fold_cells
FROM folds"""

FOLD_ROLES_SQL = f"""WITH RECURSIVE {_TRAIN_FOLD_VIEWS}
SELECT f AS fold, cell_id, donor, if(f = own, 'val', 'train') AS phase,
       row_number() OVER (PARTITION BY f, f = own ORDER BY line_no) - 1 AS phase_pos
FROM (SELECT cells.*, fold AS own, unnest([0, 1, 2]) AS f FROM cells JOIN folds USING (donor))"""

ASSIGN_BATCHES_SQL = """
WITH picks AS (
    SELECT list_id, pick_no, cell_id,
           row_number() OVER (PARTITION BY list_id ORDER BY pick_no) - 1 AS i
    FROM row_picks JOIN matrix_rows USING (cell_id))
SELECT list_id, pick_no, cell_id, i // 128 AS batch_id, (i % 128)::INT AS batch_row,
       (count(*) OVER (PARTITION BY list_id, i // 128))::INT AS batch_size,
       batch_size < 128 AS dropped
FROM picks"""

SPARSE_TRAINING_BATCHES_SQL = f"""WITH {MATRIX_VIEWS},
amounts AS (
    SELECT cell_id, 'input' AS side, col_pos, reading AS amount FROM entries
    UNION
    SELECT cell_id, 'target', unnest(range(140))::INT, unnest(targets)
    FROM cell_targets WHERE len(targets) = 140)
SELECT split_pos // 512 AS batch_id, (split_pos % 512)::INT AS batch_row, side, col_pos, cell_id,
       amount
FROM amounts JOIN row_index USING (cell_id)
WHERE split = 'train' AND isfinite(amount) AND amount <> 0"""

FUSE_FEATURE_BLOCKS_SQL = """
SELECT cell_id, split, split_pos, features
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY line_no) - 1 AS split_pos
      FROM matrix_rows)
JOIN (SELECT DISTINCT ON (cell_id) * FROM cell_features WHERE len(features) = 256) USING (cell_id)
"""

AUDIT_VECTOR_WIDTHS_SQL = """
SELECT vector, declared_width, width::INT AS width, count(*) AS n_cells,
       width IS NOT DISTINCT FROM declared_width AS accepted
FROM (SELECT 'features' AS vector, 256 AS declared_width, cell_id, len(features) AS width
      FROM cell_features
      UNION SELECT 'targets', 140, cell_id, len(targets) FROM cell_targets)
GROUP BY ALL"""
