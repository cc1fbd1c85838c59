"""Small input tables for the tests. All ids, names and values are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from cellweave.bounds import create_local_df
from cellweave.learning.models import ConvNet
from cellweave.operators.matrix import SparseMatrix

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FLOAT = pa.float32()
_VECTOR = pa.list_(_FLOAT)
_TIME = pa.timestamp("us", "UTC")
_TENSOR_LIST = pa.list_(
    pa.struct({"tensor_name": _TEXT, "shape": pa.list_(_INT), "weights": _VECTOR})
)
TABLE_SCHEMAS = {
    "genes": {"gene_id": _LONG, "col_pos": _INT, "gene_name": _TEXT},
    "matrix_rows": {"cell_id": _TEXT, "split": _TEXT, "line_no": _LONG},
    "matrix_entries": {
        "cell_id": _TEXT,
        "gene_id": _LONG,
        "reading": _FLOAT,
        "donor": _LONG,
    },
    "cell_metadata": {
        "cell_id": _TEXT,
        "donor": _LONG,
        "cell_type": _TEXT,
        "technology": _TEXT,
    },
    "cell_targets": {"cell_id": _TEXT, "targets": _VECTOR},
    "cell_features": {"cell_id": _TEXT, "features": _VECTOR},
    "fold_predictions": {
        "cell_id": _TEXT,
        "run_name": _TEXT,
        "fold": _INT,
        "pred": _VECTOR,
        "scored_at": _TIME,
    },
    "fold_models": {
        "run_name": _TEXT,
        "fold": _INT,
        "score": pa.float64(),
        "config": _TEXT,
        "tensors": _TENSOR_LIST,
    },
    "target_basis": {"component": _LONG, "loading": _VECTOR},
    "training_log": {
        "run_id": _LONG,
        "fold": _INT,
        "epoch": _INT,
        "tag": _TEXT,
        "step": _LONG,
        "metric_value": _FLOAT,
        "logged_at": _TIME,
    },
    "result_template": {"row_id": _LONG, "target": pa.float64()},
    "row_picks": {"list_id": _LONG, "pick_no": _LONG, "cell_id": _TEXT},
}

# Edge-case labels that differ in case, whitespace or Unicode normalization, or need quoting.
CELL_TYPES = [
    "B",
    "b",
    " B",
    "",
    "NA",
    'T, "late"',
    "two\nlines",
    "Ö",
    "Ö",
    "\U0001d400",
]


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table to its own Parquet file in `output_dir`."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def to_sparse_matrix(spark: SparkSession, dense: np.ndarray) -> SparseMatrix:
    """Convert a dense matrix to a `SparseMatrix`, using row and column indices as ids."""
    rows = [
        (str(i), np.flatnonzero(row), row[row != 0].astype("f4"))
        for i, row in enumerate(dense)
    ]
    genes = [(i, i) for i in range(dense.shape[1])]
    return SparseMatrix(
        create_local_df(
            spark,
            rows,
            "cell_id string, col_positions array<int>, readings array<float>",
        ),
        create_local_df(spark, genes, "gene_id long, col_pos int"),
    )


def _maybe_corrupt_vector(rng: np.random.Generator, vector: np.ndarray) -> list | None:
    values = vector.tolist()
    non_finite = [
        [*values[:5], invalid, *values[6:]] for invalid in (None, NAN, INF, -INF)
    ]
    corrupted = [None, [], values[1:], [*values, 1.0], [0.1] * len(values), *non_finite]
    return corrupted[rng.integers(len(corrupted))] if rng.random() < 0.15 else values


def _duplicate_and_shuffle(rng: np.random.Generator, rows: list[tuple]) -> list[tuple]:
    rows = rows + rows[::7] + rows[:1] * 5
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_matrix_tables(
    rng: np.random.Generator, train: list[str], test: list[str]
) -> dict[str, list]:
    names = [None, "a.b", "a.b", "x, `y`", "géne"]
    positions = rng.permutation(60) * 3000
    genes = [(100 - 7 * i, int(positions[i]), names[i % 5]) for i in range(60)]
    zero_sum, test_only, _unused, *common = (gene[0] for gene in genes)
    readings = {
        cell: {
            int(g): int(rng.integers(1, 40)) / 8
            for g in rng.choice(common, 12, replace=False)
        }
        for cell in [*train, *test, "stray"]
    }
    readings[train[0]][zero_sum], readings[train[1]][zero_sum] = 1.5, -1.5
    readings |= {cell: {} for cell in (train[2], test[0], test[9])}
    readings |= {cell: dict(readings[train[3]]) for cell in test[20:60]}
    readings[test[21]] |= {test_only: 2.0, zero_sum: 1.0}
    for cell, reading in zip(
        test[22:], (0.0, -0.0, None, NAN, INF, -INF), strict=False
    ):
        readings[cell][
            next(gene for gene in common if gene not in readings[cell])
        ] = reading
    readings[train[4]] |= {9999: 1.0, 9998: NAN}
    entries = [
        (cell, gene, reading, 13176 if len(cell) % 2 else 5)
        for cell, row in readings.items()
        for gene, reading in row.items()
    ]
    return {"genes": genes, "matrix_entries": _duplicate_and_shuffle(rng, entries)}


def _make_vector_tables(
    rng: np.random.Generator, train: list[str], test: list[str]
) -> dict[str, list]:
    basis = np.linalg.qr(rng.normal(size=(140, 16)))[0].T
    mixing_matrix = rng.normal(size=(4, 256))
    offset = rng.normal(size=140)
    features, targets, predictions = [], [], []
    for cell in [*train[1:], *test[1:], "stray"]:
        latent = rng.normal(size=16) * ([8] * 4 + [1] * 12)
        target = np.where(rng.random(140) < 0.1, 0, latent @ basis + offset)
        vector = latent[:4] @ mixing_matrix / 16 + rng.normal(size=256) / 4
        features.append((cell, _maybe_corrupt_vector(rng, vector)))
        if cell not in test:
            targets.append((cell, _maybe_corrupt_vector(rng, target)))
        signals = {"alpha": target, "beta": target, "latent": latent, "other": target}
        for run, signal in signals.items():
            for fold in (0, 1, 2, 7):
                if rng.random() < (0.95 if cell in test and run == "alpha" else 0.4):
                    pred = (signal + rng.normal(size=len(signal))) * (1 + fold)
                    scored_at = BASE_TIMESTAMP + timedelta(
                        hours=int(rng.integers(60)), microseconds=-fold
                    )
                    predictions.append(
                        (cell, run, fold, _maybe_corrupt_vector(rng, pred), scored_at)
                    )
    suffix = rng.normal(size=254).tolist()
    prefixes = [
        [0.0, NAN],
        [-0.0, None],
        [0.0, 0.0],
        [-0.0, 0.0],
        [None, 0.0],
        [INF, 1.0],
    ]
    features[-7:-1] = [
        (cell, prefix + suffix)
        for cell, prefix in zip(test[-6:], prefixes, strict=True)
    ]
    return {
        "target_basis": [(i, basis[i].tolist()) for i in reversed(range(16))],
        "cell_features": _duplicate_and_shuffle(rng, features),
        "cell_targets": _duplicate_and_shuffle(rng, targets),
        "fold_predictions": _duplicate_and_shuffle(rng, predictions),
    }


def _metadata(rng: np.random.Generator, cells: list[str]) -> list[tuple]:
    donors = [13176] * 4 + [1, 2, 3, -4, 2**40, 6, 7, None]
    types = [*CELL_TYPES, "Ａ", None]
    technologies = ["citeseq"] * 20 + ["CiteSeq", "citeseq ", "multiome", None]
    rows = [
        (
            cell,
            *(
                options[rng.integers(len(options))]
                for options in (donors, types, technologies)
            ),
        )
        for cell in [*cells[3:], "stray"]
    ]
    return _duplicate_and_shuffle(rng, [*rows, ("elsewhere", 1, "A", "multiome")])


def _make_model_rows(rng: np.random.Generator) -> list[tuple]:
    def make_tensors(network: ConvNet) -> list[tuple]:
        return [
            (
                name,
                shape,
                rng.normal(size=math.prod(shape)) / math.sqrt(2 * math.prod(shape[1:])),
            )
            for name, shape in reversed(network.shapes().items())
        ]

    narrow_net = ConvNet(channels=2, stage_channels=3, head=(8, 6))
    wide_net = ConvNet(channels=3, stage_channels=2, head=(5, 7), n_residual=2)
    return [
        *[
            (run, fold, 0.5 + fold / 8, "{}", None)
            for run in ("alpha", "beta")
            for fold in range(3)
        ],
        ("latent", 0, 0.3, "{}", []),
        ("conv", 1, 0.9, json.dumps({"layers": 5}), make_tensors(narrow_net)),
        ("conv", 0, 0.6, json.dumps({"inner": {"layers": 2}}), make_tensors(wide_net)),
        ("007", 0, 0.7, '{"layers": 5', make_tensors(narrow_net)),
    ]


def _make_training_log(rng: np.random.Generator) -> list[tuple]:
    def sample_metric(upper_bound: int) -> float | None:
        invalid_values = [None, NAN, INF, -INF]
        return (
            invalid_values[rng.integers(4)]
            if rng.random() < 0.1
            else int(rng.integers(upper_bound)) / 32
        )

    rows = [
        (99, 0, epoch, "val/pearson", epoch + 1, None, BASE_TIMESTAMP)
        for epoch in range(14)
    ]
    for run in (97, 98):
        rows += [
            (run, 0, epoch, "val/pearson", epoch + 1, 0.5, BASE_TIMESTAMP)
            for epoch in range(14)
        ]
    long_run_scores = {
        3: 0.25,
        2**16 - 1: 0.5,
        2**16: None,
        2**16 + 4: 0.5,
        2**16 + 5: 0.25,
        2**30: 0.75,
    }
    rows += [
        (96, 0, epoch, "val/pearson", 1, score, BASE_TIMESTAMP)
        for epoch, score in long_run_scores.items()
    ]
    tags = [
        "train/loss_step",
        "train/mae_step",
        "val/mse_step",
        "val/loss_stepx",
        "Val/mae_step",
    ]
    for run, fold in np.ndindex(8, 3):
        for epoch in range(rng.integers(3, 30)):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                logged_at = BASE_TIMESTAMP + timedelta(minutes=int(rng.integers(2)))
                rows.append(
                    (
                        run,
                        fold,
                        epoch,
                        "val/pearson",
                        epoch + 1,
                        sample_metric(epoch + 8),
                        logged_at,
                    )
                )
                for tag in tags if run < 2 else ():
                    rows.append(
                        (
                            run,
                            fold,
                            epoch,
                            tag,
                            int(rng.integers(1, 4)),
                            sample_metric(99),
                            logged_at,
                        )
                    )
    return _duplicate_and_shuffle(rng, rows)


def _make_sparse_keys(rng: np.random.Generator, count: int) -> list[int]:
    """Generate unique keys in random order, including adjacent, negative and widely spaced ones."""
    keys = np.cumsum(rng.choice([1, 1, 1, 3, 2**17, 2**41], count)) - 2**42
    return rng.permutation(keys).tolist()


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build all input tables with the duplicates, orphans, nulls, ties and bad data they allow."""
    rng = np.random.default_rng(seed)
    cells = [f"c{i}" for i in range(415)]
    cells[5:5] = ["007", "7", "1e5", "C1", " c1"]
    train, test = cells[:340], cells[340:]
    rows = [
        (cell, split, line_no)
        for split, split_cells in (("train", train), ("test", test))
        for cell, line_no in zip(
            split_cells, _make_sparse_keys(rng, len(split_cells)), strict=True
        )
    ]
    candidate_ids = [*cells, *[train[3]] * 200, *[None, "stray"] * 20]
    picks = [
        (list_id, pick_no, candidate_ids[rng.integers(len(candidate_ids))])
        for list_id, length in ((1, 300), (-2, 1), (3, 20))
        for pick_no in _make_sparse_keys(rng, length)
    ]
    placeholders = [0.0] * 50 + [None, NAN, 2.5]
    template = [
        (row_id, placeholders[i % len(placeholders)])
        for i, row_id in enumerate(_make_sparse_keys(rng, 140 * len(test) + 30))
    ]
    return {
        "matrix_rows": rows,
        **_make_matrix_tables(rng, train, test),
        **_make_vector_tables(rng, train, test),
        "cell_metadata": _metadata(rng, cells),
        "fold_models": _make_model_rows(rng),
        "training_log": _make_training_log(rng),
        "result_template": template,
        "row_picks": picks,
    }
