"""Naive NumPy reference implementations for results SQL cannot express. Uses no library code."""

import csv
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow.parquet as pq


@cache
def table(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_ordered_cell_ids(data_dir: str, split: str) -> list[str]:
    """Return the cell ids of a split, ordered by `line_no`."""
    rows = [row for row in table(data_dir, "matrix_rows") if row["split"] == split]
    return [row["cell_id"] for row in sorted(rows, key=lambda row: row["line_no"])]


@cache
def pruned_matrix(data_dir: str) -> tuple[list[str], int, np.ndarray]:
    """Return the train and test cell ids, train cell count and dense matrix of retained genes."""
    train_cells = load_ordered_cell_ids(data_dir, "train")
    cells = train_cells + load_ordered_cell_ids(data_dir, "test")
    genes = sorted(table(data_dir, "genes"), key=lambda gene: gene["col_pos"])
    row_index = {cell: i for i, cell in enumerate(cells)}
    col_index = {gene["gene_id"]: i for i, gene in enumerate(genes)}
    dense = np.zeros((len(cells), len(genes)))
    for entry in table(data_dir, "matrix_entries"):
        if entry["cell_id"] in row_index and entry["gene_id"] in col_index:
            dense[row_index[entry["cell_id"]], col_index[entry["gene_id"]]] = (
                entry["reading"] or 0
            )
    dense[~np.isfinite(dense)] = 0
    return cells, len(train_cells), dense[:, dense[: len(train_cells)].sum(axis=0) != 0]


@cache
def imported(data_dir: str) -> list[tuple]:
    """Return the sorted rows expected from importing the `raw_records` table."""
    headers = {}
    columns_by_kind = {}
    records_by_kind = {}
    for row in sorted(
        table(data_dir, "raw_records"), key=lambda r: (r["file_id"], r["record_no"])
    ):
        key, *fields = next(csv.reader([row["record"]])) or [""]
        header = headers.setdefault(row["file_id"], fields)
        columns_by_kind.setdefault(row["file_kind"], header)
        if row["record_no"] and key and len(fields) == len(header):
            records_by_kind.setdefault(row["file_kind"], {}).setdefault(
                key, dict(zip(header, fields, strict=True))
            )

    def parse_values(kind: str, record: dict) -> tuple:
        if kind == "metadata":
            donor, *texts = (
                record[name] or None for name in ("donor", "cell_type", "technology")
            )
            return None, None, donor and int(donor), *texts
        texts = enumerate(
            map(record.get, columns_by_kind["train" if kind == "test" else kind])
        )
        numbers = {
            i: float(t) if re.search(r"\d", t) else None for i, t in texts if t != "0"
        }
        numbers = {i: number for i, number in numbers.items() if number != 0}
        return list(numbers), list(numbers.values()), None, None, None

    return [
        (kind, i, key, *parse_values(kind, record))
        for kind in sorted(records_by_kind)
        for i, (key, record) in enumerate(records_by_kind[kind].items())
    ]


def _parse_record_at(lines: list[str], start: int) -> tuple[int, list[str]] | None:
    """Return the line count and fields of the record at line `start`, or None if malformed."""
    if '"' not in lines[start]:
        return 1, lines[start].split(",")
    fields, state = [""], "fresh"
    for line_no in range(start, len(lines)):
        for character in lines[line_no]:
            if character == '"' and state != "plain":
                fields[-1] += '"' if state == "shut" else ""
                state = "shut" if state == "open" else "open"
            elif character == "," and state != "open":
                fields.append("")
                state = "fresh"
            elif character == '"' or state == "shut":
                return None
            else:
                fields[-1] += character
                state = "open" if state == "open" else "plain"
        if state != "open":
            return line_no + 1 - start, fields
        fields[-1] += "\n"
    return None


def recover_csv_records(text: str) -> list[tuple]:
    """Parse CSV text character by character into `(line_no, n_lines, status, record, label)`."""
    lines = text.removesuffix("\n").split("\n")
    records = []
    line_no, header = _parse_record_at(lines, 0) or (1, [])
    while line_no < len(lines):
        n_lines, fields = _parse_record_at(lines, line_no) or (1, None)
        if fields is None or len(fields) != len(header):
            records.append((line_no, 1, "malformed", lines[line_no], None))
        else:
            record = "\n".join(lines[line_no : line_no + n_lines])
            status = "ok" if fields[0] else "empty_key"
            records.append((line_no, n_lines, status, record, fields[0] or None))
        line_no += records[-1][1]
    return records


def compute_truncated_svd(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact top `k` singular values and right singular vectors, 0 beyond the rank."""
    eigenvalues, left_vectors = np.linalg.eigh(matrix @ matrix.T)
    top_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max())[::-1][:k]
    values = np.zeros(k)
    right_vectors = np.zeros((matrix.shape[1], k))
    values[: len(top_indices)] = np.sqrt(eigenvalues[top_indices])
    right_vectors[:, : len(top_indices)] = (
        matrix.T @ left_vectors[:, top_indices] / values[: len(top_indices)]
    )
    return values, right_vectors


def load_valid_vectors(
    data_dir: str, column: str, varying: bool = False
) -> dict[str, np.ndarray]:
    """Return the full-length, finite 'features' or 'targets' vectors, keyed by cell id."""
    expected_length = {"features": 256, "targets": 140}[column]
    rows = table(data_dir, f"cell_{column}")
    vectors = {row["cell_id"]: np.array(row[column] or [], float) for row in rows}
    return {
        cell: vector
        for cell, vector in sorted(vectors.items())
        if len(vector) == expected_length
        and np.isfinite(vector).all()
        and (np.ptp(vector) or not varying)
    }


def cohort(data_dir: str) -> dict[str, dict]:
    """Return CITE-seq cell metadata with an added `type_code`, keyed by cell id."""
    rows = [
        row
        for row in table(data_dir, "cell_metadata")
        if row["technology"] == "citeseq"
    ]
    types = sorted({row["cell_type"] for row in rows} - {None})
    codes = {cell_type: code for code, cell_type in enumerate(types)}
    return {
        row["cell_id"]: {**row, "type_code": codes.get(row["cell_type"])}
        for row in rows
    }


def deal(groups: list[int], n_folds: int = 3) -> dict[int, int]:
    """Assign groups, largest first, to the smallest fold, given one group label per row."""
    fold_sizes, folds = [0] * n_folds, {}
    for size, group in sorted(
        ((n, group) for group, n in Counter(groups).items()), reverse=True
    ):
        folds[group] = int(np.argmin(fold_sizes))
        fold_sizes[folds[group]] += size
    return folds


@dataclass(frozen=True)
class TrainingSamples:
    """Labelled cohort cells with a non-null donor and cell type, ordered by id."""

    cells: list[str]
    features: np.ndarray
    targets: np.ndarray
    donors: np.ndarray
    folds: np.ndarray


def load_training_samples(data_dir: str) -> TrainingSamples:
    """Load the samples used by the training jobs."""
    features = load_valid_vectors(data_dir, "features")
    targets = load_valid_vectors(data_dir, "targets", varying=True)
    donor_by_cell = {
        cell: row["donor"]
        for cell, row in cohort(data_dir).items()
        if row["donor"] is not None and row["cell_type"] is not None
    }
    cells = [cell for cell in features if cell in targets and cell in donor_by_cell]
    donors = [donor_by_cell[cell] for cell in cells]
    folds = deal(donors)
    return TrainingSamples(
        cells,
        np.array([features[cell] for cell in cells]),
        np.array([targets[cell] for cell in cells]),
        np.array(donors),
        np.array([folds[donor] for donor in donors]),
    )


def standardize(rows: np.ndarray) -> np.ndarray:
    """Compute z-scores along the last axis."""
    return (rows - rows.mean(axis=-1, keepdims=True)) / rows.std(axis=-1, keepdims=True)


def pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Pearson correlation along the last axis."""
    return (standardize(left) * standardize(right)).mean(axis=-1)


def network(tensors: dict, features: np.ndarray, type_codes: np.ndarray) -> np.ndarray:
    """Run the convolutional network's forward pass, implemented directly from its definition."""

    def mish(x: np.ndarray) -> np.ndarray:
        return x * np.tanh(np.logaddexp(0, x))

    def linear(name: str, x: np.ndarray) -> np.ndarray:
        return x @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]

    def convolve(name: str, x: np.ndarray) -> np.ndarray:
        weight = tensors[f"{name}.weight"]
        length = x.shape[2]
        y = np.zeros((len(x), len(weight), length)) + tensors[f"{name}.bias"][:, None]
        for out_pos, kernel_pos in np.ndindex(length, weight.shape[2]):
            if 0 <= (in_pos := out_pos + kernel_pos - weight.shape[2] // 2) < length:
                y[:, :, out_pos] += x[:, :, in_pos] @ weight[:, :, kernel_pos].T
        return y

    def sum_branches(stage: int, x: np.ndarray) -> np.ndarray:
        total = 0
        for branch in range(3):
            y = convolve(f"stage{stage}.branch{branch}.conv0", x)
            y = mish(y) if stage else (y[:, :, 0::2] + y[:, :, 1::2]) / 2
            total += mish(convolve(f"stage{stage}.branch{branch}.conv1", y))
        return total

    x = linear("proj", features).reshape(len(features), -1, 16)
    x, stage = sum_branches(0, x + tensors["embed"][type_codes][:, :, None]), 1
    while f"stage{stage}.branch0.conv0.bias" in tensors:
        x, stage = x + sum_branches(stage, x), stage + 1
    x = x.reshape(len(x), -1)
    for name in ("head0", "head1", "head2"):
        x = mish(linear(name, x))
    return x


def load_saved_models(data_dir: str) -> dict[tuple[str, int], tuple[float, dict]]:
    """Return `(score, tensors)` keyed by run and fold, skipping models without tensors."""
    return {
        (model["run_name"], model["fold"]): (
            model["score"],
            {
                t["tensor_name"]: np.reshape(t["weights"], t["shape"])
                for t in model["tensors"]
            },
        )
        for model in table(data_dir, "fold_models")
        if model["tensors"]
    }


def load_scorable_cells(data_dir: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the ids, features and type codes of the cells that the saved networks can score."""
    features = load_valid_vectors(data_dir, "features")
    metadata = cohort(data_dir)
    codes = {cell: metadata.get(cell, {}).get("type_code") for cell in features}
    cells = [cell for cell in features if codes[cell] in range(7)]
    return (
        cells,
        np.array([features[c] for c in cells]),
        np.array([codes[c] for c in cells]),
    )


@cache
def network_blends(data_dir: str) -> dict[str, np.ndarray]:
    """Return the saved networks' blended prediction for each scorable cell."""
    cells, features, codes = load_scorable_cells(data_dir)
    weighted = [
        score * standardize(network(tensors, features, codes))
        for score, tensors in load_saved_models(data_dir).values()
    ]
    return dict(zip(cells, np.mean(weighted, axis=0), strict=True))


class AdamW:
    """AdamW with AMSGrad, using the default betas, epsilon and weight decay."""

    def __init__(self) -> None:
        self.step = 0
        self.mean = 0.0
        self.square = 0.0
        self.peak = 0.0

    def updated(
        self, weights: np.ndarray, gradient: np.ndarray, lr: float
    ) -> np.ndarray:
        """Take one optimizer step and return the updated weights."""
        self.step += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        self.peak = np.maximum(self.peak, self.square)
        scale = np.sqrt(self.peak / (1 - 0.999**self.step)) + 1e-8
        return weights * (1 - lr * 0.01) - lr * self.mean / (1 - 0.9**self.step) / scale


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def compute_knn_recall(
    original: np.ndarray, embedding: np.ndarray, k: int = 16
) -> float:
    """Return the fraction of the points' `k` nearest neighbours preserved in the embedding."""
    expected, actual = (
        np.argsort(compute_pairwise_distances(points), axis=1)[:, :k]
        for points in (original, embedding)
    )
    return (expected[:, :, None] == actual[:, None, :]).sum() / expected.size


def compute_fuzzy_weights(points: np.ndarray, k: int = 16) -> np.ndarray:
    """Compute the symmetric UMAP edge weights of McInnes et al. (2018)."""
    distances = compute_pairwise_distances(points)
    distances[distances > np.sort(distances, axis=1)[:, [k - 1]]] = np.inf
    distances -= distances.min(axis=1, keepdims=True)
    low = np.zeros((len(points), 1))
    high = np.full((len(points), 1), 100.0)
    for _ in range(30):
        sigma = (low + high) / 2
        weights = np.exp(-distances / sigma)
        above_target = weights.sum(axis=1, keepdims=True) > np.log2(k)
        low = np.where(above_target, low, sigma)
        high = np.where(above_target, sigma, high)
    return weights + weights.T - weights * weights.T


def compute_umap_loss(weights: np.ndarray, embedding: np.ndarray) -> float:
    """Compute the `umap` loss: edge attraction plus five negative samples per two attractions."""
    scaled_distances = 1.577 * np.nan_to_num(
        compute_pairwise_distances(embedding), posinf=1
    ) ** (2 * 0.895)
    return (weights * np.log1p(scaled_distances)).sum() + 2.5 * weights.sum(
        1
    ) @ np.log1p(1 / scaled_distances).mean(1)


def umap(
    points: np.ndarray, n_components: int | None = None, n_epochs: int = 200
) -> np.ndarray:
    """Fit UMAP by SGD with negative sampling, initialized from the first `n_components` columns."""
    rng = np.random.default_rng(0)
    a = 1.577
    b = 0.895
    weights = compute_fuzzy_weights(points)
    src, dst = np.nonzero(weights)
    embedding = 10 * points[:, :n_components] / np.abs(points[:, :n_components]).max()
    for lr in np.linspace(1, 0, n_epochs, endpoint=False):
        sampled_edges = np.flatnonzero(rng.random(len(src)) < weights[src, dst])
        for edges in np.array_split(rng.permutation(sampled_edges), 40):
            delta = embedding[src[edges]] - embedding[dst[edges]]
            dist_sq = (delta**2).sum(axis=1, keepdims=True)
            attraction = np.clip(
                2 * a * b * dist_sq ** (b - 1) / (1 + a * dist_sq**b) * delta, -4, 4
            )
            embedding[src[edges]] -= lr * attraction
            embedding[dst[edges]] += lr * attraction
            for negative_samples in rng.integers(len(points), size=(5, len(edges))):
                delta = embedding[src[edges]] - embedding[negative_samples]
                dist_sq = (delta**2).sum(axis=1, keepdims=True)
                repulsion = 2 * b / ((0.001 + dist_sq) * (1 + a * dist_sq**b)) * delta
                embedding[src[edges]] += lr * np.clip(repulsion, -4, 4)
    return embedding
