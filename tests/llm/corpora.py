"""Small synthetic corpora with edge-case rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi nu pe ra so ti vu za é ü ñ".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two WORDS",
    "...!!!",
    "12345 678",
    "nul\x00byte\x00in\x00the\x00middle",
    "日本語のテキストには空白がありません。" * 4,
    "🙂 emoji 🙂   no-break   İstanbul ẞ",
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score fingerprint component_id variant spans kept shard slot size label rank start end "
    "_spans _doc_id _variant _first _copy _found _score"
).split()


def make_random_text(seed, n_words):
    """Generate a text of random words, deterministic for a given `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, **extra_columns):
    """Build a DataFrame from `(doc_id, text)` rows, adding columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns))


def load_sample_rows(data_dir, name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
