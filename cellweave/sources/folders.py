"""Helpers for listing, staging and replacing outputs on any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from cellweave.workspace import join_path, get_fs_and_path

BACKUP_DIR = "_replaced"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and host that Spark resolves it to."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a `qualify_path` result to a PyArrow file system and path, for I/O inside tasks."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match the glob `pattern`, relative to `folder`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = get_fs_and_path(
        spark, join_path(escaped_folder, pattern)
    )
    paths = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]
    return [join_path(*path.split("/")[-len(pattern.split("/")) :]) for path in paths]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    file_system, target_path = get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file to `path`, which must not exist yet."""
    file_system, temp_path = get_fs_and_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    move(spark, f"{path}.draft", path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for output `name`, first moving any existing output to `_replaced`.

    Reruns therefore replace their outputs without deleting data, and a run that fails or targets
    the wrong folder can be rolled back.
    """
    path = join_path(folder, name)
    if exists(spark, path):
        backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        move(spark, path, join_path(folder, BACKUP_DIR, backup_id, name))
    return path


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the caller wrote during this run."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique, hidden staging path under `folder` and clean it up on exit."""
    path = join_path(folder, f"_staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        delete_owned_folder(spark, path)


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a write path for output `name`. Any existing output is replaced only on success."""
    if not exists(spark, join_path(folder, name)):
        yield join_path(folder, name)
        return
    with staging_folder(spark, folder) as staging:
        yield staging
        move(spark, staging, prepare_output_path(spark, folder, name))
