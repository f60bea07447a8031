"""Helpers for running Python functions over Arrow batches of text with bounded memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kitchenclock.sources.storage import create_scratch_dir, write_bytes

# Intermediate arrays take 10-20x the size of the text, so each batch is processed in chunks of this size.
CHUNK_BYTES = 2 * 1024**2

_SHIP_PACKAGE_LOCK = Lock()


def ship_package() -> None:
    """Make this package importable by the executors' Python workers, even if it is installed only on the driver."""
    with _SHIP_PACKAGE_LOCK:
        _ship_once(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_dir(SparkSession.active(), 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(SparkSession.active(), path, buffer.getvalue())
    context.addPyFile(path)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one ``return_type`` value per text."""
    ship_package()

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_size(pc.binary_length(texts)):
                yield func(texts[chunk])

    return apply_in_chunks(sanitize_text(text))


def chunk_by_size(sizes: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows of the given sizes into consecutive slices, each exceeding ``limit`` by at most one row."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. This is ten times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes. ``bytes.lower`` and ``bytes.split`` handle only ASCII letters and whitespace."""
    return to_list(texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given lengths, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


class Parts(NamedTuple):
    """Dictionary-encoded words, lines or other parts of a chunk of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray  # each part's index into ``distinct``
    owners: np.ndarray  # index of each part's parent text
    n_texts: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        """Build from one list of strings per text, dropping empty strings."""
        is_non_empty = pc.greater(pc.binary_length(lists.flatten()), 0)
        encoded = lists.flatten().filter(is_non_empty).dictionary_encode()
        parent_indices = pc.list_parent_indices(lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            parent_indices.to_numpy(),
            len(lists),
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the parts' integer ``weights`` for each text, or count the parts if no weights are given."""
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)


def split_words(texts: pa.Array) -> Parts:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return Parts.of(pc.ascii_split_whitespace(texts))
