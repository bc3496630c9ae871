"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.sinks import scratch_dir
from stockroom.sources.tables import table_path

# The six ASCII white-space characters; words are runs of anything else.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(table_path(tables_dir, name))


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps read files instead of repeating the work, and a lost executor costs a re-read.
    The folder stays, because the returned frame is lazy; it is emptied with the checkpoint folder.
    """
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, even where ``use`` reads it inside a lambda.

    The optimizer may copy an expression into each place that refers to it; inside a lambda that
    would repeat it for every element.
    """
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def ascii_words(text: str | None) -> list[bytes]:
    """The lower-cased (A-Z only) words of a text as UTF-8; a null text has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def in_chunks(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Group texts so that each group holds about ``chars`` characters, to bound working memory."""
    chunk: list[str | None] = []
    size = 0
    for text in texts:
        chunk.append(text)
        size += len(text or "")
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
