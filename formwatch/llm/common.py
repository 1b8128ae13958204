"""What the text jobs share: the word definition, ASCII lower-casing and tables in the
folder that all executors see."""

from __future__ import annotations

import shutil
import string
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.session import checkpoint_root

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    A cluster may start workers without it; jobs that run Python there call this first."""
    if not any(name.endswith("/formwatch.zip") for name in spark.sparkContext.listFiles):
        package = Path(__file__).resolve().parents[1]
        spark.sparkContext.addPyFile(shutil.make_archive(
            f"{tempfile.mkdtemp()}/formwatch", "zip", package.parent, package.name))


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does just that for pure ASCII text and is several times faster there than
    ``translate``, which the other texts need."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/llm/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and what was computed
    for ``df`` is computed once."""
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
