"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.store import shared_base, shared_folder

#: Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
#: Texts go to Python in batches of about so many bytes, unless the session sets its own limit.
#: A task holds each batch several times, in Spark and in Python, and a worker keeps the memory for later tasks.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order; none for an empty or null text."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, GAP_PATTERN)))


def packed(df: DataFrame, keep: list[str] | None = None) -> Column:
    """The columns of ``df`` (or those in ``keep``) as one struct, so that none clashes with new ones."""
    return F.struct(*[F.col(f"`{c}`") for c in (df.columns if keep is None else keep)]).alias("row")


def _written(df: DataFrame, folder: str) -> DataFrame:
    conf = df.sparkSession.conf
    own_limit = conf.get(_BATCH_LIMIT, None)
    if own_limit is None:
        conf.set(_BATCH_LIMIT, BATCH_BYTES)
    try:
        df.write.parquet(folder)
    finally:
        if own_limit is None:
            conf.unset(_BATCH_LIMIT)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back.

    The rows are computed once, survive lost executors and no longer depend on
    the plan that made them.
    """
    return _written(df, shared_folder(df.sparkSession, label))


def held(df: DataFrame) -> DataFrame:
    """``df`` computed once into a reliable checkpoint, for rows about as large as the input.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes the
    checkpoint as soon as no DataFrame refers to it.
    """
    shared_base(df.sparkSession)
    return df.checkpoint()


class scratch:
    """A :func:`stored` whose tables are removed at the end of the ``with`` block, or by :meth:`drop`."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, shared_folder(spark, "scratch")
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self._remove(self._folder)

    def __call__(self, df: DataFrame, label: str) -> DataFrame:
        folder = f"{self._folder}/{label}-{uuid.uuid4().hex[:12]}"
        table = _written(df, folder)
        self._tables.append((table, folder))
        return table

    def drop(self, *tables: DataFrame | None) -> None:
        """Remove tables that nothing will read again."""
        gone = [(t, folder) for t, folder in self._tables if any(t is table for table in tables)]
        self._tables = [(t, folder) for t, folder in self._tables if not any(t is table for table in tables)]
        for _, folder in gone:
            self._remove(folder)

    def _remove(self, folder: str) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
