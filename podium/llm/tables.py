"""Reading the document tables of a folder and measuring their texts."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import TextSlice, text_slices


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(master: str) -> bool:
    """Whether driver and tasks share one machine's folders."""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: the shared one that the installation
    names in spark.checkpoint.dir, or, where none is set (a local session), a
    scratch folder made for this session."""
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not is_local(context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context._jsc.sc().getCheckpointDir().get()


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most size rows, those whose key hashes lowest; only about twice as many are sorted."""
    count = max(1, rows.count())
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    return rows.where(place < F.lit(int((2 * size + 50) / count * (1 << 30)))).orderBy(place, key).limit(size)


def measure_texts(rows: DataFrame, keep: Sequence[str], text: str, columns: str,
                  measure: Callable[[TextSlice], Sequence[np.ndarray | pa.Array]]) -> DataFrame:
    """The columns in keep plus new ones that measure computes for the texts of each slice.

    columns names and types the new columns as in a table definition. Every row
    gives one row; only keep and the text column are read.
    """
    source = rows.select(*keep, F.col(text).alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:len(keep)])
    names = [part.split()[0] for part in columns.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(len(keep))):
                new = [pa.array(a) if isinstance(a, np.ndarray) else a for a in measure(part)]
                old = [c.slice(part.first, part.last - part.first) for c in batch.columns[:len(keep)]]
                yield pa.RecordBatch.from_arrays([*old, *new], [*batch.schema.names[:len(keep)], *names])

    return source.mapInArrow(run, ", ".join(filter(None, [kept, columns])))
