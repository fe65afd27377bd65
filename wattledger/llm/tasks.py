"""Apply Python functions to texts on the executors in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.documents import empty_if_null
from wattledger.scratch import new_scratch_path
from wattledger.sources.storage import HadoopStorage

BATCH_BYTES = 8 * 2**20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the columns declared in ``output_ddl``.

    ``func`` takes an array of texts, with nulls replaced by empty strings, and returns one
    sequence of values per output column.
    """
    rows = df.withColumn("text", empty_if_null("text"))
    output_schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field, values in zip(arrow_fields, func(batch["text"]), strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch.drop_columns("text")

    return map_batches(
        rows, process_batches, StructType([*rows.drop("text").schema, *output_schema])
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with batches limited to one row plus ``BATCH_BYTES`` of ``text``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_split_batches(batches)), schema)


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the library was imported from an archive, it was already submitted with the application.
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = new_scratch_path(spark, package_dir.name) + ".zip"
    fs, hadoop_path = HadoopStorage(spark).locate(zip_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(zip_path)
    _contexts_with_library.add(context)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(text_sizes, dtype=np.int64) // BATCH_BYTES
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts.tolist(), lengths.tolist())
