"""Steps that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from keyscope.session import new_run_dir

TEXT = "text"


def named(column: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + column.replace("`", "``") + "`")


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = TEXT) -> DataFrame:
    """Two columns, the id under its own name and ``text``; a null text becomes empty.

    All other columns are left out, so they can have any name.
    """
    return df.select(named(id_col), F.coalesce(named(text_col).cast("string"), F.lit("")).alias(TEXT))


def map_texts(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterable], fields: str) -> DataFrame:
    """Run ``task`` over Arrow batches of :func:`texts`.

    It yields, for each batch of ids and texts it takes, the ids and one list
    or array per entry of ``fields`` (a DDL string).
    """
    id_field = rows.schema.fields[0]
    schema = StructType([StructField(id_field.name, id_field.dataType), *StructType.fromDDL(fields).fields])
    names, types = schema.names, [to_arrow_type(x.dataType) for x in schema.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, *columns in task(batches):
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *arrays], names)

    return rows.mapInArrow(run, schema)


def by_bytes(batches: Iterable[pa.RecordBatch], most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back.

    This cuts the lineage: later steps read files that outlive any executor.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(id_col: str, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: which fold a row is in."""
    return F.crc32(F.coalesce(named(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places of a bit table, packed into bytes, are set."""
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits (a power of two), packed into bytes, in which the last bits of every ``hash`` are set.

    Its size does not depend on how many hashes there are; it tells most others apart from them.
    """
    slot = F.col("hash").bitwiseAND(F.lit(bits - 1))
    words = hashes.select(slot.alias("slot")).groupBy(F.expr("shiftright(slot, 6)").alias("word"))
    table = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    packed = np.zeros(bits // 64, "<i8")
    packed[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return packed.view(np.uint8)
