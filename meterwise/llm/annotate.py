"""Add columns computed from text, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def annotate(rows: DataFrame, inputs: Sequence[str | Column], fields: str,
             compute: Callable[..., list[pa.Array]], keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with the new columns that ``fields`` declares (as DDL).

    ``compute`` takes an Arrow array for each of ``inputs`` and returns one for
    each new column.  The columns in ``keep`` (all, if None) pass through; those
    named like a new column are replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    keep = [c for c in (rows.columns if keep is None else keep) if c.lower() not in taken]
    extra = [x for x in inputs if not (isinstance(x, str) and x in keep)]
    places = [keep.index(x) if isinstance(x, str) and x in keep
              else len(keep) + next(i for i, y in enumerate(extra) if y is x) for x in inputs]
    sent = rows.select(*[F.col(f"`{c}`") for c in keep],
                       *[(F.col(f"`{x}`") if isinstance(x, str) else x).alias(f"input {i}") for i, x in enumerate(extra)])
    out = StructType([*sent.schema.fields[: len(keep)], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            yield pa.RecordBatch.from_arrays([*columns[: len(keep)], *compute(*[columns[i] for i in places])], names=out.names)

    return sent.mapInArrow(run, out)
