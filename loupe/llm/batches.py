"""Running a Python function over the texts of a DataFrame in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word: code points other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where the texts of one column reach ``limit`` bytes; a longer text stands alone."""
    start = held = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def add_from_text(
    df: DataFrame, make: Callable[[], Callable[[pa.Array], list]], added: dict[str, tuple[str, pa.DataType]],
    text_col: str = "text", keep: list[str] | None = None, slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Adds the columns ``added`` (name: Spark type and Arrow type) computed from each row's text.

    ``make`` runs once per task and returns the function from a slice of texts
    to the values of each added column. ``keep`` lists the columns to carry
    over, by default all; one that has the name of an added column is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("string").alias("_text_in"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    fields += [f"`{name}` {kind}" for name, (kind, _) in added.items()]
    names, types = kept + list(added), [t for _, t in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, len(kept), slice_bytes):
                new = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(compute(part.column(len(kept))), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names)

    return source.mapInArrow(run, ", ".join(fields))
