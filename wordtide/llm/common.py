"""Small helpers shared by the text-preparation operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from wordtide.session import scratch_path


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() only differs on non-ASCII letters and is much cheaper
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def row_key(doc_id: str, text: str) -> list[Column]:
    """Columns that tell input rows apart even where document ids repeat."""
    return [F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_text_hash")]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back, so later
    steps neither recompute it nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, label) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_array(values: list, kind: str) -> Column:
    """A constant array column; parsed once from text, so it stays one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


RARE = "array<struct<word:string,n:int>>"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
         "binary": pa.binary(), RARE: pa.list_(pa.struct([("word", pa.string()), ("n", pa.int32())])),
         RUNS: pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))}


def map_texts(docs: DataFrame, text: str, make: Callable[[], Callable[[list], list[list]]],
              fields: dict[str, str], keep_text: bool = True) -> DataFrame:
    """Add columns that Python computes from a text column, in Arrow batches.

    ``make`` runs once per task and returns a function from a list of texts to
    one list of values per new column. ``fields`` names the new columns with
    their types; input columns of those names are replaced, all others stay."""
    kept = [c for c in docs.columns if c not in fields and (keep_text or c != text)]
    added = [StructField(name, _parse_datatype_string(kind)) for name, kind in fields.items()]
    schema = StructType([docs.schema[c] for c in kept] + added)
    kinds = [ARROW[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            new = compute(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(v, kind) for v, kind in zip(new, kinds)],
                names=[*kept, *fields])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


class Memo(dict):
    """Remembers a function's results; starts afresh when it holds too many. Keys over
    ``longest`` are not remembered, so text without spaces can't fill the memory."""

    def __init__(self, function: Callable, limit: int = 500_000, longest: int | None = None):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        if self.longest and len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
