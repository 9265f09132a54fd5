"""Steps that several operators share: stored intermediate tables and per-text functions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from trailhead.session import job_folder


#: Texts go to Python in batches of about this many bytes.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Bound the size of batches by bytes, so that long texts do not fill a task's memory.

    The setting holds for the session from here on; a value that was set before is kept.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    it was running, and nothing upstream is computed twice.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_function(per_text: Callable[[str | None], tuple], **fields: pa.DataType):
    """A column function that turns each text into a struct of ``fields``.

    ``per_text`` gets one text (or None) and returns the values in order.
    """
    kind = pa.struct(list(fields.items()))

    def batch(texts: pa.Array) -> pa.Array:
        rows = [per_text(t.as_py()) for t in texts]
        columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, fields.values(), strict=True)],
                                          fields=list(kind))

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(batch, from_arrow_type(kind))
