"""Column expression helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.llm.ragged import iter_batch_slices

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a size.

    With Spark's 64 MB default, each task holds several batches off-heap, where they are neither
    tracked nor spilled. A text larger than the batch size is still sent in one piece.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to batches of texts in an Arrow UDF. It must return one value per text."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)
            )

    return map_texts_udf(sanitize_text(text))


def struct_of(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct into top-level columns, overwriting any with the same names.

    ``explode_outer`` stops the optimizer from inlining the struct expression into downstream
    filters and projections.
    """
    temp_name = f"_{uuid4().hex}"
    struct_df = df.withColumn(temp_name, F.explode_outer(F.array(struct_col)))
    field_cols = {
        field: F.col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(field_cols).drop(temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as its running sum or maximum.

    Uses the Hillis-Steele algorithm, which doubles the stride on each pass. Appending to an
    accumulator instead would copy it once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(F.get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)
