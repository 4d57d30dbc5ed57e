"""Tests that texts reach Python UDFs untruncated, in Arrow batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from colsieve.llm.columns import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_batch_exceeds_limit_by_at_most_one_text_without_truncation(spark):
    @F.arrow_udf("own long, batch long")
    def measure_sizes(texts: pa.Array) -> pa.Array:
        lengths = pc.binary_length(texts).cast("int64")
        return pa.StructArray.from_arrays(
            [lengths, pa.repeat(pc.sum(lengths), len(lengths))], ["own", "batch"]
        )

    session = spark.newSession()
    max_length = 2 * ARROW_BATCH_BYTES
    limit_arrow_batch_size(session)
    text = F.expr(f"repeat('a', IF(id = 7, {max_length}, 50000))")
    rows = (
        session.range(400, numPartitions=1)
        .select(measure_sizes(text).alias("sizes"))
        .collect()
    )
    assert [row.sizes.own for row in rows] == [
        max_length if n == 7 else 50_000 for n in range(400)
    ]
    assert max(row.sizes.batch for row in rows) <= ARROW_BATCH_BYTES + max_length


def test_explicitly_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_CONFIG_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_CONFIG_KEY) == "32m"
