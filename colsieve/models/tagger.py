"""Run an NER tagger over a text column with batching, per-worker caching and error isolation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.functions import sql
from colsieve.workers import cache_per_worker

# Start, exclusive end (both in code points), label and confidence.
Span = tuple[int, int, str, float]

# A tagger takes a batch of texts and returns each text's spans, ordered by position.
Tagger = Callable[[list[str]], Sequence[Sequence[Span]]]

SPAN_TYPE = """struct<start_pos: int, end_pos: int, span_text: string, ner_label: string,
    confidence: double, score: float>"""
SCORE_DECIMALS = 2

_BATCH_BYTES = 1 << 20
_broadcast_lock = Lock()


@dataclass(frozen=True)
class NameModel:
    """A named tagger factory.

    Only ``load`` is sent to the executors; each Python worker calls it once and reuses the tagger
    across tasks. A load error fails the job, because a broken model would otherwise report no
    entities in any column. Slow models set ``texts_per_task`` so that even a small sample is
    distributed across many workers.
    """

    name: str
    load: Callable[[], Tagger]
    texts_per_task: int | None = None
    _shipped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def tag(self, df: DataFrame, text_col: Column) -> DataFrame:
        """Add each text's raw ``spans`` and the ``error`` raised while tagging it, if any.

        A span's ``score`` is its ``confidence`` rounded to two decimals.
        """
        get_tagger = self._in_workers(df.sparkSession)

        @F.arrow_udf(f"struct<spans: array<{SPAN_TYPE}>, error: string>")
        def tag_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tagger = get_tagger()
            for batch in batches:
                encoded = batch.dictionary_encode()
                text_batches = _iter_text_batches(encoded.dictionary)
                results = [
                    _tag_with_error_isolation(tagger, texts) for texts in text_batches
                ]
                yield pa.concat_arrays(results).take(encoded.indices)

        # Marked non-deterministic only to stop the optimizer from duplicating the UDF in a filter.
        result_col = tag_names.asNondeterministic()(F.make_valid_utf8(text_col))
        return df.withColumn("_outcome", result_col).selectExpr(
            "* EXCEPT (_outcome)",
            f"coalesce(_outcome.spans, {sql.empty(SPAN_TYPE)}) AS spans",
            "_outcome.error AS error",
        )

    def _in_workers(self, spark: SparkSession) -> Callable[[], Tagger]:
        """Return a loader broadcast once per application, so queries share each worker's tagger."""
        app_id = spark.sparkContext.applicationId
        with _broadcast_lock:
            if app_id not in self._shipped:
                self._shipped[app_id] = cache_per_worker(spark, self.load)
            return self._shipped[app_id]


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Batch whole texts by total byte size to bound the tagger's memory use."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return (texts[start:end].to_pylist() for start, end in pairwise(boundaries))


def _tag_with_error_isolation(tagger: Tagger, texts: list[str]) -> pa.StructArray:
    """Tag a batch, recursively bisecting it on failure to isolate the failing texts.

    Only the exception type is recorded, since the message might contain the input value.
    """
    try:
        return _to_arrow(texts, tagger(texts) if texts else [])
    except Exception as error:
        if len(texts) == 1:
            return _to_arrow(texts, [[]], type(error).__name__)
    middle = len(texts) // 2
    return pa.concat_arrays(
        [
            _tag_with_error_isolation(tagger, texts[:middle]),
            _tag_with_error_isolation(tagger, texts[middle:]),
        ]
    )


def _to_arrow(
    texts: list[str], spans_per_text: Sequence[Sequence[Span]], error: str | None = None
) -> pa.StructArray:
    rows = [
        (start, end, text[start:end], label, confidence)
        for text, spans in zip(texts, spans_per_text, strict=True)
        for start, end, label, confidence in spans
    ]
    types = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.float64())
    columns = list(map(pa.array, zip(*rows) if rows else [()] * len(types), types))
    # Python rounds the exact binary value (2.675 -> 2.67); Spark rounds its decimal string (2.68).
    confidences = columns[-1].dictionary_encode()
    scores = [
        round(value, SCORE_DECIMALS) for value in confidences.dictionary.to_pylist()
    ]
    spans = pa.StructArray.from_arrays(
        [*columns, pa.array(scores, pa.float32()).take(confidences.indices)],
        ["start_pos", "end_pos", "span_text", "ner_label", "confidence", "score"],
    )
    offsets = pa.array(accumulate(map(len, spans_per_text), initial=0), pa.int32())
    errors = pa.repeat(pa.scalar(error, pa.string()), len(texts))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, spans), errors], ["spans", "error"]
    )
