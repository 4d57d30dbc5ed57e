"""The interface that scans use, and detectors that are made of other detectors."""

from __future__ import annotations

import struct
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.functions import sql

DETECTION_TYPE = "struct<entity_type: string, score: float>"
DEFAULT_THRESHOLD = 0.1
DEFAULT_LANGUAGE = "en"
HAS_DUPLICATE_TYPES = "size(array_distinct(hits.entity_type)) < size(hits)"


def as_float32(value: float) -> float:
    """Scores are 32-bit floats, so thresholds are compared at that precision too."""
    return struct.unpack("f", struct.pack("f", value))[0]


def best_hit_per_type(hits: str) -> Column:
    """Of a column of hits sorted by type and score, the last one of each type."""
    last = f"filter({hits}, (h, i) -> NOT get({hits}, i + 1).entity_type <=> h.entity_type)"
    return F.expr(f"IF(size({hits}) > 1, {last}, {hits})")


class Detector(ABC):
    """Finds entity types in a text. It adds columns to a frame and never adds or removes rows.

    A text the detector fails on has no hits and a reason in the column ``error``; the job goes on.
    A null text has no hits and no error.
    """

    can_fail = True

    @property
    def texts_per_task(self) -> int:
        """How many texts it takes to make a task worth starting."""
        return 20_000

    @abstractmethod
    def find(self, frame: DataFrame, text: Column) -> DataFrame:
        """Add ``error`` and ``hits``: type and score of every hit, sorted, repeats included."""

    def detect(self, frame: DataFrame, text: Column) -> DataFrame:
        """Add ``error`` and ``detections``: each type found with its best score, sorted by type."""
        return (
            self.find(frame, text)
            .withColumn("detections", best_hit_per_type("hits"))
            .drop("hits")
        )


class Combined(Detector):
    """Several detectors that read the same text independently. If one fails on it, all do."""

    def __init__(self, *detectors: Detector):
        self._detectors = detectors

    @property
    def texts_per_task(self) -> int:
        return min(detector.texts_per_task for detector in self._detectors)

    def find(self, frame: DataFrame, text: Column) -> DataFrame:
        return self._pool(
            frame, text, [detector.find for detector in self._detectors], "hits"
        )

    def detect(self, frame: DataFrame, text: Column) -> DataFrame:
        steps = [detector.detect for detector in self._detectors]
        pooled = self._pool(frame, text, steps, "detections")
        return pooled.withColumn("detections", best_hit_per_type("detections"))

    @staticmethod
    def _pool(frame: DataFrame, text: Column, steps: list, result: str) -> DataFrame:
        parts = [f"_part{len(frame.columns)}_{number}" for number in range(len(steps))]
        errors = [f"{part}_error" for part in parts]
        for step, part, error in zip(steps, parts, errors):
            frame = step(frame, text).withColumnsRenamed({result: part, "error": error})
        error = f"coalesce({', '.join(errors)})"
        pooled = f"sort_array({sql.concat(parts, DETECTION_TYPE)})"
        return frame.selectExpr(
            f"* EXCEPT ({', '.join(parts + errors)})",
            f"IF({error} IS NULL, {pooled}, {sql.empty(DETECTION_TYPE)}) AS {result}",
            f"{error} AS error",
        )


@dataclass(frozen=True)
class _DetectorWrapper(Detector):
    """A rule on top of another detector."""

    detector: Detector

    @property
    def texts_per_task(self) -> int:
        return self.detector.texts_per_task


class DropRepeats(_DetectorWrapper):
    """A stricter policy: a text in which any one type hits twice loses all its detections."""

    def find(self, frame: DataFrame, text: Column) -> DataFrame:
        kept = F.expr(f"IF({HAS_DUPLICATE_TYPES}, {sql.empty(DETECTION_TYPE)}, hits)")
        return self.detector.find(frame, text).withColumn("hits", kept)


@dataclass(frozen=True)
class RefuseLongTexts(_DetectorWrapper):
    """Fails on texts over ``max_length`` code points, rather than reading only a part of them."""

    max_length: int

    def find(self, frame: DataFrame, text: Column) -> DataFrame:
        return self._guard(self.detector.find, frame, text)

    def detect(self, frame: DataFrame, text: Column) -> DataFrame:
        return self._guard(self.detector.detect, frame, text)

    def _guard(self, step, frame: DataFrame, text: Column) -> DataFrame:
        too_long = F.length(text) > self.max_length
        reason = F.when(too_long, f"text is longer than {self.max_length} code points")
        scanned = step(frame, F.when(~too_long, text))
        return scanned.withColumn("error", F.coalesce(reason, "error"))
