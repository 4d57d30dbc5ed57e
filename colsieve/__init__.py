"""Detect PII in string columns across many tables using Spark."""

import sys

from pyspark import cloudpickle

from colsieve.detectors.base import Combined, Detector, DropRepeats, RefuseLongTexts
from colsieve.detectors.names import NameDetector
from colsieve.detectors.patterns import PatternDetector
from colsieve.detectors.predefined import NATIONAL_RECOGNIZERS
from colsieve.detectors.recognizer import Recognizer
from colsieve.detectors.registry import Registry
from colsieve.detectors.rules import Rule, RuleSet
from colsieve.models.lexicon import lexicon_model
from colsieve.models.onnx import onnx_model
from colsieve.models.tagger import NameModel
from colsieve.operators.report import MODEL_BAND, PATTERN_BAND, Band
from colsieve.scan import (
    Scan,
    detect_values,
    read_values,
    save_report,
    scan_tables,
    scan_values,
)
from colsieve.sources.catalog import FolderCatalog, SessionCatalog
from colsieve.sources.stored import SnapshotTable

__all__ = [
    "MODEL_BAND",
    "NATIONAL_RECOGNIZERS",
    "PATTERN_BAND",
    "Band",
    "Combined",
    "Detector",
    "DropRepeats",
    "FolderCatalog",
    "NameDetector",
    "NameModel",
    "PatternDetector",
    "Recognizer",
    "RefuseLongTexts",
    "Registry",
    "Rule",
    "RuleSet",
    "Scan",
    "SessionCatalog",
    "SnapshotTable",
    "detect_values",
    "lexicon_model",
    "onnx_model",
    "read_values",
    "save_report",
    "scan_tables",
    "scan_values",
]

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
