"""Access to the tables and settings in a data directory, as used by the built-in jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from colsieve.detectors.base import DEFAULT_THRESHOLD, Combined
from colsieve.detectors.names import NameDetector
from colsieve.detectors.patterns import PatternDetector
from colsieve.detectors.registry import Registry
from colsieve.models.lexicon import lexicon_model
from colsieve.models.tagger import NameModel
from colsieve.operators.intervals import extract_labeled_spans
from colsieve.operators.reshape import get_values_to_scan
from colsieve.sources import parquet
from colsieve.sources.catalog import Catalog, FolderCatalog
from colsieve.sources.files import FileSystemClient
from colsieve.sources.schemas import SCHEMAS

CRM_TABLES = "retail.crm.*"
MEMBER_TABLE = "retail.crm.member_snapshots"

# For ``catalog_columns``: the filter for scannable columns, and the label for columns without PII.
IS_STRING_COLUMN = r"(data_type RLIKE r'(?i)\Astring\z')"
NON_SENSITIVE_LABEL = "NONE"

# The (catalog, schema) of each table in the directory. Unlisted tables go under ``OTHER_TABLES``.
OTHER_TABLES = ("folder", "other")
TABLES_BY_SCHEMA = {
    ("retail", "crm"): (
        "member_snapshots",
        "receipt_lines",
        "service_notes",
        "web_visits",
        "point_balances",
    ),
    ("testdata", "sf"): (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
        "events",
        "documents",
        "embeddings",
        "pages",
        "benchmark",
        "labels",
        "conversations",
    ),
}


class DataEstate:
    """A directory of ``<table>.parquet`` datasets: source tables, long-format extracts, settings.

    If ``catalog`` is given, the source tables to scan are read from it instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, catalog: Catalog | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._catalog = catalog

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table without repartitioning, applying its schema if one is registered."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def read_for_scan(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed so that a detector can use every core."""
        df = self.read(name)
        return (
            parquet.repartition_evenly(df)
            if parquet.is_coarse(self.spark, self.path(name))
            else df
        )

    def cell_values(self) -> DataFrame:
        """Return the non-null values of the long-format table, ready for scanning."""
        return self.read_for_scan("cell_values").where("string_value IS NOT NULL")

    def table_values(self, pattern: str) -> DataFrame:
        """Return the non-null values of the matching tables in long format, ready for scanning."""
        return get_values_to_scan(self.spark, self.catalog.tables(pattern))

    def marked_texts(self) -> DataFrame:
        """Return the ``text_id`` and ``body`` of the texts that were manually annotated for PII."""
        return (
            self.read_for_scan("labeled_texts").where("spans IS NOT NULL").drop("spans")
        )

    def marks(self) -> DataFrame:
        """Return the ground-truth annotations, one row per labeled span."""
        return extract_labeled_spans(self.read("labeled_texts"))

    @cached_property
    def catalog(self) -> Catalog:
        if self._catalog is not None:
            return self._catalog
        files = (
            name.rpartition(".")
            for name in FileSystemClient(self.spark).children(self.data_dir)
        )
        tables = {name for name, _, extension in files if extension == "parquet"}
        layout = TABLES_BY_SCHEMA | {
            OTHER_TABLES: tables.difference(SCHEMAS, *TABLES_BY_SCHEMA.values())
        }
        return FolderCatalog(self.spark, self.data_dir, layout)

    @cached_property
    def registry(self) -> Registry:
        return Registry(self.read("recognizers"))

    def patterns(self) -> PatternDetector:
        """Build a pattern detector from the registry's active recognizers."""
        return self.registry.detector()

    def names(self, model: NameModel | None = None, **options) -> NameDetector:
        """Build a name detector from ``model``, defaulting to the directory's lexicon."""
        return NameDetector(
            model or lexicon_model(self.read("tagger_lexicon")), **options
        )

    def patterns_and_names(self, model: NameModel | None = None) -> Combined:
        """Combine the name and pattern detectors, using the same score threshold for both."""
        return Combined(self.names(model, threshold=DEFAULT_THRESHOLD), self.patterns())
