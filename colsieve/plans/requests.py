"""User-requested scans, each with its own tables, sample size, entity types and threshold."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import DEFAULT_LANGUAGE, DEFAULT_THRESHOLD
from colsieve.detectors.patterns import PatternDetector
from colsieve.estate import DataEstate
from colsieve.failures import FailureReportingDetector, quarantine_failures
from colsieve.functions import sql
from colsieve.functions.table_pattern import TablePattern
from colsieve.functions.text import context_text
from colsieve.keys import COLUMN_KEY, TABLE_KEY
from colsieve.limits import MAX_REQUESTS
from colsieve.models.tagger import NameModel
from colsieve.operators.report import (
    REPORT_COLUMNS,
    merge_scan_stats,
    build_findings_report,
    tally,
)
from colsieve.operators.reshape import filter_without_pushdown
from colsieve.operators.sampling import in_row_sample_sql, with_sample_cutoffs
from colsieve.sources.schemas import SCHEMAS
from colsieve.sources.settings import read_settings, create_settings_table
from colsieve.sources.shared import get_job_dir
from colsieve.sources.stored import SnapshotTable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanRequest:
    """Unvalidated, user-supplied scan parameters. ``None`` means use the default."""

    request_id: int
    from_tables: str | None
    sample_size: int | None = None
    lang: str | None = None
    entities: Sequence[str | None] | None = None
    score_threshold: float | None = None

    @property
    def threshold(self) -> float:
        return (
            DEFAULT_THRESHOLD if self.score_threshold is None else self.score_threshold
        )

    @property
    def problem(self) -> str | None:
        """The first validation error code, or ``None`` if the parameters are valid."""
        if not TablePattern.is_well_formed(self.from_tables):
            return "bad_pattern"
        if self.sample_size is not None and self.sample_size < 1:
            return "bad_sample_size"
        if not 0 <= self.threshold <= 1:
            return "bad_threshold"
        if self.lang not in (None, DEFAULT_LANGUAGE):
            return "unsupported_language"
        return None

    def selects_table(self) -> str:
        """Return a SQL predicate matching rows from this request's tables."""
        if not TablePattern.is_well_formed(self.from_tables):
            return "false"
        return TablePattern.parse(self.from_tables).condition()

    def selects_cell(self) -> str:
        """Return a SQL predicate matching cells in this request's sample."""
        sample_predicates = (
            [] if self.sample_size is None else [in_row_sample_sql(self.sample_size)]
        )
        return sql.all_of([self.selects_table(), *sample_predicates])

    def wants(self, entity_type: str) -> bool:
        return not self.entities or entity_type in self.entities


def table_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's wildcard pattern to the matching catalog tables.

    Returns one row per request and table, with the table's column count. A malformed pattern
    matches no tables.
    """
    estate = DataEstate(spark, data_dir)
    return _resolve_selected_tables(estate, _read_requests(estate))


def scan_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's parameters against the catalog before any data is read.

    ``status`` is the request's first validation error, 'no_tables' if its pattern matches nothing,
    or 'ok'.
    """
    estate = DataEstate(spark, data_dir)
    requests = _read_requests(estate)
    table_counts_df = (
        _resolve_selected_tables(estate, requests).groupBy("request_id").count()
    )
    return (
        _validate_requests(estate, requests)
        .join(table_counts_df, "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(problem, IF(count IS NULL, 'no_tables', 'ok')) AS status",
            "coalesce(count, 0) AS table_count",
        )
    )


def requested_scans(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table_name: str | None = "colsieve_requested_scans",
) -> DataFrame:
    """Run all valid requests and save a report for each. Invalid ones are written to ``rejected``.

    All requests share one pass over the cells, but each report equals a standalone scan with that
    request's sample, entity types and threshold. The output is partitioned by ``request_id``.
    """
    estate = DataEstate(spark, data_dir)
    job_dir = get_job_dir(spark, "requests", output_dir)
    requests = _read_requests(estate)
    for request in requests:
        if request.problem:
            _log.warning(
                "request %s is not run: %s", request.request_id, request.problem
            )
    rejected_df = _validate_requests(estate, requests).where("problem IS NOT NULL")
    SnapshotTable(spark, f"{job_dir}/rejected").replace(rejected_df)

    valid_requests = [request for request in requests if not request.problem]
    cells_df = estate.cell_values().where(
        sql.any_of(request.selects_table() for request in valid_requests)
    )
    sampled_requests = [
        request for request in valid_requests if request.sample_size is not None
    ]
    if sampled_requests:
        sample_sizes = sorted({request.sample_size for request in sampled_requests})
        population_df = estate.read("cell_values").where(
            sql.any_of(r.selects_table() for r in sampled_requests)
        )
        cells_df = with_sample_cutoffs(cells_df, sample_sizes, population_df)
    detector = estate.registry.detector(
        min((request.threshold for request in valid_requests), default=1)
    )
    reports_df = _scan_for_requests(cells_df, valid_requests, detector)
    reports_table = SnapshotTable(spark, f"{job_dir}/reports")
    return reports_table.replace(
        reports_df, partition_by=["request_id"], table_name=table_name
    )


def entity_request_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return span and note counts for each request's entity types that the name model supports.

    Unsupported types are skipped, and a request with no types gets all supported ones.
    ``entity_no`` preserves the requested order.
    """
    estate = DataEstate(spark, data_dir)
    detector = estate.names(model)
    spans_df = detector.extract(estate.read_for_scan("service_notes"), F.col("body"))
    spans_by_note = spans_df.groupBy("entity_type", "note_id", "error")
    span_counts_df = spans_by_note.agg(F.expr("count(DISTINCT start_pos) AS spans"))
    entity_counts_df = (
        quarantine_failures(span_counts_df, ["note_id"], output_dir)
        .groupBy("entity_type")
        .agg(F.expr("sum(spans) AS span_count"), F.expr("count(*) AS note_count"))
    )
    return (
        estate.read("scan_requests")
        .where(f"lang IS NULL OR lang = '{DEFAULT_LANGUAGE}'")
        .select(
            "request_id",
            F.posexplode(detector.served("entities")).alias("at", "entity_type"),
        )
        .join(entity_counts_df, "entity_type", "left")
        .selectExpr(
            "request_id",
            "at + 1 AS entity_no",
            "entity_type",
            "span_count",
            "note_count",
        )
        .fillna(0)
    )


def _scan_for_requests(
    cells_df: DataFrame, requests: Sequence[ScanRequest], detector: PatternDetector
) -> DataFrame:
    """Scan each cell once, for the union of entity types in the requests that select it.

    Results are aggregated by request set and score before being exploded by request. Each
    request's entity type filter and score threshold are applied afterwards.
    """
    requests_by_type = {
        entity_type: [request for request in requests if request.wants(entity_type)]
        for entity_type in detector.entity_types
    }
    entity_type_cases = [
        (
            sql.any_of(
                f"array_contains(requests, {r.request_id}L)" for r in type_requests
            ),
            sql.string(entity_type),
        )
        for entity_type, type_requests in requests_by_type.items()
    ]
    cells_df = cells_df.withColumn(
        "requests", _matching_request_ids(requests, ScanRequest.selects_cell)
    )
    cells_df = filter_without_pushdown(cells_df, "size(requests) > 0")
    cells_df = cells_df.withColumn(
        "wanted", F.expr(sql.matching_elements(entity_type_cases, "string"))
    )
    scanned_df = FailureReportingDetector(detector).detect(
        cells_df, context_text(), wanted="wanted"
    )
    shared_stats_df = tally(
        scanned_df, [*COLUMN_KEY, "requests"], by=["entity_type", "score"]
    )
    request_predicate = sql.any_of(
        f"""(entity_type = {sql.string(entity_type)} AND request_id = {request.request_id}
            AND score >= {sql.float32(request.threshold)})"""
        for entity_type, type_requests in requests_by_type.items()
        for request in type_requests
    )
    request_stats_df = shared_stats_df.withColumn(
        "request_id", F.explode_outer("requests")
    )
    request_stats_df = request_stats_df.withColumn(
        "entity_type", F.expr(f"IF({request_predicate}, entity_type, NULL)")
    )
    group_keys = ["request_id", *COLUMN_KEY]
    reports_df = build_findings_report(
        merge_scan_stats(request_stats_df, group_keys), group_keys
    ).where("entity_type IS NOT NULL")
    return reports_df.select("request_id", *REPORT_COLUMNS)


def _read_requests(estate: DataEstate) -> list[ScanRequest]:
    rows = read_settings(estate.read("scan_requests"), MAX_REQUESTS)
    return [ScanRequest(**row.asDict()) for row in rows]


def _matching_request_ids(
    requests: Sequence[ScanRequest], build_predicate: Callable[[ScanRequest], str]
) -> Column:
    cases = (
        (build_predicate(request), f"{request.request_id}L") for request in requests
    )
    return F.expr(sql.matching_elements(cases, "bigint"))


def _resolve_selected_tables(
    estate: DataEstate, requests: Sequence[ScanRequest]
) -> DataFrame:
    tables_df = estate.read("catalog_columns").groupBy(*TABLE_KEY).count()
    request_id_col = F.explode(
        _matching_request_ids(requests, ScanRequest.selects_table)
    ).alias("request_id")
    return tables_df.select(
        request_id_col, *TABLE_KEY, F.col("count").alias("column_count")
    )


def _validate_requests(
    estate: DataEstate, requests: Sequence[ScanRequest]
) -> DataFrame:
    rows = [asdict(request) | {"problem": request.problem} for request in requests]
    return create_settings_table(
        estate.spark, rows, f"{SCHEMAS['scan_requests']}, problem string"
    )
