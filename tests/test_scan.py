"""Tests for selecting, sampling and scanning tables. All email addresses are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from colsieve import (
    MODEL_BAND,
    PATTERN_BAND,
    FolderCatalog,
    PatternDetector,
    Recognizer,
    SessionCatalog,
    SnapshotTable,
    detect_values,
    read_values,
    scan_tables,
    scan_values,
)
from colsieve.cli import main
from colsieve.jobs import discover_jobs
from colsieve.operators.reshape import melt_nested
from colsieve.operators.sampling import sample_table
from colsieve.sources.catalog import Table
from tests.brute_force.data import md5
from tests.helpers import assert_rows_equal, make_long_df, get_physical_plan

EMAIL = "kim@post.example"
EMAIL_DETECTOR = PatternDetector(
    [Recognizer("email", "EMAIL_ADDRESS", regex=r"\w+@\w+")]
)
TABLES = ["dev.crm.people", "prod.crm.people", "prod.crm.places", "prod.crm_eu.people"]


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    catalog_dir = tmp_path_factory.mktemp("catalog")
    data = pa.table({"id": range(5), "note": [EMAIL, "Moss", "", None, "Moss Moss"]})
    for name, table in [
        *((name, data) for name in TABLES),
        ("prod.crm.ids", data.select(["id"])),
    ]:
        path = catalog_dir / f"{name.replace('.', '/')}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path)
    return str(catalog_dir)


def get_scanned_tables(scan) -> list[str]:
    return sorted(".".join(finding[:3]) for finding in scan.report().collect())


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("*.*.*", TABLES),
        ("prod.crm.*", ["prod.crm.people", "prod.crm.places"]),
        ("p*.crm*.*eo*e", ["prod.crm.people", "prod.crm_eu.people"]),
        ("PROD.*.*", []),
        ("prod.crm.ids", []),
    ],
)
def test_pattern_selects_tables_with_string_columns(
    spark, root, caplog, pattern, expected
):
    assert (
        get_scanned_tables(
            scan_tables(FolderCatalog(spark, root), pattern, EMAIL_DETECTOR)
        )
        == expected
    )
    assert ("nothing is scanned" in caplog.text) == (not expected)


@pytest.mark.parametrize(
    "pattern, size", [("prod.*", 1), ("prod..people", 1), ("*.*.*", 0)]
)
def test_invalid_parameters_are_rejected(spark, root, pattern, size):
    with pytest.raises(ValueError):
        scan_tables(FolderCatalog(spark, root), pattern, EMAIL_DETECTOR, size)


@pytest.mark.parametrize(
    "size, repeatable", [(None, True), (5, False), (100_000, True)]
)
def test_batched_scan_produces_single_report(spark, root, size, repeatable):
    catalog = FolderCatalog(spark, root)
    scan = scan_tables(
        catalog, "*.*.*", EMAIL_DETECTOR, size, repeatable=repeatable, tables_per_plan=3
    )
    expected = [
        (*name.split("."), "note", "EMAIL_ADDRESS", 1, 4, 0.25, 1.0) for name in TABLES
    ]
    assert scan.report().collect() == sorted(expected, key=lambda finding: finding[2])


def test_read_values_and_detect_values_expose_intermediate_results(spark, root):
    values_df = read_values(FolderCatalog(spark, root), "dev.*.*", sample_size=5)
    assert_rows_equal(
        values_df.select("string_value"), zip([EMAIL, "Moss", "", None, "Moss Moss"])
    )
    expected = ("dev", "crm", "people", "note", EMAIL, "EMAIL_ADDRESS", 1.0)
    assert_rows_equal(detect_values(values_df, EMAIL_DETECTOR), [expected])


def test_session_catalog_scan_saves_report_as_table(spark, tmp_path):
    spark.sql("CREATE DATABASE shop")
    spark.sql("CREATE TABLE shop.people (id int, mail varchar(40)) USING parquet")
    for expected_count in (1, 2):
        spark.sql(f"INSERT INTO shop.people VALUES (1, '{EMAIL}'), (NULL, 'none')")
        scan = scan_tables(SessionCatalog(spark), "*.sh*.*", EMAIL_DETECTOR)
        scan.save(str(tmp_path), "default.risks")
        saved_df = spark.table("default.risks").select(
            "table_name", "value_count", "score"
        )
        assert_rows_equal(saved_df, [("people", expected_count, 0.5)])


@pytest.mark.parametrize("coarse", [True, False])
@pytest.mark.parametrize("kind, key_of", [("int", int), ("string", "it's {}".format)])
def test_sample_selects_smallest_hashes_regardless_of_row_order(
    spark, coarse, kind, key_of
):
    rows = [
        (None, "no key"),
        *((key_of(n % 350), f"text {n % 350}") for n in range(400)),
    ]
    expected = [rows[0], *sorted(rows[1:], key=lambda row: md5(row[0]))][:20]
    df = spark.createDataFrame(rows[::-1], f"id {kind}, text string")
    assert_rows_equal(sample_table(Table("c", "s", "t", df, coarse), 20).rows, expected)
    tenant_first_table = Table("c", "s", "t", df.selectExpr("0 AS tenant", "*"), coarse)
    assert_rows_equal(
        sample_table(tenant_first_table, 20, key_column="id").rows.drop("tenant"),
        expected,
    )


def test_sample_counts_duplicate_rows_with_numeric_key_separately(spark):
    df = spark.range(300).selectExpr("id % 3 AS id", "string(id % 3) AS text")
    min_hash_key = min(range(3), key=md5)
    assert_rows_equal(
        sample_table(Table("c", "s", "t", df), 20).rows,
        [(min_hash_key, str(min_hash_key))] * 20,
    )


@pytest.mark.parametrize("first", ["id % 3", "string(id % 3)", "int(NULL)"])
def test_non_key_first_column_does_not_bias_sample(spark, tmp_path, first):
    email_expr = "IF(id % 10 = 0, NULL, concat('user', id, '@post')) AS email"
    spark.range(20_000).selectExpr(f"{first} AS tenant", email_expr).write.parquet(
        f"{tmp_path}/c/s/t"
    )
    catalog = FolderCatalog(spark, str(tmp_path))
    [finding] = scan_tables(catalog, "*.*.*", EMAIL_DETECTOR).report().collect()
    assert 80 <= finding.scanned_values <= 97 and finding.score == 1.0
    samples = [
        sample_table(catalog.table("c.s.t"), 50, seed=seed).rows.collect()
        for seed in (1, 1, 99)
    ]
    assert {*samples[0]} == {*samples[1]} != {*samples[2]}


def test_unreadable_tables_are_reported_without_failing_scan(spark, tmp_path, caplog):
    schema_dir = tmp_path / "lake/c/s"
    for name in ("empty", "torn", "good"):
        (schema_dir / name).mkdir(parents=True)
    for name in ("torn", "good"):
        pq.write_table(
            pa.table({"id": [1], "mail": [EMAIL]}), schema_dir / name / "0.parquet"
        )
    (schema_dir / "torn/1.parquet").write_text("deliberately not Parquet")
    scan = scan_tables(
        FolderCatalog(spark, f"{tmp_path}/lake"), "*.*.*", EMAIL_DETECTOR
    )
    assert [row.table_name for row in scan.save(f"{tmp_path}/out").collect()] == [
        "good"
    ]
    unreadable = SnapshotTable(spark, f"{tmp_path}/out/unreadable").read().collect()
    assert {row.table_name for row in unreadable if row.reason} == {"empty", "torn"}
    assert (
        "c.s.empty is not scanned" in caplog.text
        and "c.s.torn is not scanned" in caplog.text
    )


def test_table_with_missing_location_is_reported_as_unreadable(spark, tmp_path):
    spark.sql("CREATE DATABASE lost")
    spark.sql(
        f"CREATE TABLE lost.people (mail string) USING parquet LOCATION '{tmp_path}/gone'"
    )
    [table] = (
        scan_tables(SessionCatalog(spark), "*.lost.*", EMAIL_DETECTOR)
        .unreadable()
        .collect()
    )
    assert table.reason.endswith("gone does not exist")


def test_catalog_scan_reports_status_for_every_selected_table(spark, small, tmp_path):
    tables = {
        "found": {"mail": [EMAIL]},
        "clean": {"note": ["hello"]},
        "no_strings": {"id": [1]},
    }
    (tmp_path / "c/s/unreadable").mkdir(parents=True)
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"c/s/{name}.parquet")
    catalog = FolderCatalog(spark, str(tmp_path))
    discover_jobs()["own_catalog_scan"](
        spark, small.folder, catalog=catalog, table_name="everything"
    )
    saved_df = spark.table("everything").select("table_name", "status")
    assert_rows_equal(saved_df, [(name, name) for name in (*tables, "unreadable")])


@pytest.mark.parametrize(
    "name",
    [
        "custom_rule_scan",
        "detector_error_counts",
        "most_tagged_names",
        "flagged_row_preview",
    ],
)
def test_jobs_distinguish_same_named_tables_across_schemas(spark, root, awkward, name):
    job = discover_jobs()[name]
    catalog = FolderCatalog(spark, root)
    rows = job(spark, awkward.folder, catalog=catalog, tables="prod.*.people").collect()
    single_table_rows = job(
        spark, awkward.folder, catalog=catalog, tables="prod.crm.people"
    ).collect()
    assert single_table_rows
    assert_rows_equal(
        rows,
        [
            ("prod", schema, *row)
            for schema in ("crm", "crm_eu")
            for row in single_table_rows
        ],
    )


def test_inspection_jobs_accept_any_table_and_column(spark, root, awkward):
    def run_job(name: str, **options):
        return discover_jobs()[name](
            spark, awkward.folder, catalog=FolderCatalog(spark, root), **options
        )

    values = [EMAIL, "Moss", "", None, "Moss Moss"]
    assert_rows_equal(
        run_job("distinct_brands", table=TABLES[0], column="note"), zip(values)
    )
    flagged_df = run_job("flagged_column_values", tables=TABLES[0], column="note")
    assert_rows_equal(flagged_df.select("string_value"), zip(values))
    for name in ("snapshot_preview", "flagged_row_preview"):
        assert_rows_equal(run_job(name, table=TABLES[0], rows=2), enumerate(values[:2]))


def test_additional_table_in_data_dir_is_scanned(spark, awkward, tmp_path):
    pq.write_table(awkward.table("recognizers"), tmp_path / "recognizers.parquet")
    pq.write_table(pa.table({"mail": [EMAIL]}), tmp_path / "leads.parquet")
    report_df = discover_jobs()["pattern_scan_report"](
        spark, str(tmp_path), tables="*.*.*"
    )
    assert {row[:4] for row in report_df.collect()} == {
        ("folder", "other", "leads", "mail")
    }


def test_large_table_sample_pushes_down_key_filter(spark, tmp_path):
    spark.range(1_000).selectExpr("id", "string(id) AS text").write.parquet(
        f"{tmp_path}/t"
    )
    table = Table("c", "s", "t", spark.read.parquet(f"{tmp_path}/t"))
    assert f"EqualNullSafe(id,{min(range(1_000), key=md5)})" in get_physical_plan(
        sample_table(table, 2).rows
    )


def test_melt_nested_extracts_strings_at_any_depth(spark):
    df = spark.sql("""SELECT 'top' AS plain, map('key', array('x', NULL, 'x')) AS tags,
        array(struct(array('y') AS `a b`, 1 AS n), NULL) AS people""")
    melted_df = melt_nested(Table("c", "s", "t", df)).select(
        "column_name", "string_value"
    )
    assert_rows_equal(
        melted_df, [("tags{}[]", "x"), ("tags{}[]", "x"), ("people[].a b[]", "y")]
    )


def test_column_name_match_counts_for_every_non_null_value(spark):
    report_df = scan_values(
        make_long_df(spark, ["", "x", None], column="to@home"), EMAIL_DETECTOR
    ).report()
    assert_rows_equal(report_df.select("value_count", "scanned_values"), [(2, 2)])


def test_score_band_bounds_are_exclusive(spark):
    findings = [(0.1, 1.0), (0.11, 0.5), (0.11, 0.51), (0.8, 1.0), (0.85, 1.0)]
    report_df = spark.createDataFrame(findings, "score double, max_score float")
    in_band = report_df.select(PATTERN_BAND.holds(), MODEL_BAND.holds()).collect()
    assert in_band == [
        (False, False),
        (False, False),
        (True, True),
        (False, True),
        (False, False),
    ]


def test_cli_scans_and_saves_report(spark, root, awkward, tmp_path, capsys):
    lexicon_path = f"{awkward.folder}/tagger_lexicon.parquet"
    scan_args = f"--remove email --deny SHOP=kim --lexicon {lexicon_path} --drop-repeats --all-rows"
    output_args = f"--flagged --output-dir {tmp_path} --save-as default.from_shell"
    main(f"scan dev.*.* --root {root} {scan_args} {output_args}".split())
    saved_df = spark.table("default.from_shell").select("entity_type", "value_count")
    assert_rows_equal(saved_df, [("SHOP", 1), ("LOCATION", 1)])
    stdout = capsys.readouterr().out
    assert "SHOP" in stdout and "LOCATION" not in stdout


@pytest.mark.parametrize(
    "command",
    [
        "scan prod.*",
        "run snapshot_preview . --set rowz=1",
        "run pretrained_model_scan .",
    ],
)
def test_cli_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        main(command.split())


def test_cli_lists_active_recognizers(spark, capsys):
    main("recognizers --remove iban --deny SHOP=Moss".split())
    stdout = capsys.readouterr().out
    assert "payment_card" in stdout and "denied_SHOP" in stdout and "iban" not in stdout


def test_cli_lists_and_runs_jobs(spark, awkward, tmp_path, capsys):
    main(["jobs"])
    assert "snapshot_preview(catalog, table, rows)" in capsys.readouterr().out
    main(
        f"run snapshot_preview {awkward.folder} --set rows=3 --write {tmp_path}/out".split()
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
