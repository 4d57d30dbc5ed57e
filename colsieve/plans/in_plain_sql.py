"""Reference DuckDB SQL for the main jobs, written against views named after the input tables.

No job runs these queries. They define the expected results without regard for performance, and the
tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

_TABLE = "table_catalog, table_schema, table_name"
_COLUMN = f"{_TABLE}, column_name"
_NAMED_VALUE = "table_name || ' ' || column_name || ': ' || string_value"

# Key column and string columns of each ``retail.crm`` table that has string columns.
_CRM = {
    "member_snapshots": (
        "snapshot_id",
        """full_name, email, phone, address, birth_date, id_document, bank_account, employer, tier,
        staff_comment""",
    ),
    "receipt_lines": (
        "line_id",
        """receipt_no, store_name, staff_name, brand_desc, category_code, item_desc, payment_ref,
        remark""",
    ),
    "service_notes": ("note_id", "channel, lang, subject, body"),
    "web_visits": ("visit_id", "client_ip, page_url, user_agent, form_json"),
}

_PASSES_CHECK = """CASE check_kind
    WHEN 'luhn' THEN list_sum(list_transform(list_reverse(digits),
        lambda digit, place: IF(place % 2 = 1, digit, 2 * digit % 10 + digit // 5))) % 10 = 0
    WHEN 'licence' THEN digits[-1] = (digits[-7] + digits[-5] + digits[-3]
        + 2 * (digits[-6] + digits[-4] + digits[-2])) % 10
    WHEN 'mod97' THEN regexp_full_match(hit, '[0-9A-Z]{4,}') AND 1 = list_reduce(
        list_transform(string_split(hit[5:] || hit[:4], ''),
            lambda symbol: ascii(symbol) - IF(symbol <= '9', 48, 55)),
        lambda rest, next: (rest * IF(next < 10, 10, 100) + next) % 97)
    ELSE check_kind IS NULL END"""


def _crm_values_sql(limit: int | str = "ALL") -> str:
    return " UNION ALL ".join(
        f"""SELECT 'retail' AS table_catalog, 'crm' AS table_schema, '{table}' AS table_name,
            column_name, string_value, {key} AS row_key
        FROM (FROM {table} ORDER BY md5({key}::varchar) LIMIT {limit})
        UNPIVOT INCLUDE NULLS (string_value FOR column_name IN ({columns}))"""
        for table, (key, columns) in _CRM.items()
    )


def _build_hits_ctes(rows: str, text: str, wanted: str = "true") -> str:
    """Build the ``scanned``, ``hits`` and ``best`` CTEs.

    ``scanned`` is the input rows with their ``text``, ``hits`` the valid matches in each text, and
    ``best`` the maximum score per text and entity type. Deny list hits only indicate that a term
    occurs, not how often.
    """
    return rf"""WITH
    scanned AS (SELECT *, {text} AS text FROM ({rows})),
    active AS (
        SELECT entity_type, score, IF(regex IS NULL, NULL, check_kind) AS check_kind,
            coalesce(regex, '(?:^|\W)(?:' || list_aggregate(
                [regexp_escape(term) FOR term IN deny_list IF term != ''], 'string_agg', '|'
            ) || ')(?:\W|$)') AS pattern
        FROM recognizers WHERE enabled AND lang = 'en' AND score >= 0.1::float AND {wanted}),
    matches AS (
        SELECT *, unnest(regexp_extract_all(text, pattern)) AS hit
        FROM (SELECT DISTINCT text FROM scanned) JOIN active ON regexp_matches(text, pattern)),
    hits AS (
        FROM (SELECT *, regexp_extract_all(hit, '[0-9]')::int[] AS digits FROM matches)
        WHERE hit != '' AND {_PASSES_CHECK}),
    best AS (SELECT text, entity_type, max(score) AS score FROM hits GROUP BY ALL)"""


def _with_report(values: str) -> str:
    """Build the hit CTEs plus the ``report`` and ``flagged`` findings for long-format values."""
    return f"""{_build_hits_ctes(values, _NAMED_VALUE)},
    sizes AS (SELECT {_COLUMN}, count(string_value) AS size FROM scanned GROUP BY ALL),
    report AS (
        SELECT {_COLUMN}, entity_type, count(*) AS value_count,
            sum(score::double) / max(size) AS score, max(score) AS max_score
        FROM scanned JOIN best USING (text) JOIN sizes USING ({_COLUMN}) GROUP BY ALL),
    flagged AS (FROM report WHERE max_score > 0.5 AND score > 0.1 AND score < 0.8)"""


_SAMPLE_REPORT = _with_report(_crm_values_sql(100))
_ESTATE_REPORT = _with_report("FROM cell_values")
_ESTATE_EMAILS = _build_hits_ctes(
    "FROM cell_values", "string_value", "entity_type = 'EMAIL_ADDRESS'"
)

PATTERN_SCAN_REPORT = f"{_SAMPLE_REPORT} SELECT * EXCLUDE (value_count) FROM report"

PATTERN_SCAN_FLAGGED = f"{_SAMPLE_REPORT} SELECT * EXCLUDE (value_count) FROM flagged"

PATTERN_SCAN_ALL_ROWS = f"{_with_report(_crm_values_sql())} SELECT * FROM report"

VALUE_DETECTIONS = f"""{_ESTATE_REPORT}
    SELECT DISTINCT cell_id, entity_type, {_COLUMN}, string_value, score
    FROM scanned JOIN best USING (text)"""

RISK_ROLLUP = f"""{_ESTATE_REPORT},
    per_column AS (
        SELECT {_COLUMN}, ({_COLUMN}) IN (SELECT ({_COLUMN}) FROM flagged) AS is_flagged,
            count(string_value) AS filled,
            count(*) FILTER (text IN (SELECT text FROM best)) AS detected
        FROM scanned GROUP BY {_COLUMN})
    SELECT ['table', 'schema', 'catalog', 'all'][1 + bit_count(grouping({_TABLE}))] AS rollup_level,
        {_TABLE}, count(*) AS column_count, count(*) FILTER (is_flagged) AS flagged_columns,
        sum(filled)::bigint AS value_count, sum(detected)::bigint AS detected_values
    FROM per_column GROUP BY ROLLUP ({_TABLE})"""

COLUMN_TAG_MERGE = f"""{_ESTATE_REPORT},
    proposals AS (
        SELECT {_COLUMN}, first(entity_type ORDER BY score DESC, entity_type) AS proposed_tag
        FROM report WHERE max_score > 0.5 AND score > 0.1 GROUP BY ALL)
    SELECT column_id, proposed_tag, coalesce(steward_label, proposed_tag) AS tag,
        CASE WHEN steward_label IS NOT NULL THEN 'steward'
            WHEN proposed_tag IS NOT NULL THEN 'scan' ELSE 'none' END AS tag_source,
        coalesce(steward_label != proposed_tag, false) AS disputed
    FROM catalog_columns LEFT JOIN proposals USING ({_COLUMN}) WHERE lower(data_type) = 'string'"""

RESUMABLE_SCAN = f"""{_ESTATE_REPORT}
    SELECT {_TABLE}, IF(table_catalog = 'prod', 1, 2) AS run_no,
        count(string_value) AS scanned_values, coalesce(sum(found), 0)::bigint AS detection_count
    FROM scanned LEFT JOIN (SELECT text, count(*) AS found FROM best GROUP BY text) USING (text)
    GROUP BY ALL"""

ROW_ENTITY_PAIRS = f"""{_build_hits_ctes("FROM cell_values", "string_value")},
    typed AS (SELECT DISTINCT {_TABLE}, row_id, entity_type FROM scanned JOIN best USING (text)),
    sizes AS (SELECT {_TABLE}, count(DISTINCT row_id) AS size FROM scanned GROUP BY ALL)
    SELECT {_TABLE}, a.entity_type AS entity_a, b.entity_type AS entity_b, count(*) AS row_count,
        count(*) / max(size) AS row_share
    FROM typed AS a JOIN typed AS b USING ({_TABLE}, row_id) JOIN sizes USING ({_TABLE})
    WHERE a.entity_type < b.entity_type GROUP BY ALL"""

NONPROD_COPY_LEAKS = f"""{_build_hits_ctes("FROM cell_values", "string_value")},
    held AS (
        SELECT DISTINCT {_COLUMN}, entity_type,
            CASE entity_type WHEN 'EMAIL_ADDRESS' THEN lower(hit)
                WHEN 'CREDIT_CARD' THEN array_to_string(digits, '')
                WHEN 'PHONE_NUMBER' THEN array_to_string(digits[-10:], '') END AS identifier
        FROM scanned JOIN hits USING (text) WHERE identifier IS NOT NULL),
    judged AS (
        SELECT *,
            bool_or(table_catalog = 'prod') OVER (PARTITION BY entity_type, identifier) AS leaked
        FROM held)
    SELECT {_COLUMN}, entity_type, count(*) AS identifier_count,
        count(*) FILTER (leaked) AS leaked_count, leaked_count / identifier_count AS leaked_share
    FROM judged WHERE table_catalog != 'prod' GROUP BY {_COLUMN}, entity_type"""

FINDING_EVIDENCE = f"""{_ESTATE_REPORT}
    SELECT {_COLUMN}, entity_type,
        row_number() OVER (PARTITION BY {_COLUMN}, entity_type
            ORDER BY score DESC, count(*) DESC, string_value)::int AS evidence_rank,
        string_value, score AS value_score, count(*) AS occurrences
    FROM scanned JOIN best USING (text) SEMI JOIN flagged USING ({_COLUMN}, entity_type)
    GROUP BY {_COLUMN}, entity_type, string_value, score
    QUALIFY evidence_rank <= 3"""

NOTE_DETECTION_LISTS = f"""{_build_hits_ctes("SELECT DISTINCT note_id, body FROM service_notes", "body")}
    SELECT note_id, coalesce(
        list(struct_pack(entity_type, score) ORDER BY entity_type) FILTER (score IS NOT NULL), []
    ) AS detections
    FROM scanned LEFT JOIN best USING (text) GROUP BY note_id"""

CARD_NUMBER_LOCATIONS = f"""
    {_build_hits_ctes(_crm_values_sql(), "string_value", "entity_type = 'CREDIT_CARD'")}
    SELECT table_name, column_name, row_key, count(*)::int AS hit_count,
        count(DISTINCT digits)::int AS card_count,
        list_sort(list(DISTINCT array_to_string(digits[-4:], ''))) AS last_digits
    FROM (SELECT DISTINCT * FROM scanned) JOIN hits USING (text) GROUP BY ALL"""

EMAIL_DOMAIN_EXPOSURE = f"""{_ESTATE_EMAILS}
    SELECT table_catalog, table_schema, lower(split_part(hit, '@', -1)) AS email_domain,
        count(*) AS hit_count, count(DISTINCT lower(hit)) AS address_count,
        count(DISTINCT (table_name, column_name)) AS column_count
    FROM scanned JOIN hits USING (text) WHERE contains(hit, '@') GROUP BY ALL"""

SUBJECT_ACCESS_SEARCH = rf"""{_ESTATE_EMAILS},
    owners AS (
        FROM (SELECT DISTINCT member_id, lower(trim(email, E' \t\r\n')) AS address
            FROM member_snapshots)
        QUALIFY count(*) OVER (PARTITION BY address) <= 10)
    SELECT member_id, {_COLUMN}, count(DISTINCT row_id) AS row_count,
        max(captured_at) AS last_captured_at
    FROM scanned JOIN hits USING (text) JOIN owners ON address = lower(hit) GROUP BY ALL"""

CUSTOM_RULE_SCAN = rf"""
    SELECT *, matched_count / nullif(value_count, 0) AS frequency FROM (
        SELECT table_name, column_name, unnest(['BRAND_NAME', 'CATEGORY_CODE']) AS rule_name,
            count(string_value) AS value_count,
            unnest([
                count(*) FILTER (regexp_matches(string_value, '(\b[A-Z]+[A-Za-z\s]+\b)')),
                count(*) FILTER (regexp_matches(string_value, '\b\d{{3}}\b'))]) AS matched_count
        FROM ({_crm_values_sql()}) GROUP BY table_name, column_name)"""

LONG_VALUES = f"SELECT {_COLUMN}, string_value FROM ({_crm_values_sql()})"

SAMPLE_COLUMN_COUNTS = f"""
    SELECT {_COLUMN}, count(string_value) AS sampled_rows_count
    FROM ({_crm_values_sql(100)}) GROUP BY ALL"""

DISTINCT_BRANDS = "SELECT DISTINCT brand_desc FROM receipt_lines"

SNAPSHOT_PREVIEW = "SELECT * FROM member_snapshots ORDER BY snapshot_id LIMIT 20"

STRING_COLUMN_DISCOVERY = f"""
    SELECT {_TABLE},
        coalesce(list(column_name ORDER BY ordinal_position, column_id) FILTER (is_string), [])
            AS string_columns,
        count(*) FILTER (NOT is_string) AS other_columns, NOT bool_or(is_string) AS skipped
    FROM (SELECT *, lower(data_type) = 'string' AS is_string FROM catalog_columns) GROUP BY ALL"""

TABLE_ROW_SAMPLE = f"""
    SELECT {_TABLE}, row_id,
        row_number() OVER (PARTITION BY {_TABLE} ORDER BY md5(row_id::varchar))::int AS sample_rank,
        count(DISTINCT cell_id) AS capture_count
    FROM cell_values GROUP BY {_TABLE}, row_id QUALIFY sample_rank <= 100"""

COLUMN_PROFILE = rf"""
    SELECT {_COLUMN}, count(*) AS row_count, count(string_value) AS sampled_rows_count,
        count(*) FILTER (trim(string_value, E' \t\r\n') = '') AS blank_count,
        count(DISTINCT string_value) AS distinct_count,
        max(length(string_value))::int AS max_length, avg(length(string_value)) AS mean_length
    FROM cell_values GROUP BY ALL"""

SCAN_COVERAGE = f"""WITH
    extracted AS (
        SELECT {_COLUMN}, count(DISTINCT cell_id) FILTER (string_value IS NOT NULL) AS filled,
            max(captured_at) AS last_captured_at
        FROM cell_values GROUP BY ALL),
    catalogued AS (
        SELECT DISTINCT {_COLUMN}, true AS listed FROM catalog_columns
        WHERE lower(data_type) = 'string')
    SELECT {_COLUMN},
        CASE WHEN listed IS NULL THEN 'not_listed' WHEN filled IS NULL THEN 'not_extracted'
            WHEN filled = 0 THEN 'all_null'
            WHEN last_captured_at < max(last_captured_at) OVER () - INTERVAL 90 DAY THEN 'stale'
            ELSE 'covered' END AS status,
        coalesce(filled, 0) AS value_count, last_captured_at
    FROM extracted FULL JOIN catalogued USING ({_COLUMN})"""

CURRENT_CELLS_MERGE = f"""
    SELECT {_COLUMN}, row_id, cell_id, string_value, captured_at FROM cell_values
    QUALIFY row_number() OVER (
        PARTITION BY {_COLUMN}, row_id ORDER BY captured_at DESC, cell_id DESC) = 1"""

LINEAGE_LABEL_PROPAGATION = """WITH RECURSIVE reached AS (
        SELECT column_id, column_id AS origin_column_id, steward_label AS inherited_label,
            0 AS hops, false AS contradicted
        FROM catalog_columns WHERE steward_label != 'NONE'
        UNION ALL
        SELECT below.column_id, origin_column_id, inherited_label, hops + 1,
            below.steward_label IS NOT NULL
        FROM reached JOIN catalog_columns AS below ON below.source_column_id = reached.column_id
        WHERE coalesce(below.steward_label, 'NONE') = 'NONE')
    SELECT * FROM reached"""

TABLE_SELECTION = rf"""WITH
    patterns AS (
        SELECT request_id, string_split(from_tables, '.') AS pieces,
            [replace(regexp_escape(piece), '\*', '(?s:.*)') FOR piece IN pieces] AS regexes
        FROM scan_requests WHERE len(pieces) = 3 AND NOT list_contains(pieces, '')),
    sizes AS (SELECT {_TABLE}, count(*) AS column_count FROM catalog_columns GROUP BY ALL)
    SELECT request_id, {_TABLE}, column_count FROM patterns JOIN sizes
    ON regexp_full_match(table_catalog, regexes[1]) AND regexp_full_match(table_schema, regexes[2])
        AND regexp_full_match(table_name, regexes[3])"""

RECOGNIZER_LISTING = """
    SELECT recognizer_name, origin, entity_type,
        CASE WHEN regex IS NOT NULL THEN 'pattern' WHEN term_count > 0 THEN 'deny_list'
            ELSE 'inert' END AS kind,
        term_count, score, coalesce(score >= 0.1::float, false) AS reaches_threshold
    FROM (
        SELECT *, coalesce(list_unique([term FOR term IN deny_list IF term != '']), 0)::int
            AS term_count
        FROM recognizers)
    WHERE enabled AND lang = 'en'"""

RULE_LISTING = """
    SELECT rule_id, row_number() OVER (ORDER BY origin != 'default', rule_id)::int AS list_position,
        rule_name, origin, description, definition,
        count(*) OVER (PARTITION BY rule_name) > 1 AS name_repeated
    FROM regex_rules"""
