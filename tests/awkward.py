"""Generate a small edge-case dataset: nulls, duplicates, hot keys, and unusual names and settings.

All people, addresses, card numbers and malformed texts here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.scans import WAREHOUSE

CARD = "9999531357266004"
EMAIL = "ann.lee@post.example"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
KELVIN_SIGN = "\N{KELVIN SIGN}"

NAMES = [
    *(
        "Ann Lee",
        " Ann Lee ",
        "Ann Lee Park",
        "Lee Park",
        "Ann  Lee",
        "ANN LEE",
        "Ann",
        "Lee Lee",
    ),
    *(
        "Zoé D'Arc",
        f"Zoe{COMBINING_ACUTE} D'Arc",
        "王 小明",
        "(Bo) Ek.",
        "\tJo Wu",
        "Jo Wu\n",
        "😀 x",
        "- -",
    ),
    f"Ann{NO_BREAK_SPACE}Lee",
]
FRAGMENTS = [
    *(
        EMAIL,
        EMAIL.upper(),
        f"é{EMAIL}",
        "bo@a.b.c.example.1",
        "a@b",
        f"{KELVIN_SIGN}im@post.example",
    ),
    *(CARD, "9999-5313-5726-6004", "9999 5313 5726 6005", f"號{CARD}", f"{CARD}_"),
    "9999374932221008",
    *(
        "192.0.2.7",
        "10.1.2.3.4.5.6.7",
        "999.1.1.1",
        "+1 (100) 555-0100",
        "100-555-0100",
        "１２３",
    ),
    *(
        "2024-01-31",
        "07/27",
        "1999",
        "ZB4660139",
        "ZB4660138",
        "ZZ45006507836929981461",
        "470",
    ),
    *(
        "https://shop.example/a/470",
        "www.shop.example",
        "Q+Z (Freight)",
        "A.b",
        "Axb",
        "${user}",
    ),
    *("Port Moss", "Port Moss Quay", "Moss", "Mossy", "Moss Bank", "Ski Day", "Nobody"),
    *("it's", "\\"),
    *(
        "call",
        "PHONE",
        "telephone",
        "one two three four",
        "xx",
        "id 12",
        "#7",
        "kim at post",
        "😀",
    ),
    *(
        "",
        " ",
        "n/a",
        "NULL",
        '"',
        '""',
        ",",
        "\x00",
        "\x0b",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ),
    *NAMES,
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "",
    ", ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "_",
    "é",
    "😀",
    NO_BREAK_SPACE,
    ": ",
]
JSON_DOCUMENTS = [
    *(
        "",
        "null",
        "[]",
        "{}",
        f'["{EMAIL}"]',
        f'{{"a": "{EMAIL}"',
        f'{{"a": "{EMAIL}"}} x',
    ),
    *(
        f'{{"a": "{EMAIL}", "a": "none"}}',
        f'{{"a": "{EMAIL}", "n": NaN}}',
        f"{{'a': '{EMAIL}'}}",
    ),
    f' {{"a.b": "{CARD}", "a": {{"b": ""}}, "{EMAIL}": 470, "": [["470"], {{"c": null}}]}}\n',
    json.dumps({"half": f"{chr(0xD83D)} {EMAIL}"}),
]

STRING_LIST_TYPE = pa.list_(pa.string())
TIMESTAMP_TYPE = pa.timestamp("us")
COLUMN_KEY_TYPES = dict.fromkeys(
    ["table_catalog", "table_schema", "table_name", "column_name"], "string"
)
CONTACT_TYPE = pa.struct(dict.fromkeys(["contact_name", "phone", "email"], pa.string()))
LABELED_SPAN_TYPE = pa.struct(
    {"start_pos": pa.int32(), "end_pos": pa.int32(), "entity_type": pa.string()}
)


def write_edge_case_tables(output_dir: Path, settings_only: bool = False) -> None:
    """Write all job input tables. With ``settings_only``, only the settings tables have rows."""
    generator = _TableGenerator()
    data_tables = {
        **generator.crm(),
        **generator.estate(),
        "labeled_texts": generator.labeled_texts(),
    }
    data_tables |= {name: _table({"id": "int64"}, [(1,)]) for name in WAREHOUSE}
    data_tables["documents"] = _table(
        {"doc id": "int64", "a.b `c`": "string", "470": "string"},
        [(n, generator.text(), generator.text()) for n in range(30)],
    )
    if settings_only:
        data_tables = {name: table.slice(0, 0) for name, table in data_tables.items()}
    for name, table in (data_tables | _build_settings_tables()).items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(columns: dict, rows: list) -> pa.Table:
    schema = pa.schema(
        [pa.field(name, data_type) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _build_settings_tables() -> dict[str, pa.Table]:
    def regex_row(
        name,
        entity_type,
        score,
        regex,
        check_kind=None,
        context_words=None,
        lang="en",
        enabled=True,
    ):
        return (
            name,
            "predefined",
            entity_type,
            lang,
            enabled,
            regex,
            check_kind,
            ["xx"],
            score,
            context_words,
        )

    def deny_list_row(name, entity_type, score, terms):
        return (
            name,
            "custom",
            entity_type,
            "en",
            True,
            None,
            "luhn",
            terms,
            score,
            ["call"],
        )

    host_regex = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
    org_names = [
        "Q+Z (Freight)",
        "A.b",
        "${user}",
        "it's",
        "\\",
        "😀",
        "Moss",
        "Moss Bank",
        "Moss B",
    ]
    recognizers = [
        regex_row(
            "email", "EMAIL_ADDRESS", 1.0, rf"\b[A-Za-z0-9._]{{1,64}}@{host_regex}\b"
        ),
        regex_row(
            "spelled",
            "EMAIL_ADDRESS",
            0.5,
            rf"\b[a-z]+ at [a-z]+\b|{KELVIN_SIGN}[a-z]+@post",
        ),
        regex_row(
            "ip",
            "IP_ADDRESS",
            0.6,
            r"\b\d{1,3}(\.\d{1,3}){3}\b",
            context_words=[None, "", "a b"],
        ),
        regex_row(
            "phone",
            "PHONE_NUMBER",
            0.4,
            r"\+1 \(\d{3}\)\s\d{3}-\d{4}\b",
            context_words=["Call"],
        ),
        regex_row(
            "dashed",
            "PHONE_NUMBER",
            0.3,
            r"\b\d{3}-\d{3}-\d{4}\b",
            context_words=["phone", "tel"],
        ),
        regex_row(
            "url", "URL", 0.7, rf"\b(https?://|www\.){host_regex}(?:/[a-z0-9/]*)?"
        ),
        regex_row(
            "card", "CREDIT_CARD", 1.0, r"\b\d{4}(?:[ -]?\d{4}){3}\b", "luhn", ["call"]
        ),
        regex_row("digits", "CREDIT_CARD", 0.8, r"\d{16}", "luhn"),
        regex_row("date", "DATE_TIME", 0.6, r"\b\d{4}-\d\d-\d\d\b"),
        regex_row("month", "DATE_TIME", 0.1, r"\b(0[1-9]|1[0-2])/\d\d\b"),
        regex_row("year", "DATE_TIME", 0.05, r"\b(19|20)\d\d\b"),
        regex_row("licence", "LICENCE", 1.0, r"\b[A-Z]{2}\d{2,7}\b", "licence"),
        regex_row("may be empty", "it's odd", 0.2, r"#*|#?7", context_words=["id"]),
        regex_row("zero", "WEAK", 0.0, "NULL"),
        regex_row("invalid", "BROKEN", 0.9, "(xx"),
        regex_row("unknown check", "NEVER", 0.9, "xx", "parity"),
        regex_row("no score", "NEVER", None, r"\d+", "luhn"),
        regex_row("spanish", "NEVER", 0.9, "xx", lang="es"),
        regex_row(
            "iban",
            "IBAN",
            1.0,
            r"\b[A-Za-z]{2}\d{2}[A-Z0-9]*\b",
            "mod97",
            enabled=False,
        ),
        regex_row("removed", "CODE", 0.3, r"\b\d{2}\b", enabled=False),
        deny_list_row(
            "people",
            "PERSON",
            1.0,
            ["Ann", "Ann Lee", "Ann Lee", "Lee Park", "470", "", None],
        ),
        deny_list_row("firms", "ORGANIZATION", 0.85, org_names),
        deny_list_row("blank", "NEVER", 1.0, ["", None]),
        deny_list_row("inert", "NEVER", None, None),
    ]
    lexicon = [
        *(
            ("Ann", "PER", 0.675),
            ("Ann Lee", "PERSON", 0.125),
            ("Lee Park", "PER", 0.995),
        ),
        *(
            ("Zoé", "PER", 0.885),
            ("王", "PER", 0.094),
            ("Nobody", "PER", 0.0),
            ("", "PER", 0.5),
        ),
        *(
            ("Port Moss", "LOC", 0.845),
            ("Port Moss Q", "LOC", 0.9),
            ("Moss", "LOCATION", 0.095),
        ),
        *(
            ("Moss Bank", "ORG", 0.7),
            ("Q+Z (Freight)", "ORGANIZATION", 1.0),
            ("😀", "ORG", 0.375),
        ),
        ("Ski Day", "MISC", 0.555),
    ]
    rules = [
        (
            9,
            "default",
            "number",
            None,
            r"\b\d{3}\b",
            ["470", "號470", None],
            ["4701", "１２３"],
        ),
        (
            2,
            "custom",
            "number",
            "Twice",
            r"\d\s\d",
            ["1\x0b2", "12", "12"],
            [f"1{NO_BREAK_SPACE}2"],
        ),
        (3, "Default", "stars", "May be empty", "x*", ["", "axb"], ["ab", "xx"]),
        (4, "default", "draft", "Invalid", "[z-a]", ["a"], None),
        (-5, "custom", "it's", "", r"[^\s]😀.", None, []),
    ]
    requests = [
        (1, "*.*.*", None, None, None, None),
        (2, "prod.*.*", 7, "en", ["PERSON", "URL", "PERSON", None, "LOCATION"], 0.7),
        (3, "**.c*m.*o*", 100, None, [], 0.0),
        (4, "*.a_b.100%", 1, "en", ["person"], 1.0),
        (5, "*.a_b.*", 2_000, "en", ["CREDIT_CARD"], 0.8),
        (6, "dev.crm.[x]?!\\", 1, None, None, 0.1),
        (7, " prod.*.*", 5, None, None, None),
        (8, "prod.*.*.*", 0, "de", None, 2.0),
        (9, None, None, None, None, None),
        (10, "*.*.*", 0, None, None, None),
        (11, "*.*.*", 5, None, None, float("nan")),
        (12, "*.*.*", 5, "EN", None, None),
        (-13, "*.*.", 5, "", None, -0.5),
    ]
    string_type = "string"
    return {
        "recognizers": _table(
            {
                "recognizer_name": string_type,
                "origin": string_type,
                "entity_type": string_type,
                "lang": string_type,
            }
            | {
                "enabled": "bool",
                "regex": string_type,
                "check_kind": string_type,
                "deny_list": STRING_LIST_TYPE,
            }
            | {"score": "float", "context_words": STRING_LIST_TYPE},
            recognizers,
        ),
        "tagger_lexicon": _table(
            {"term": string_type, "ner_label": string_type, "confidence": "double"},
            lexicon,
        ),
        "regex_rules": _table(
            {
                "rule_id": "int64",
                "origin": string_type,
                "rule_name": string_type,
                "description": string_type,
            }
            | {
                "definition": string_type,
                "match_example": STRING_LIST_TYPE,
                "nomatch_example": STRING_LIST_TYPE,
            },
            rules,
        ),
        "scan_requests": _table(
            {
                "request_id": "int64",
                "from_tables": string_type,
                "sample_size": "int32",
                "lang": string_type,
            }
            | {"entities": STRING_LIST_TYPE, "score_threshold": "float"},
            requests,
        ),
    }


class _TableGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def text(self) -> str | None:
        if self.random() < 0.1:
            return None
        parts = self.choices(FRAGMENTS, k=self.choice([1, 1, 1, 2, 3, 8]))
        return parts[0] + "".join(self.choice(SEPARATORS) + part for part in parts[1:])

    def texts(self, count: int) -> list:
        return [self.text() for _ in range(count)]

    def time(self) -> datetime:
        """Return a random midnight, sometimes plus a microsecond, to test gap boundary conditions."""
        offset = timedelta(
            days=self.randrange(380), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2024, 1, 1) + offset

    def feed(self, rows: list) -> list:
        """Shuffle the rows, adding duplicates and a hot key that is about a third of the feed."""
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def member(self) -> int | None:
        return self.choice([None, 1, 1, self.randrange(40)])

    def link(self) -> str | None:
        encode = self.choice([quote, quote_plus, str])
        suffixes = [
            "",
            "",
            "",
            "%",
            "%+1",
            "%C3",
            "%zz",
            "=470",
            "#a?b=470",
            "&flag",
            "?x=470",
        ]
        param_names = self.choices(["q", "Q", "e%20mail", ""], k=3)
        query = "&".join(
            f"{name}={encode(self.text() or '')}{self.choice(suffixes)}"
            for name in param_names
        )
        return self.choice([None, "https://shop.example/#?q=470", *[f"/p?{query}"] * 5])

    def form(self) -> str | None:
        payload = {
            "to": self.text(),
            "friends": [{"contacts": self.texts(2)}, 5, self.text()],
        }
        return self.choice([None, self.choice(JSON_DOCUMENTS), json.dumps(payload)])

    def crm(self) -> dict[str, pa.Table]:
        def string_fields(names):
            return dict.fromkeys(names.split(), "string")

        def make_snapshot(n):
            email = self.choice(
                [None, EMAIL, f" P{n % 15}@post.example\t", "p1@post.example"]
            )
            contact = self.choice([None, dict(zip(CONTACT_TYPE.names, self.texts(3)))])
            nested_values = contact, self.choice([None, [], self.texts(3)])
            snapshot_date = date(2024, 3 + 3 * (n % 4), 30)
            comment = CARD if n % 4 == 1 else None
            name = self.choice([*NAMES, None, " "])
            return (
                n - 5,
                n % 40,
                snapshot_date,
                name,
                email,
                self.text(),
                comment,
                None,
                *nested_values,
                Decimal(n),
            )

        def make_note(note_id, body):
            lang = self.choice(["en", "en", "en", None, "EN", "", "de"])
            written_at = self.choice([None, self.time()])
            return (
                note_id,
                self.member(),
                written_at,
                "phone",
                lang,
                self.text(),
                body,
                self.time(),
            )

        def make_visit(visit_id):
            visited_at = self.choice(
                [None, datetime(2024, 3, 9, 23, 30) + timedelta(hours=visit_id % 50)]
            )
            fields = self.text(), self.link(), self.text(), self.form()
            return visit_id, self.member(), visited_at, *fields, self.time()

        max_body_length = 10_000 - len("service_notes body: ")
        bodies = [f"Ann Lee {CARD} {EMAIL}", *self.texts(250), " ".join(FRAGMENTS * 12)]
        bodies += [
            f"{EMAIL} ".ljust(length, "😀")
            for length in (max_body_length, max_body_length + 1)
        ]
        bodies += ["a@" + "b." * 20_000 + "example"]
        member_id_field = {"member_id": "int64"}
        loaded_at_field = {"loaded_at": TIMESTAMP_TYPE}
        return {
            "member_snapshots": _table(
                {"snapshot_id": "int64", **member_id_field, "snapshot_date": "date32"}
                | string_fields("full_name email phone staff_comment tier")
                | {"alt_contact": CONTACT_TYPE, "interests": STRING_LIST_TYPE}
                | {"lifetime_spend": pa.decimal128(12, 2)},
                [make_snapshot(n) for n in self.sample(range(160), 160)],
            ),
            "receipt_lines": _table(
                {
                    "line_id": "int64",
                    **member_id_field,
                    **string_fields("brand_desc payment_ref"),
                    **loaded_at_field,
                },
                self.feed(
                    [
                        (n, self.member(), *self.texts(2), self.time())
                        for n in range(200)
                    ]
                ),
            ),
            "service_notes": _table(
                {"note_id": "int64", **member_id_field, "written_at": TIMESTAMP_TYPE}
                | {**string_fields("channel lang subject body"), **loaded_at_field},
                self.feed([make_note(n, body) for n, body in enumerate(bodies)]),
            ),
            "web_visits": _table(
                {"visit_id": "int64", **member_id_field, "visited_at": TIMESTAMP_TYPE}
                | {
                    **string_fields("client_ip page_url user_agent form_json"),
                    **loaded_at_field,
                },
                self.feed([make_visit(n) for n in range(-51, 250)]),
            ),
            "point_balances": _table({**member_id_field, "points": "int64"}, [(1, 5)]),
        }

    def estate(self) -> dict[str, pa.Table]:
        row_counts = {
            ("prod", "crm", "log"): 700,
            ("prod", "a_b", "100%"): 101,
            ("prod", "aXb", "1000"): 100,
            ("PROD", "crm", "log"): 20,
            ("dev", "crm", "[x]?!\\"): 30,
            ("dev", "c\nm", "Moss 2024-01-31"): 5,
            ("test", "", "a.b"): 1,
        }
        cells = [(("prod", "crm", "log", "call"), 3, CARD)]
        for table, num_rows in row_counts.items():
            for column in ("call", "470", "Ann"):
                row_ids = [
                    *range(-1, num_rows - 1),
                    *self.choices(range(-1, num_rows - 1), k=num_rows // 4),
                ]
                cells += [((*table, column), row_id, self.text()) for row_id in row_ids]
        cells += [
            (("prod", "crm", "log", "pan"), n, self.choice([CARD, "-"]))
            for n in range(400)
        ]
        cells += [(("dev", "crm", "unfilled", "c"), n, None) for n in range(3)]
        # A chain of columns with overlapping email addresses, plus two high-frequency addresses.
        for n in self.sample(range(101), 101):
            person_ids = range(
                3 * n + n // 30, 3 * n + n // 30 + (40 if n == 50 else 6)
            )
            common_emails = ["all@post.example", *(["most@post.example"] if n else [])]
            emails = [
                *(f"p{person_id}@post.example" for person_id in person_ids),
                *common_emails,
            ]
            cells += [
                (("dev", "mail", f"t{n}", "to"), row_id, email)
                for row_id, email in enumerate(emails)
            ]
        cell_rows = [
            (cell_id, *column, row_id, value, self.time(), self.time())
            for cell_id, (column, row_id, value) in enumerate(cells)
        ]
        cell_rows += [
            (-row[0], *row[1:6], None, *row[7:]) for row in cell_rows[1:200:7]
        ]

        columns = sorted({column for column, *_ in cells})[2:]
        columns += [("prod", "deep", f"t{n // 5}", f"c{n}") for n in range(90)]
        catalog_rows = []
        for n, column in enumerate(columns):
            data_type = self.choice(
                ["string"] * 5 + ["STRING", " string", "ſtring", "array<string>"]
            )
            label = self.choice([None, None, "NONE", "PERSON", "EMAIL_ADDRESS", ""])
            source_column_id = self.choice(
                [None, n, 0, 0, 9_999, self.randrange(len(columns))]
            )
            if column[1] == "deep":
                lineage_depth = int(column[3][1:])
                label = "PERSON" if lineage_depth == 0 else self.choice([None, "NONE"])
                source_column_id = n + 9 if lineage_depth == 70 else n - 1
            catalog_rows.append(
                (n, *column, self.randrange(3), data_type, source_column_id, label)
            )
        return {
            "cell_values": _table(
                {
                    "cell_id": "int64",
                    **COLUMN_KEY_TYPES,
                    "row_id": "int64",
                    "string_value": "string",
                }
                | {"captured_at": TIMESTAMP_TYPE, "loaded_at": TIMESTAMP_TYPE},
                self.feed(cell_rows),
            ),
            "catalog_columns": _table(
                {"column_id": "int64", **COLUMN_KEY_TYPES, "ordinal_position": "int32"}
                | {
                    "data_type": "string",
                    "source_column_id": "int64",
                    "steward_label": "string",
                },
                catalog_rows,
            ),
        }

    def labeled_texts(self) -> pa.Table:
        def make_span(body):
            start = self.randrange(len(body) + 1)
            end = self.choice([None, start, start - 2, start + 1, start + 9, len(body)])
            entity_type = self.choice(
                [None, "PERSON", "PERSON", "LOCATION", "EMAIL_ADDRESS", "RARE"]
            )
            return self.choice(
                [
                    None,
                    *[dict(zip(LABELED_SPAN_TYPE.names, (start, end, entity_type)))]
                    * 9,
                ]
            )

        rows = []
        for text_id in range(400):
            body = self.text() or ""
            spans = [make_span(body) for _ in range(self.randrange(5))]
            rows.append(
                (text_id, body, self.choice([None, spans, spans, spans + spans[:1]]))
            )
        return _table(
            {
                "text_id": "int64",
                "body": "string",
                "spans": pa.list_(LABELED_SPAN_TYPE),
            },
            rows,
        )
