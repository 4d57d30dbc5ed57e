"""Schemas of the scanner's own input tables. Schemas of scanned tables are read at runtime."""

from colsieve.keys import COLUMN_FIELDS

SCHEMAS = {
    "cell_values": f"""
        cell_id bigint, {COLUMN_FIELDS}, row_id bigint, string_value string,
        captured_at timestamp_ntz, loaded_at timestamp_ntz""",
    "catalog_columns": f"""
        column_id bigint, {COLUMN_FIELDS}, ordinal_position int, data_type string,
        source_column_id bigint, steward_label string""",
    "service_notes": """
        note_id bigint, member_id bigint, written_at timestamp_ntz, channel string, lang string,
        subject string, body string, loaded_at timestamp_ntz""",
    "web_visits": """
        visit_id bigint, member_id bigint, visited_at timestamp_ntz, client_ip string,
        page_url string, user_agent string, form_json string, loaded_at timestamp_ntz""",
    "labeled_texts": """
        text_id bigint, body string,
        spans array<struct<start_pos: int, end_pos: int, entity_type: string>>""",
    "recognizers": """
        recognizer_name string, origin string, entity_type string, lang string, enabled boolean,
        regex string, check_kind string, deny_list array<string>, score float,
        context_words array<string>""",
    "regex_rules": """
        rule_id bigint, origin string, rule_name string, description string, definition string,
        match_example array<string>, nomatch_example array<string>""",
    "tagger_lexicon": "term string, ner_label string, confidence double",
    "scan_requests": """
        request_id bigint, from_tables string, sample_size int, lang string,
        entities array<string>, score_threshold float""",
}
