"""Key columns that identify tables, columns and findings."""

TABLE_KEY = ("table_catalog", "table_schema", "table_name")
COLUMN_KEY = (*TABLE_KEY, "column_name")
FINDING_KEY = (*COLUMN_KEY, "entity_type")

TABLE_FIELDS = ", ".join(f"{name} string" for name in TABLE_KEY)
COLUMN_FIELDS = ", ".join(f"{name} string" for name in COLUMN_KEY)


def get_display_key(pattern: str) -> tuple[str, ...]:
    """Return the key that uniquely identifies a column among the tables matching ``pattern``.

    Table and column name suffice within a single schema. Otherwise the key is fully qualified.
    """
    return COLUMN_KEY if "*" in pattern.rpartition(".")[0] else COLUMN_KEY[2:]
