"""Reference SQL (DuckDB dialect) for the source-level queries: the column
profile and the over-long values of the six feeds, generated from the declared
feed contracts."""

from __future__ import annotations

from tiermart.sources.schemas import BRONZE, TEXT_LIMIT, text_columns


def _profile_rows() -> str:
    parts = []
    for table, schema in BRONZE.items():
        for pos, field in enumerate(schema.fields, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"CAST({pos} AS INTEGER) AS position, '{field.dataType.simpleString()}' AS data_type, "
                f"count(*) - count({field.name}) AS null_count FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


def _over_long_rows() -> str:
    parts = []
    for table, schema in BRONZE.items():
        for column in text_columns(schema):
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
                f"CAST(length({column}) AS INTEGER) AS value_length FROM {table} "
                f"WHERE length({column}) > {TEXT_LIMIT}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_rows()

CONFORM_SCHEMA_SQL = _over_long_rows()
