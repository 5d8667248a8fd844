"""DuckDB SQL for parsing and validating the inbox CSV files."""

from pyspark.sql.types import StructField, StructType

from frostline.plans.inputs_sql import build_query
from frostline.schemas import DATE, DOUBLE, LONG, SCORING_SCHEMA, SHIPMENT_SCHEMA, TEXT

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_TYPE_PATTERNS = {
    DOUBLE: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    LONG: r"[+-]?\d+",
    DATE: r"\d{4}-\d{2}-\d{2}",
}

_FILES_CTE = rf"""
lines AS (
    SELECT file_id, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS line
    FROM (SELECT file_id,
              [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
                  IF line <> ''] AS texts
          FROM inbox_files)),
split_lines AS MATERIALIZED (
    SELECT file_id, record_no,
        CASE WHEN regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN
            [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM lines),
files AS (
    SELECT file_id, kind, received_at, coalesce(fields, []) AS header,
        [name FOR name IN if(kind = 'history', {SHIPMENT_SCHEMA.names}, {SCORING_SCHEMA.names})
            IF NOT list_contains(coalesce(fields, []), name)] AS missing,
        CASE WHEN record_no IS NULL THEN 'empty' WHEN missing <> [] THEN 'missing_columns' ELSE 'ok' END AS status
    FROM inbox_files LEFT JOIN (FROM split_lines WHERE record_no = 0) USING (file_id)
    WHERE kind IN ('history', 'scoring')),
records AS (
    SELECT *, fields IS NULL OR len(fields) > len(header) AS is_malformed
    FROM files JOIN split_lines USING (file_id) WHERE record_no > 0)"""


def _raw_field_sql(column: StructField) -> str:
    return f"fields[list_position(header, '{column.name}')]"


def _typed_field_sql(column: StructField) -> str:
    if column.dataType == TEXT:
        return f"nullif({_raw_field_sql(column)}, '')"
    trimmed = f"trim({_raw_field_sql(column)}, ' ')"
    value = f"try_cast({trimmed} AS {column.dataType.simpleString()})"
    in_range = {DOUBLE: f"isfinite({value})", DATE: f"year({value}) > 0", LONG: "true"}[
        column.dataType
    ]
    return f"if(regexp_full_match({trimmed}, '{_TYPE_PATTERNS[column.dataType]}') AND {in_range}, {value}, NULL)"


def build_typed_records_cte(kind: str, schema: StructType) -> str:
    """Build the ``typed`` CTE: well-formed records from ``kind`` files with valid headers, cast to ``schema``."""
    parse_error_flags = [
        f"if(trim({_raw_field_sql(c)}, ' ') <> '' AND {c.name} IS NULL, 1, 0)"
        for c in schema
        if c.dataType != TEXT
    ]
    return f"""{_FILES_CTE},
typed AS (
    SELECT file_id, record_no, {", ".join(f"{_typed_field_sql(column)} AS {column.name}" for column in schema)},
        {" + ".join(parse_error_flags)} AS bad_fields,
        nullif(array_to_string(
            [header[i] || '=' || coalesce(fields[i], '') FOR i IN range(1, len(header) + 1)
                IF header[i] NOT IN {schema.names} OR list_position(header, header[i]) < i], '|'), '') AS extras,
        received_at
    FROM records WHERE kind = '{kind}' AND status = 'ok' AND NOT is_malformed)"""


CHECK_FILE_HEADERS = build_query(
    _FILES_CTE,
    """SELECT file_id, f.kind, f.status,
        if(f.status = 'missing_columns', array_to_string(f.missing, ','), NULL) AS missing_columns,
        count(record_no) AS records, count(*) FILTER (is_malformed) AS malformed_records
    FROM files f LEFT JOIN records USING (file_id) GROUP BY ALL""",
)

READ_SHIPMENT_FILES = build_query(
    build_typed_records_cte("history", SHIPMENT_SCHEMA),
    "SELECT * EXCLUDE (extras, received_at) FROM typed",
)

READ_SCORING_UPLOADS = build_query(
    build_typed_records_cte("scoring", SCORING_SCHEMA),
    "SELECT * EXCLUDE (bad_fields, received_at) FROM typed",
)

LOAD_FILES_ALL_OR_NOTHING = build_query(
    build_typed_records_cte("history", SHIPMENT_SCHEMA),
    "identified AS (SELECT * FROM typed WHERE shipment_id IS NOT NULL)",
    """findings AS (
        SELECT file_id, 'record' AS finding FROM identified
        UNION ALL SELECT file_id, 'bad' FROM records WHERE status = 'ok' AND is_malformed
        UNION ALL SELECT file_id, 'bad' FROM typed WHERE shipment_id IS NULL
        UNION ALL SELECT file_id, 'id' FROM identified GROUP BY file_id, shipment_id HAVING count(*) > 1
        UNION ALL SELECT file_id, 'product' FROM identified WHERE product_category IS NOT NULL
            GROUP BY file_id, product_category
            HAVING count(DISTINCT (base_shelf_life_hr, safe_temp_min_c, safe_temp_max_c)) > 1
        UNION ALL SELECT file_id, 'route' FROM identified WHERE origin IS NOT NULL AND destination IS NOT NULL
            GROUP BY file_id, origin, destination HAVING count(DISTINCT [distance_km]) > 1)""",
    """SELECT file_id,
        CASE WHEN files.status <> 'ok' THEN 'unreadable' WHEN bool_or(finding <> 'record') THEN 'refused'
            ELSE 'loaded' END AS status,
        count(*) FILTER (finding = 'bad') AS bad_records, count(*) FILTER (finding = 'id') AS repeated_ids,
        count(*) FILTER (finding = 'product') AS conflicting_products,
        count(*) FILTER (finding = 'route') AS conflicting_routes,
        if(bool_or(finding <> 'record'), 0, count(finding)) AS loaded_rows
    FROM files LEFT JOIN findings USING (file_id) WHERE kind = 'history' GROUP BY file_id, files.status""",
)

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in SHIPMENT_SCHEMA.names
)
_VERSION_COUNT = f"count(DISTINCT ({', '.join(SHIPMENT_SCHEMA.names)}))"

CONFLICTING_FILE_RECORDS = build_query(
    build_typed_records_cte("history", SHIPMENT_SCHEMA),
    f"""per_id AS (
        SELECT shipment_id, {_VERSION_COUNT} AS versions, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
        FROM typed GROUP BY 1)""",
    f"per_file AS (SELECT file_id, shipment_id, {_VERSION_COUNT} > 1 AS within_file FROM typed GROUP BY 1, 2)",
    """SELECT file_id, record_no, shipment_id, versions, differing_columns, within_file
    FROM typed JOIN per_id USING (shipment_id) JOIN per_file USING (file_id, shipment_id) WHERE versions > 1""",
)
