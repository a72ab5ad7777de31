"""DuckDB reference queries for the JSON load, used by the tests to validate the Spark jobs."""

from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS, Table

_NUMBER_PATTERN = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"


def _declared_types_sql(table: Table) -> str:
    return "VALUES " + ", ".join(
        f"('{field.name}', '{field.sql_type}')" for field in table.fields
    )


def _typed_columns_sql(table: Table) -> str:
    source_column_by_type = {
        "string": "content",
        "double": "fraction",
        "int": "whole",
        "bigint": "whole",
    }
    return ", ".join(
        f"CAST(max({source_column_by_type[field.sql_type]}) FILTER (column_name = '{field.name}') AS {field.sql_type})"
        f' AS "{field.name}"'
        for field in table.fields
    )


# Read the raw records, unpivot to one row per record and column, validate each record, and cast the valid ones.
PARSING_CTES = rf"""
records AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN json_type(raw_text) = 'OBJECT' ELSE false END AS is_object
    FROM (
        SELECT 'log' AS source, line_id::VARCHAR AS id, log_day::VARCHAR AS file_name, line AS raw_text
        FROM log_lines
        UNION ALL
        SELECT 'song', file_path, file_path, body FROM song_files
    )
    WHERE regexp_matches(raw_text, '\S')
),
declared AS (
    SELECT 'log' AS source, column_name, sql_type, json_path
    FROM ({_declared_types_sql(STAGING_EVENTS)}) t(column_name, sql_type) JOIN log_paths USING (column_name)
    UNION ALL
    SELECT 'song', column_name, sql_type, '$.' || column_name
    FROM ({_declared_types_sql(STAGING_SONGS)}) t(column_name, sql_type)
),
cells AS (
    SELECT source, id, column_name, sql_type,
           CASE WHEN column_name IN ('song_id', 'artist_id') THEN rtrim(found, ' ') ELSE found END AS content,
           CASE WHEN regexp_full_match(found, {_NUMBER_PATTERN}) THEN TRY_CAST(found AS DOUBLE) END AS fraction,
           CASE WHEN regexp_full_match(found, {_NUMBER_PATTERN}) THEN TRY_CAST(found AS DECIMAL(38, 12)) END AS whole
    FROM (
        SELECT *, json_extract_string(CASE WHEN is_object THEN raw_text END, json_path) AS found
        FROM records JOIN declared USING (source)
    )
),
misfits AS (
    SELECT source, id, min(column_name) AS column_name
    FROM cells
    WHERE sql_type <> 'string' AND regexp_matches(content, '\S') AND NOT coalesce(
        CASE sql_type
            WHEN 'double' THEN isfinite(fraction)
            WHEN 'int' THEN whole = TRY_CAST(whole AS INT)
            ELSE whole = TRY_CAST(whole AS BIGINT)
        END, false)
    GROUP BY ALL
),
verdicts AS (
    SELECT source, id, file_name, raw_text,
           CASE WHEN NOT is_object THEN 'malformed' WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason,
           column_name
    FROM records LEFT JOIN misfits USING (source, id)
),
good_cells AS (
    SELECT cells.*, file_name FROM cells JOIN verdicts USING (source, id) WHERE reason IS NULL
),
loaded_events AS (
    SELECT {_typed_columns_sql(STAGING_EVENTS)}, TRY_CAST(file_name AS DATE) AS log_day
    FROM good_cells WHERE source = 'log' GROUP BY id, file_name
),
loaded_songs AS (SELECT {_typed_columns_sql(STAGING_SONGS)} FROM good_cells WHERE source = 'song' GROUP BY id)
"""

LOADED_EVENTS_SQL = f"WITH {PARSING_CTES} SELECT * FROM loaded_events"

LOADED_SONGS_SQL = f"WITH {PARSING_CTES} SELECT * FROM loaded_songs"

LOAD_ERRORS_SQL = (
    f"WITH {PARSING_CTES} SELECT * EXCLUDE (id) FROM verdicts WHERE reason IS NOT NULL"
)

FILE_OUTCOMES_SQL = f"""
WITH {PARSING_CTES}
SELECT log_day, count(id) AS records, count(reason) AS bad_records,
       CASE WHEN count(reason) = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN count(reason) = 0 THEN count(id) ELSE 0 END AS rows_staged
FROM log_lines LEFT JOIN verdicts ON source = 'log' AND id = line_id::VARCHAR
GROUP BY log_day
"""

WIDTH_OUTCOMES_SQL = f"""
WITH {PARSING_CTES},
long_cells AS (
    SELECT source, file_name, count(DISTINCT id) AS long_records, list_sort(list(DISTINCT column_name)) AS long_columns
    FROM good_cells
    WHERE sql_type = 'string' AND strlen(content) >
        CASE column_name WHEN 'gender' THEN 1 WHEN 'song_id' THEN 19 WHEN 'artist_id' THEN 19 ELSE 256 END
    GROUP BY ALL
),
files AS (
    SELECT source, file_name, count(id) AS records, count(reason) AS bad_records
    FROM (
        SELECT 'log' AS source, log_day::VARCHAR AS file_name FROM log_lines
        UNION SELECT 'song', file_path FROM song_files
    )
    LEFT JOIN verdicts USING (source, file_name) GROUP BY ALL
)
SELECT source, file_name, bad_records, coalesce(l.long_records, 0) AS long_records,
       coalesce(l.long_columns, []) AS long_columns,
       CASE WHEN bad_records = 0 AND l.long_records IS NULL THEN 'loaded' ELSE 'failed' END AS status,
       CASE status WHEN 'loaded' THEN records ELSE 0 END AS rows_staged
FROM files LEFT JOIN long_cells l USING (source, file_name)
"""
