"""Reference SQL (DuckDB dialect) for the staging profiles and the contract check, generated from
the staging layouts: one ``UNION ALL`` branch per staged column."""

from vitrine.schemas import STAGING_EXPORT_NAMES, STAGING_TABLES, TYPED_COLUMNS

_ISO = r"regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}') AND TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) IS NOT NULL"


def _branches(template: str) -> str:
    out = []
    for table, spec in STAGING_TABLES.items():
        for column, length in spec.columns:
            out.append(
                template.format(
                    t=STAGING_EXPORT_NAMES[table],
                    c=column,
                    n="NULL" if length is None else length,
                    target=TYPED_COLUMNS.get(column),
                )
            )
    return "\nUNION ALL\n".join(out)


PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{STAGING_EXPORT_NAMES[t]}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST({len(spec.columns)} AS INT) AS n_columns FROM {STAGING_EXPORT_NAMES[t]}"
    for t, spec in STAGING_TABLES.items()
)

PROFILE_NULLS_SQL = _branches(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
)

PROFILE_DISTINCT_SQL = _branches(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
)

PROFILE_TYPES_SQL = _branches(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, CASE "
    r"WHEN count({c}) > 0 AND bool_and(regexp_full_match({c}, '-?\d+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL) FILTER (WHERE {c} IS NOT NULL) THEN 'bigint' "
    r"WHEN count({c}) > 0 AND bool_and(regexp_full_match({c}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) FILTER (WHERE {c} IS NOT NULL) THEN 'double' "
    "WHEN count({c}) > 0 AND bool_and(" + _ISO + ") FILTER (WHERE {c} IS NOT NULL) THEN 'timestamp' "
    "ELSE 'string' END AS inferred_type FROM {t}"
)


def _bad(column: str) -> str:
    target = TYPED_COLUMNS.get(column)
    if target is None:
        return "count(*) FILTER (WHERE false)"
    if target == "int":
        cond = rf"NOT (regexp_full_match({column}, '[+-]?\d+') AND TRY_CAST({column} AS INTEGER) IS NOT NULL)"
    elif target == "timestamp":
        cond = "NOT (" + _ISO.format(c=column) + ")"
    else:
        cond = f"TRY_CAST({column} AS DECIMAL(10,2)) IS NULL"
    return f"count(*) FILTER (WHERE {column} IS NOT NULL AND {cond})"


CHECK_CONTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{STAGING_EXPORT_NAMES[t]}' AS table_name, '{c}' AS column_name, CAST({'NULL' if n is None else n} AS INT) AS max_length, "
    f"CAST({'count(*) FILTER (WHERE false)' if n is None else f'count(*) FILTER (WHERE length({c}) > {n})'} AS BIGINT) AS n_too_long, "
    f"CAST({'NULL' if TYPED_COLUMNS.get(c) is None else repr(TYPED_COLUMNS[c])} AS VARCHAR) AS target_type, "
    f"CAST({_bad(c)} AS BIGINT) AS n_bad_type FROM {STAGING_EXPORT_NAMES[t]}"
    for t, spec in STAGING_TABLES.items()
    for c, n in spec.columns
)

FLAG_DUPLICATES_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       row_number() OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
                                       geolocation_city, geolocation_state) > 1 AS is_duplicate
FROM stg_geolocation
"""
