"""DuckDB reference queries that the tests use to validate the export jobs."""

from regulars.plans.cohorts_sql import SEGMENTED_USERS

_LOADED_CTE = r"""
loaded AS (
    SELECT *, regexp_extract(file_path, '([^_]*)\.csv$', 1) AS table_name FROM export_lines
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%' AND file_path NOT LIKE '.%'
)"""

# One row per field, for every line whose field count matches its file's header.
_CELLS_CTES = rf"""{_LOADED_CTE}, split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields FROM loaded
    WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), fields AS (
    SELECT file_path, line_no, table_name, len(fields) AS width, position,
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS position FROM split)
), headers AS (
    SELECT file_path, width, position, text AS column_name FROM fields WHERE line_no = 1
), cells AS (
    SELECT file_path, line_no, table_name, position, column_name, nullif(text, '') AS text,
           regexp_full_match(text, '-?[0-9]+') AS is_integer,
           coalesce(strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = text, false)
               AND text NOT LIKE '0000%' AS is_time
    FROM fields JOIN headers USING (file_path, width, position) WHERE line_no <> 1
)"""

_VALIDATION_CTES = f"""{_CELLS_CTES}, bound AS (
    SELECT *, if(position = 1, if(table_name = 'users', 'user_id', 'ts'), column_name) AS target
    FROM cells WHERE table_name IN ('users', 'engagement')
    QUALIFY position = min(position) OVER (PARTITION BY file_path, line_no, target)
), records AS (
    SELECT file_path, line_no, map(list(target), list(text)) AS record,
           bool_or(position = 1 AND text IS NULL) AS lacks_key,
           bool_or(text IS NOT NULL AND NOT CASE
               WHEN table_name || '.' || target IN ('users.creation_time', 'engagement.ts') THEN is_time
               WHEN table_name || '.' || target IN (
                   'users.opted_in_to_mailing_list', 'users.enabled_for_marketing_drip', 'engagement.visited'
               ) THEN is_integer AND try_cast(text AS INT) IS NOT NULL
               WHEN table_name || '.' || target IN (
                   'users.user_id', 'users.last_session_creation_time', 'users.org_id',
                   'users.invited_by_user_id', 'engagement.user_id'
               ) THEN is_integer AND try_cast(text AS BIGINT) IS NOT NULL
               ELSE true END) AS has_bad_value
    FROM bound GROUP BY file_path, line_no
), verdicts AS (
    SELECT *, CASE WHEN record IS NULL THEN 'layout' WHEN lacks_key THEN 'missing_key'
                   WHEN has_bad_value THEN 'bad_value' END AS reason
    FROM loaded LEFT JOIN records USING (file_path, line_no)
    WHERE table_name IN ('users', 'engagement') AND line_no <> 1 AND line <> ''
)"""

EXPORT_CATALOG = f"""WITH {_LOADED_CTE}, files AS (
    SELECT file_path, table_name, max(line) FILTER (line_no = 1) AS header,
           count(*) FILTER (line_no <> 1 AND line <> '') AS data_lines
    FROM loaded GROUP BY ALL
)
SELECT *, (sum(data_lines) OVER (PARTITION BY table_name))::BIGINT AS table_lines FROM files"""

EXPORT_COLUMN_TYPES = rf"""WITH {_CELLS_CTES}
SELECT file_path, position, column_name, count(text) AS n_values,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
            WHEN position = 1 AND bool_and(is_time OR text IS NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN cells USING (file_path, position, column_name)
GROUP BY file_path, position, column_name"""

EXPORT_QUARANTINE = f"""WITH {_VALIDATION_CTES}
SELECT file_path, line_no, table_name, reason, line FROM verdicts WHERE reason IS NOT NULL"""

INGEST_USERS_CSV = f"""WITH {_VALIDATION_CTES}
SELECT file_path, line_no, try_cast(record['user_id'] AS BIGINT) AS user_id,
       try_cast(record['creation_time'] AS TIMESTAMP) AS creation_time,
       record['name'] AS name, record['email'] AS email, record['creation_source'] AS creation_source,
       try_cast(record['last_session_creation_time'] AS BIGINT) AS last_session_creation_time,
       try_cast(record['opted_in_to_mailing_list'] AS INT) AS opted_in_to_mailing_list,
       try_cast(record['enabled_for_marketing_drip'] AS INT) AS enabled_for_marketing_drip,
       try_cast(record['org_id'] AS BIGINT) AS org_id,
       try_cast(record['invited_by_user_id'] AS BIGINT) AS invited_by_user_id
FROM verdicts WHERE table_name = 'users' AND reason IS NULL"""

INGEST_ENGAGEMENT_CSV = f"""WITH {_VALIDATION_CTES}
SELECT file_path, line_no, try_cast(record['ts'] AS TIMESTAMP) AS ts,
       try_cast(record['user_id'] AS BIGINT) AS user_id, try_cast(record['visited'] AS INT) AS visited
FROM verdicts WHERE table_name = 'engagement' AND reason IS NULL"""

EXPORT_TO_TABLES = f"""
SELECT * EXCLUDE (file_path, line_no) FROM ({INGEST_USERS_CSV})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line_no DESC) = 1"""

EXPORT_TO_SEGMENTS = f"""
WITH users AS ({EXPORT_TO_TABLES}), engagement AS ({INGEST_ENGAGEMENT_CSV}) {SEGMENTED_USERS}"""
