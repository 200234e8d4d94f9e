"""DuckDB SQL equivalents of the queries in `files`."""

from postsieve.columns import BATCH_COLUMNS, POSTING_TYPES
from postsieve.queries import common_sql as sql
from postsieve.queries.files import FILTERED_COLUMNS

_FILTERED_SELECT_LIST = ", ".join(FILTERED_COLUMNS)
_LATEST_PATH_TEMPLATE = (
    "(SELECT path FROM files WHERE {} ORDER BY modified_at DESC, path DESC LIMIT 1)"
)
_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in BATCH_COLUMNS
    if POSTING_TYPES.get(name, "string") == "string"
)

REBUILD_LEDGER = (
    f"WITH {sql.CSV_RECORDS} SELECT job_url FROM raw_urls UNION FROM {sql.SEEN_URLS}"
)

FILTER_LATEST_FILE = f"""
WITH {sql.CSV_RECORDS}
SELECT {_FILTERED_SELECT_LIST} FROM records ANTI JOIN seen_jobs USING (job_url)
WHERE path = {_LATEST_PATH_TEMPLATE.format("is_raw")}"""

FILTER_FILE_BACKLOG = (
    f"WITH {sql.NEW_RECORDS} SELECT path, {_FILTERED_SELECT_LIST} FROM new_records"
)

VIEW_LATEST_OUTPUT = f"""
WITH {sql.CSV_RECORDS}
SELECT location, job_url, company, title FROM records
WHERE path = {_LATEST_PATH_TEMPLATE.format("is_output")}
  AND list_has_all(header, ['location', 'company', 'title'])"""

VIEW_ALL_OUTPUTS = f"""
WITH {sql.CSV_RECORDS}
SELECT location, job_url, company, title, path FROM records WHERE is_output"""

IMPORT_CSV_HISTORY = rf"""
WITH {sql.CSV_RECORDS}
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date_posted, '\d{{4}}-\d\d-\d\d')
         THEN try_cast(date_posted AS DATE) END AS date_posted,
    CASE lower(is_remote) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_remote,
    CASE WHEN regexp_full_match(salary, '-?\d+(\.\d+)?') THEN salary::DOUBLE END AS salary
)
FROM (SELECT path, {sql.BATCH_SELECT_LIST} FROM records WHERE is_raw)"""

AUDIT_CSV_FILES = f"""
WITH {sql.CSV_RECORDS},
counted AS (
    SELECT path, count(vals) AS n_records,
           count(*) FILTER (len(vals) < len(r.header)) AS n_short,
           count(vals) - count(job_url) AS n_no_url
    FROM files f LEFT JOIN records r USING (path)
    WHERE status = 'ok' AND (f.is_raw OR f.is_output) GROUP BY path
)
SELECT path, CASE WHEN is_raw OR is_output THEN status ELSE 'ignored' END AS status,
       n_records, n_short, n_no_url
FROM files LEFT JOIN counted USING (path)"""

SOURCE_BREAKDOWN = f"""
WITH {sql.CSV_RECORDS}
SELECT 'file' AS kind, path AS source, count(job_url) AS n_urls, 1::BIGINT AS n_files
FROM files LEFT JOIN raw_urls USING (path) WHERE is_raw AND status = 'ok' GROUP BY path
UNION ALL
SELECT 'raw', 'raw', count(DISTINCT job_url), (SELECT count(*) FROM files WHERE is_raw)
FROM raw_urls
UNION ALL SELECT 'ledger', 'ledger', count(DISTINCT job_url), NULL FROM seen_jobs
UNION ALL
SELECT 'total', 'total', count(*), NULL FROM (SELECT job_url FROM raw_urls UNION FROM {sql.SEEN_URLS})"""

CSV_HEADER_DRIFT = f"""
WITH {sql.CSV_RECORDS},
usable AS (FROM files WHERE is_raw AND status = 'ok'),
placed AS (
    SELECT DISTINCT path, modified_at, column_name, list_position(header, column_name) AS place
    FROM (SELECT *, unnest(header) AS column_name FROM usable) WHERE column_name IS NOT NULL
)
SELECT column_name, count(DISTINCT path) AS n_files,
       (SELECT count(*) FROM usable) - count(DISTINCT path) AS n_files_without,
       min(place) AS min_position, max(place) AS max_position, count(vals[place]) AS n_values,
       min(p.modified_at) AS first_modified, max(p.modified_at) AS last_modified
FROM placed p LEFT JOIN records USING (path) GROUP BY column_name"""

REMOVABLE_RAW_FILES = f"""
WITH {sql.CSV_RECORDS},
held AS (
    SELECT path, job_url, job_url NOT IN {sql.SEEN_URLS} AS unrecorded,
           count(*) OVER (PARTITION BY job_url) AS n_holders
    FROM raw_urls
)
SELECT path, count(job_url) AS n_urls, count(*) FILTER (unrecorded) AS n_unrecorded,
       count(*) FILTER (unrecorded AND n_holders = 1) AS n_only_here, n_unrecorded = 0 AS removable
FROM files LEFT JOIN held USING (path) WHERE is_raw AND status = 'ok' GROUP BY path"""

RECONCILE_LEDGER = f"""
WITH {sql.CSV_RECORDS},
sources AS (
    SELECT job_url, 'ledger' AS source FROM seen_jobs
    UNION SELECT job_url, 'raw' FROM records WHERE is_raw
    UNION SELECT job_url, 'output' FROM records WHERE is_output
    UNION SELECT job_url, 'results' FROM search_results
)
SELECT *, count(*) AS n_urls FROM (
    SELECT bool_or(source = 'ledger') AS in_ledger, bool_or(source = 'raw') AS in_raw,
           bool_or(source = 'output') AS in_output, bool_or(source = 'results') AS in_results
    FROM sources WHERE job_url IS NOT NULL GROUP BY job_url
) GROUP BY ALL"""

UNREPORTED_URLS = f"""
WITH {sql.CSV_RECORDS}
SELECT job_url, count(*) AS n_files, first(path ORDER BY modified_at, path) AS first_path,
       min(modified_at) AS first_modified
FROM raw_urls
ANTI JOIN (FROM seen_jobs UNION SELECT job_url FROM records WHERE is_output) USING (job_url)
GROUP BY job_url"""

EXPORT_BATCHES_CSV = (
    f"WITH {sql.BATCHES} SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM batches"
)

LEDGER_CSV_ROUND_TRIP = "SELECT DISTINCT job_url FROM seen_jobs WHERE job_url <> ''"

LEDGER_URLS = f"SELECT job_url FROM {sql.SEEN_URLS}"

RESULT_URLS_AS_LEDGER = (
    "SELECT DISTINCT job_url FROM search_results WHERE job_url IS NOT NULL"
)

LARGEST_RAW_FILE = f"""
WITH {sql.CSV_RECORDS}
SELECT {sql.BATCH_SELECT_LIST} FROM records WHERE path = (
    SELECT path FROM records WHERE is_raw GROUP BY path ORDER BY count(*) DESC, path LIMIT 1
)"""

LATEST_RAW_FILE = f"""
WITH {sql.CSV_RECORDS}
SELECT {sql.BATCH_SELECT_LIST} FROM records WHERE path = {_LATEST_PATH_TEMPLATE.format("is_raw")}"""

SKIPPED_RAW_FILES = f"""
WITH {sql.CSV_RECORDS} SELECT path, status FROM files WHERE is_raw AND status <> 'ok'"""

_ROUND_TRIP_COLUMNS = ", ".join(
    (
        f"nullif({name}, '') AS {name}"
        if POSTING_TYPES.get(name, "string") == "string"
        else name
    )
    for name in BATCH_COLUMNS
)

PUBLISH_DATA_FOLDER = f"""
WITH results AS (
    SELECT seq, run_id, {_ROUND_TRIP_COLUMNS} FROM search_results SEMI JOIN scrape_runs USING (run_id)
),
batches AS (
    FROM results
    WHERE seq IN (SELECT min(seq) FROM results GROUP BY run_id, job_url) AND date_posted IS NOT NULL
),
contents AS (
    SELECT *, true AS is_raw FROM batches
    UNION ALL
    SELECT *, false FROM batches b
    WHERE NOT EXISTS (FROM seen_jobs s WHERE s.job_url = b.job_url)
      AND NOT EXISTS (FROM batches e WHERE e.job_url = b.job_url AND e.run_id < b.run_id)
),
paths AS (
    SELECT path, prefix(path, 'raw/') AS is_raw, max(run_id) AS run_id
    FROM (
        SELECT run_id,
               unnest(['raw/' || {sql.BATCH_LABEL}, 'output/' || {sql.REPORT_LABEL}])
                   || '.csv' AS path
        FROM scrape_runs SEMI JOIN results USING (run_id)
    )
    GROUP BY path
),
urls AS (SELECT job_url FROM seen_jobs UNION SELECT job_url FROM batches),
written AS (
    SELECT path, seq IS NOT NULL AS is_record, {sql.BATCH_SELECT_LIST}
    FROM paths LEFT JOIN contents USING (run_id, is_raw)
    UNION ALL BY NAME
    SELECT path, job_url IS NOT NULL AS is_record, job_url
    FROM (SELECT 'seen_jobs.csv' AS path) LEFT JOIN urls ON job_url <> ''
)
SELECT path,
       CASE WHEN is_record
            THEN row_number() OVER (PARTITION BY path ORDER BY {sql.NEWEST_ROW_FIRST})
       END AS record_no,
       {sql.BATCH_SELECT_LIST}
FROM written"""
