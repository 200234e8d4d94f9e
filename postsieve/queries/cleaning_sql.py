"""DuckDB reference SQL for the `cleaning` queries."""

from postsieve.queries import common_sql as sql

_UNION_COLUMNS = f"seq, run_id, search_title, search_location, posting_id, listed_at, {sql.POSTING_SELECT_LIST}"
_UNIONED_SOURCES = """(
    SELECT 0 AS source_pos, 'search_results' AS source, * FROM search_results
    UNION ALL BY NAME SELECT 1 AS source_pos, 'board_postings' AS source, * FROM board_postings
)"""
_WITH_FIRST_SEQ = """(
    SELECT *, min(seq) OVER (PARTITION BY run_id, job_url) AS first_seq FROM search_results
)"""
_PREVIEW_COLUMNS = "site, title, company, location, job_type, date_posted"

MERGE_POSTING_SOURCES = f"""
SELECT source, {_UNION_COLUMNS} FROM {_UNIONED_SOURCES}
QUALIFY date_posted IS NOT NULL
    AND row_number() OVER (PARTITION BY job_url ORDER BY source_pos, seq, posting_id) = 1"""

CLEAN_STATS = f"""
SELECT run_id, count(seq) AS n_in, count(*) FILTER (seq > first_seq) AS n_duplicates,
       count(*) FILTER (seq = first_seq AND date_posted IS NULL) AS n_undated,
       count(*) FILTER (seq = first_seq AND date_posted IS NOT NULL) AS n_out
FROM scrape_runs FULL JOIN {_WITH_FIRST_SEQ} USING (run_id) GROUP BY run_id"""

PREVIEW_NEWEST = f"""
WITH {sql.BATCHES}
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY {sql.NEWEST_ROW_FIRST})::INT AS row_no,
       {_PREVIEW_COLUMNS}
FROM batches QUALIFY row_no <= 10"""

DROPPED_ROWS = f"""
SELECT seq, run_id, job_url, search_title, search_location,
       CASE WHEN seq > first_seq THEN 'duplicate' ELSE 'undated' END AS reason,
       nullif(first_seq, seq) AS first_seq
FROM {_WITH_FIRST_SEQ} WHERE seq > first_seq OR date_posted IS NULL"""

LOST_DATED_POSTINGS = f"""
WITH {sql.BATCHES},
lost AS (
    SELECT run_id, job_url, min(first_seq) AS undated_seq, min(seq) AS dated_seq,
           arg_min(date_posted, seq) AS date_posted
    FROM {_WITH_FIRST_SEQ} r ANTI JOIN batches USING (run_id, job_url)
    WHERE job_url IS NOT NULL AND date_posted IS NOT NULL GROUP BY run_id, job_url
)
SELECT *, (
    SELECT min(run_id) FROM batches b WHERE b.job_url = l.job_url AND b.run_id > l.run_id
) AS recovered_run_id
FROM lost l"""

SITE_DATA_QUALITY = """
SELECT run_id, site, count(*) AS n_rows,
       count(*) FILTER (job_url IS NULL) AS n_no_url,
       count(*) FILTER (date_posted IS NULL) AS n_undated,
       count(*) FILTER (date_posted > started_at::DATE) AS n_future,
       count(*) FILTER (date_posted < (started_at - to_hours(hours_old))::DATE) AS n_stale,
       count(*) FILTER (
           title IS NULL OR NOT contains(lower(title), lower(search_title))
       ) AS n_off_title,
       count(*) FILTER (lower(location) IS DISTINCT FROM lower(search_location)) AS n_off_location
FROM search_results LEFT JOIN scrape_runs USING (run_id) GROUP BY run_id, site"""

RESULTS_THEN_FEED = f"SELECT source_pos, {_UNION_COLUMNS} FROM {_UNIONED_SOURCES}"

FIRST_ROW_PER_URL = (
    f"SELECT * EXCLUDE (first_seq) FROM {_WITH_FIRST_SEQ} WHERE seq = first_seq"
)

DATED_RESULTS = "SELECT * FROM search_results WHERE date_posted IS NOT NULL"

BATCHES_NEWEST_FIRST = (
    f"WITH {sql.BATCHES} SELECT * FROM batches ORDER BY {sql.NEWEST_ROW_FIRST}"
)

NEWEST_OVERALL = f"""
SELECT {_PREVIEW_COLUMNS} FROM search_results
WHERE seq IN (SELECT min(seq) FROM search_results GROUP BY job_url) AND date_posted IS NOT NULL
ORDER BY {sql.NEWEST_ROW_FIRST} LIMIT 10"""

BATCHES_AT_A_GLANCE = (
    f"WITH {sql.BATCHES} SELECT location, job_url, company, title FROM batches"
)

LABELLED_BATCH_ROWS = f"""
WITH {sql.BATCHES}
SELECT seq, run_id, job_url, {sql.BATCH_LABEL} AS batch_label
FROM batches LEFT JOIN scrape_runs USING (run_id)"""
