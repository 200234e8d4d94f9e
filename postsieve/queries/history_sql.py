"""DuckDB SQL equivalents of the queries in `history`."""

from postsieve.queries import common_sql as sql

_DETAILS_STRUCT = f"struct_pack({sql.TRACKED_SELECT_LIST})"

POSTING_VERSIONS = f"""
WITH starts AS (
    FROM {sql.DISTINCT_FEED} WHERE job_url IS NOT NULL
    QUALIFY lag({_DETAILS_STRUCT}) OVER (PARTITION BY job_url ORDER BY listed_at, posting_id)
            IS DISTINCT FROM {_DETAILS_STRUCT}
)
SELECT job_url, row_number() OVER in_order AS version_no, posting_id, {sql.TRACKED_SELECT_LIST},
       listed_at AS valid_from, lead(listed_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY job_url ORDER BY listed_at, posting_id)"""

RUN_TO_RUN_DIFF = f"""
WITH {sql.BATCHES},
keyed AS (SELECT run_id, job_url, {_DETAILS_STRUCT} AS details FROM batches WHERE job_url IS NOT NULL),
steps AS (
    SELECT r.run_id, max(p.run_id) AS prev_run_id
    FROM scrape_runs r JOIN scrape_runs p ON p.hours_old = r.hours_old AND p.run_id < r.run_id
    GROUP BY r.run_id
),
compared AS (
    SELECT run_id, k.details AS this, p.details AS previous
    FROM keyed k FULL JOIN (
        SELECT s.run_id, job_url, details FROM steps s JOIN keyed ON keyed.run_id = s.prev_run_id
    ) p USING (run_id, job_url)
)
SELECT run_id, prev_run_id,
       count(this) FILTER (previous IS NULL) AS n_added,
       count(this) FILTER (previous IS NOT NULL) AS n_kept,
       count(this) FILTER (previous IS NOT NULL AND this IS DISTINCT FROM previous) AS n_changed,
       count(previous) FILTER (this IS NULL) AS n_gone
FROM steps LEFT JOIN compared USING (run_id) GROUP BY run_id, prev_run_id"""

LEDGER_EXPIRY_COST = f"""
WITH {sql.BATCHES},
sightings AS (
    SELECT job_url, run_id, started_at::DATE AS day FROM batches JOIN scrape_runs USING (run_id)
),
gaps AS (
    SELECT (s.day - arg_max(e.day, e.run_id))::INT AS gap_days
    FROM sightings s JOIN sightings e ON e.job_url = s.job_url AND e.run_id < s.run_id
    GROUP BY s.job_url, s.run_id, s.day
)
SELECT gap_days, count(*) AS n_returns,
       (SELECT count(*) FROM gaps longer WHERE longer.gap_days > g.gap_days) AS n_repeated
FROM gaps g GROUP BY gap_days"""

URL_PRESENCE_SPELLS = """
WITH present AS (
    SELECT job_url, run_id, count(*) AS n, dense_rank() OVER (ORDER BY run_id) AS run_no
    FROM search_results GROUP BY job_url, run_id
),
marked AS (
    SELECT *, lag(run_no) OVER (PARTITION BY job_url ORDER BY run_no)
              IS DISTINCT FROM run_no - 1 AS starts
    FROM present WHERE job_url IS NOT NULL
)
SELECT job_url, spell_no, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*) AS n_runs, sum(n)::BIGINT AS n_rows
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY job_url ORDER BY run_no) AS spell_no
    FROM marked
) GROUP BY job_url, spell_no"""
