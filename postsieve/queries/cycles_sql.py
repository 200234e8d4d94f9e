"""DuckDB reference SQL for the `cycles` queries."""

from postsieve.queries import common_sql as sql

_NEVER_SEEN = f"""
(job_url IS NULL OR job_url NOT IN (FROM {sql.SEEN_URLS} UNION SELECT job_url FROM raw_urls))"""

RUN_CYCLE_24H = f"""
WITH {sql.DAILY_SEARCH}, {sql.CSV_RECORDS}
SELECT posting_id, {sql.BATCH_SELECT_LIST} FROM collected WHERE {_NEVER_SEEN}"""

RUN_CYCLE_7D = f"""
WITH {sql.WEEKLY_SEARCH}, {sql.CSV_RECORDS}
SELECT posting_id, {sql.BATCH_SELECT_LIST} FROM collected WHERE {_NEVER_SEEN}"""

WEEKLY_AFTER_DAILY = f"""
WITH runs (run_id, as_of, hours_old) AS (
    VALUES (1::BIGINT, {sql.AS_OF}, 24), (2, {sql.AS_OF}, 168)
),
{sql.SEARCHED}, {sql.CSV_RECORDS}
SELECT run_id, posting_id, {sql.BATCH_SELECT_LIST} FROM collected c
WHERE {_NEVER_SEEN}
  AND NOT EXISTS (FROM collected e WHERE e.job_url = c.job_url AND e.run_id < c.run_id)"""

COLLECT_BATCHES = f"""
WITH runs AS (SELECT *, started_at AS as_of FROM scrape_runs WHERE hours_old IN (24, 168)),
{sql.SEARCHED}
SELECT run_id, {sql.BATCH_LABEL} AS batch_label, posting_id, {sql.BATCH_SELECT_LIST} FROM collected"""

RUN_CYCLE_LOG = f"""
WITH runs AS (SELECT *, started_at AS as_of FROM scrape_runs WHERE hours_old IN (24, 168)),
{sql.SEARCHED},
found AS (
    SELECT run_id, count(*) AS n_hits, count(DISTINCT (title_pos, location_pos)) AS n_searches,
           count(DISTINCT [job_url]) AS n_urls
    FROM hits GROUP BY run_id
),
kept AS (
    SELECT run_id, count(*) AS n_kept, count(*) FILTER (
        job_url IN (FROM {sql.SEEN_URLS})
        OR EXISTS (FROM collected e WHERE e.job_url = c.job_url AND e.run_id < c.run_id)
    ) AS n_held
    FROM collected c GROUP BY run_id
)
SELECT run_id, started_at, {sql.BATCH_LABEL} AS batch_label, {sql.REPORT_LABEL} AS report_label,
       (SELECT count(*) FROM search_titles) * (SELECT count(*) FROM search_locations)
           - coalesce(n_searches, 0) AS n_empty_searches,
       coalesce(n_hits, 0) AS n_found, coalesce(n_hits - n_urls, 0) AS n_duplicates,
       coalesce(n_urls, 0) - coalesce(n_kept, 0) AS n_undated,
       coalesce(n_held, 0) AS n_seen, coalesce(n_kept - n_held, 0) AS n_new
FROM runs LEFT JOIN found USING (run_id) LEFT JOIN kept USING (run_id)"""

RETRY_FAILED_SEARCHES = f"""
WITH {sql.BATCHES},
retries AS (
    SELECT DISTINCT run_id, search_title, search_location, started_at AS as_of, hours_old
    FROM search_errors JOIN scrape_runs USING (run_id)
),
hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, search_title, search_location ORDER BY {sql.NEWEST_HIT_FIRST}
    ) AS hit_rank
    FROM retries JOIN {sql.DISTINCT_FEED} ON lower(location) = lower(search_location)
    WHERE contains(lower(title), lower(search_title))
      AND {sql.ON_SEARCHED_SITE} AND {sql.IN_LOOK_BACK}
    QUALIFY hit_rank <= 20
),
known AS (SELECT job_url FROM seen_jobs UNION SELECT job_url FROM batches)
SELECT run_id, search_title, search_location, posting_id, {sql.POSTING_SELECT_LIST},
       NOT EXISTS (FROM known WHERE known.job_url = hits.job_url) AS recovered
FROM hits
QUALIFY date_posted IS NOT NULL AND row_number() OVER (
    PARTITION BY job_url ORDER BY run_id, search_title, search_location, hit_rank
) = 1"""

CLEAN_SEARCH_RESULTS = f"""
WITH {sql.BATCHES}
SELECT batches.*, {sql.BATCH_LABEL} AS batch_label FROM batches LEFT JOIN scrape_runs USING (run_id)
"""

FIRST_RUN = """
SELECT * FROM search_results
WHERE seq IN (SELECT min(seq) FROM search_results GROUP BY job_url) AND date_posted IS NOT NULL"""

REPLAY_RUNS = f"WITH {sql.NEW_ROWS} SELECT * FROM new_rows"

ADVANCE_LEDGER = f"""
WITH {sql.NEW_ROWS}
SELECT job_url, NULL::BIGINT AS first_run_id FROM {sql.SEEN_URLS}
UNION SELECT job_url, run_id FROM new_rows WHERE job_url IS NOT NULL"""

COMPACT_LEDGER = f"""
SELECT job_url, NULL::DATE AS first_day FROM {sql.SEEN_URLS}
UNION
SELECT job_url, min(listed_at)::DATE FROM board_postings ANTI JOIN seen_jobs USING (job_url)
WHERE job_url IS NOT NULL GROUP BY job_url"""

CYCLE_ON_DAILY_FEED = f"""
WITH {sql.DAILY_SEARCH}
SELECT posting_id, {sql.BATCH_SELECT_LIST} FROM collected ANTI JOIN seen_jobs USING (job_url)"""

UPSERT_CURRENT_POSTINGS = f"""
WITH {sql.BATCHES}
SELECT {sql.POSTING_SELECT_LIST}, first_run_id, last_run_id, n_runs
FROM batches JOIN (
    SELECT job_url, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_runs
    FROM batches GROUP BY job_url
) USING (job_url)
WHERE run_id = last_run_id"""

SAVED_SEARCH_CYCLES = f"""
WITH user_runs AS (
    SELECT *, {sql.AS_OF} - to_days(unnest([2, 1, 0])) AS as_of FROM saved_searches
), {sql.SAVED_BATCHES}
SELECT spec_id, as_of, posting_id, job_url, title, company, location, date_posted
FROM user_batches b
WHERE NOT EXISTS (
    FROM user_batches e WHERE e.spec_id = b.spec_id AND e.job_url = b.job_url AND e.as_of < b.as_of
)"""

STORED_BATCHES = f"WITH {sql.BATCHES} SELECT * FROM batches"

STORED_REPORTS = REPLAY_RUNS

FILTER_LATEST_BATCH = f"""
WITH {sql.BATCHES}
SELECT * FROM batches ANTI JOIN seen_jobs USING (job_url)
WHERE run_id = (SELECT max(run_id) FROM search_results)"""
