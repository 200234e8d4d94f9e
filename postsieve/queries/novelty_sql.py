"""DuckDB SQL equivalents of the queries in `novelty`."""

from postsieve.queries import common_sql as sql

NEW_IN_LATEST_RUN = f"""
WITH {sql.NEW_ROWS}
SELECT * FROM new_rows WHERE run_id = (SELECT max(run_id) FROM search_results)
ORDER BY {sql.NEWEST_ROW_FIRST}"""

UNSEEN_RAW_ROWS = f"SELECT * FROM search_results WHERE job_url IS NULL OR job_url NOT IN {sql.SEEN_URLS}"

ALREADY_SEEN_ROWS = f"""
WITH {sql.NEW_ROWS}
SELECT b.seq, b.run_id, job_url, b.title, b.company, b.date_posted,
       CASE WHEN n.run_id IS NULL THEN 'ledger' ELSE 'run' END AS seen_in, n.run_id AS first_run_id
FROM batches b LEFT JOIN new_rows n USING (job_url) WHERE b.seq NOT IN (SELECT seq FROM new_rows)"""

NOVELTY_SUMMARY = f"""
WITH {sql.NEW_ROWS},
known AS (SELECT job_url, run_id FROM batches UNION ALL SELECT job_url, NULL FROM seen_jobs)
SELECT run_id, n_total, n_total - n_new AS n_seen, n_new, ledger_before, ledger_after FROM (
    SELECT run_id,
           (SELECT count(*) FROM batches b WHERE b.run_id = r.run_id) AS n_total,
           (SELECT count(*) FROM new_rows n WHERE n.run_id = r.run_id) AS n_new,
           (SELECT count(DISTINCT job_url) FROM known k
            WHERE k.run_id IS NULL OR k.run_id < r.run_id) AS ledger_before,
           (SELECT count(DISTINCT job_url) FROM known k
            WHERE k.run_id IS NULL OR k.run_id <= r.run_id) AS ledger_after
    FROM (SELECT run_id FROM scrape_runs UNION SELECT run_id FROM search_results) r
)"""

NEWEST_FIRST_LISTING = f"""
WITH {sql.NEW_ROWS}
SELECT row_number() OVER (ORDER BY {sql.NEWEST_ROW_FIRST}, seq) AS row_no,
       seq, date_posted, location, job_url, company, title
FROM new_rows"""

DISCOVERY_LAG = f"""
WITH {sql.NEW_ROWS}
SELECT site, lag_days, count(*) AS n_new, max(share) AS cumulative_share FROM (
    SELECT site, (started_at::DATE - date_posted)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY site ORDER BY started_at::DATE - date_posted) AS share
    FROM new_rows JOIN scrape_runs USING (run_id)
) GROUP BY site, lag_days"""

CATCH_UP_GAIN = f"""
WITH {sql.NEW_ROWS},
judged AS (
    SELECT run_id, EXISTS (
        FROM scrape_runs d
        WHERE d.hours_old = 24 AND d.run_id < n.run_id
          AND d.started_at::DATE - n.date_posted IN (0, 1)
    ) AS covered
    FROM new_rows n
)
SELECT run_id, count(covered) AS n_new, count(*) FILTER (covered) AS n_missed,
       count(*) FILTER (NOT covered) AS n_uncovered
FROM scrape_runs LEFT JOIN judged USING (run_id) WHERE hours_old = 168 GROUP BY run_id"""

NEW_POSTINGS_ROLLUP = f"""
WITH {sql.NEW_ROWS}
SELECT (3 - grouping(search_location) - grouping(site) - grouping(job_type))::INT AS depth,
       search_location, site, job_type, count(*) AS n_new, count(DISTINCT company) AS n_companies
FROM new_rows GROUP BY ROLLUP (search_location, site, job_type)"""

TOP_HIRING_COMPANIES = f"""
WITH {sql.NEW_ROWS}
SELECT search_location, row_number() OVER (
           PARTITION BY search_location ORDER BY count(*) DESC, company_key
       )::INT AS company_rank,
       company_key, count(*) AS n_new, max(date_posted) AS latest_posted
FROM (SELECT *, lower(trim(company, ' ')) AS company_key FROM new_rows)
WHERE company_key <> '' GROUP BY search_location, company_key QUALIFY company_rank <= 5"""

POSTING_TREND = f"""
WITH {sql.NEW_ROWS},
daily AS (SELECT search_location, date_posted, count(*) AS n FROM new_rows GROUP BY ALL)
SELECT search_location, d.date_posted, d.n AS n_new,
       sum(e.n) FILTER (d.date_posted - e.date_posted BETWEEN 0 AND 6)::BIGINT AS n_week,
       coalesce(sum(e.n) FILTER (d.date_posted - e.date_posted BETWEEN 7 AND 13), 0)::BIGINT
           AS n_prev_week
FROM daily d JOIN daily e USING (search_location) GROUP BY search_location, d.date_posted, d.n"""

RESULT_URLS = "SELECT job_url FROM search_results WHERE job_url IS NOT NULL"

DISTINCT_RESULT_URLS = f"SELECT DISTINCT job_url FROM ({RESULT_URLS})"

LEDGER_WITH_RESULTS = f"{RESULT_URLS} UNION FROM {sql.SEEN_URLS}"

LEDGER_WITH_REPORTS = f"""
WITH {sql.BATCHES} SELECT job_url FROM batches WHERE job_url IS NOT NULL UNION FROM {sql.SEEN_URLS}"""
