"""DuckDB SQL equivalents of the queries in `searches`."""

from postsieve.queries import common_sql as sql

_FOUND_URLS_CTE = """
found AS (
    SELECT DISTINCT search_title, search_location, job_url FROM search_results
    WHERE job_url IS NOT NULL
)"""
_IN_SEARCHED_LOCATION = (
    "lower(location) IN (SELECT lower(search_location) FROM search_locations)"
)
_HAS_SEARCHED_TITLE = """
EXISTS (FROM search_titles WHERE contains(lower(title), lower(search_title)))"""

SEARCH_GRID = """
SELECT row_number() OVER (ORDER BY title_pos, location_pos) AS search_idx,
       search_title, search_location
FROM search_titles, search_locations"""

RECENT_POSTINGS = f"""
SELECT posting_id, {sql.POSTING_SELECT_LIST}, date_posted >= (as_of - to_hours(24))::DATE AS within_24h
FROM (SELECT *, {sql.AS_OF} AS as_of, 168 AS hours_old FROM {sql.DISTINCT_FEED})
WHERE {sql.ON_SEARCHED_SITE} AND {sql.IN_LOOK_BACK}"""

CAPPED_SEARCH_HITS = f"""
WITH {sql.WEEKLY_SEARCH}
SELECT title_pos, location_pos, hit_rank, search_title, search_location,
       posting_id, site, job_url, title, company, location, date_posted
FROM hits"""

SAVED_SEARCH_BATCHES = f"""
WITH user_runs AS (SELECT *, {sql.AS_OF} AS as_of FROM saved_searches), {sql.SAVED_BATCHES}
SELECT spec_id, posting_id, site, job_url, {sql.TRACKED_SELECT_LIST}, search_title, search_location
FROM user_batches"""

SEARCH_YIELD = """
WITH grid AS (
    SELECT DISTINCT run_id, search_title, search_location
    FROM scrape_runs, search_titles, search_locations
),
failed AS (SELECT DISTINCT run_id, search_title, search_location, true AS failed FROM search_errors)
SELECT run_id, search_title, search_location, count(seq) AS n_found,
       CASE WHEN count(seq) > 0 THEN 'found' WHEN bool_or(failed.failed) THEN 'error'
            ELSE 'empty' END AS status
FROM grid
LEFT JOIN search_results USING (run_id, search_title, search_location)
LEFT JOIN failed USING (run_id, search_title, search_location)
GROUP BY run_id, search_title, search_location"""

FAILED_SEARCH_RECOVERY = """
WITH windows AS (SELECT run_id, started_at - to_hours(hours_old) AS opens_at FROM scrape_runs),
failed AS (
    SELECT DISTINCT run_id, opens_at, search_title, search_location
    FROM search_errors JOIN windows USING (run_id)
),
working AS (
    SELECT w.*, search_title, search_location FROM windows w, failed EXCEPT FROM failed
)
SELECT f.run_id, f.search_title, f.search_location, min(w.run_id) AS next_ok_run_id,
       min(w.run_id) FILTER (w.opens_at <= f.opens_at) AS covering_run_id
FROM failed f LEFT JOIN working w
  ON w.search_title = f.search_title AND w.search_location = f.search_location
 AND w.run_id > f.run_id
GROUP BY ALL"""

SEARCH_ERROR_CAUSES = r"""
SELECT run_id,
       coalesce(
           nullif(lower(trim(regexp_replace(message, '[ \t\r\n]+', ' ', 'g'), ' ')), ''), 'unknown'
       ) AS cause,
       count(DISTINCT (search_title, search_location)) AS n_searches,
       count(DISTINCT search_location) AS n_locations
FROM search_errors GROUP BY 1, 2"""

CAP_LOSSES = f"""
WITH {sql.WEEKLY_SEARCH}
SELECT title_pos, location_pos, search_title, search_location, count(*) AS n_matches,
       count(*) FILTER (hit_rank > 20) AS n_cut,
       count(DISTINCT job_url) FILTER (
           hit_rank > 20 AND job_url NOT IN (SELECT job_url FROM hits WHERE job_url IS NOT NULL)
       ) AS n_lost_urls
FROM matches GROUP BY title_pos, location_pos, search_title, search_location HAVING count(*) > 20"""

SEARCH_CONTRIBUTION = f"""
WITH {sql.NEW_ROWS}, {_FOUND_URLS_CTE}
SELECT search_title, search_location, count(*) AS n_rows, count(DISTINCT job_url) AS n_urls,
       count(DISTINCT job_url) FILTER (
           job_url IN (SELECT job_url FROM found GROUP BY job_url HAVING count(*) = 1)
       ) AS n_exclusive,
       count(*) FILTER (seq IN (SELECT seq FROM new_rows)) AS n_new
FROM search_results GROUP BY search_title, search_location"""

TITLE_OVERLAP = f"""
WITH {_FOUND_URLS_CTE},
sets AS (
    SELECT search_title, job_url, count(*) OVER (PARTITION BY search_title) AS n
    FROM found GROUP BY search_title, job_url
)
SELECT a.search_title AS title_a, b.search_title AS title_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.job_url = b.job_url AND a.search_title < b.search_title
GROUP BY a.search_title, b.search_title, a.n, b.n"""

GREEDY_TITLE_COVER = f"""
WITH RECURSIVE {_FOUND_URLS_CTE},
urls AS (SELECT search_location, list(search_title) AS titles FROM found GROUP BY 1, job_url),
picks (search_location, picked, n_added, n_covered) AS (
    SELECT DISTINCT search_location, []::VARCHAR[], 0::BIGINT, 0::BIGINT FROM found
    UNION ALL
    SELECT search_location, list_append(picked, title), count(*), n_covered + count(*)
    FROM (
        SELECT search_location, picked, n_covered, unnest(titles) AS title
        FROM picks JOIN urls USING (search_location) WHERE NOT list_has_any(titles, picked)
    )
    GROUP BY search_location, picked, n_covered, title
    QUALIFY row_number() OVER (PARTITION BY search_location ORDER BY count(*) DESC, title) = 1
)
SELECT search_location, len(picked)::INT AS pick_no, picked[-1] AS search_title, n_added, n_covered
FROM picks WHERE n_added > 0"""

FEED_COVERAGE = f"""
WITH {sql.BATCHES}
SELECT job_url, min(listed_at) AS first_listed_at,
       CASE WHEN job_url IN {sql.SEEN_URLS} THEN 'already_seen'
            WHEN job_url IN (SELECT job_url FROM batches) THEN 'reported'
            WHEN job_url IN (SELECT job_url FROM search_results) THEN 'dropped_undated'
            WHEN bool_or(on_site) IS NOT true THEN 'site_not_searched'
            WHEN bool_or(on_site AND is_searched) THEN 'missed'
            ELSE 'no_matching_search' END AS outcome
FROM (
    SELECT *, {sql.ON_SEARCHED_SITE} AS on_site,
           {_IN_SEARCHED_LOCATION} AND {_HAS_SEARCHED_TITLE} AS is_searched
    FROM board_postings WHERE job_url IS NOT NULL
) GROUP BY job_url"""

UNSEARCHED_TITLES = f"""
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY n_urls DESC, title)::INT AS title_rank,
       title, n_urls
FROM (
    SELECT lower(location) AS location, lower(title) AS title, count(DISTINCT job_url) AS n_urls
    FROM board_postings
    WHERE job_url IS NOT NULL AND title <> ''
      AND {_IN_SEARCHED_LOCATION} AND NOT {_HAS_SEARCHED_TITLE}
    GROUP BY 1, 2
) QUALIFY title_rank <= 5"""

FEED_ON_SEARCHED_SITES = f"SELECT * FROM board_postings WHERE {sql.ON_SEARCHED_SITE}"

FEED_OF_LAST_DAY = f"""
SELECT * EXCLUDE (as_of, hours_old)
FROM (SELECT *, {sql.AS_OF} AS as_of, 24 AS hours_old FROM board_postings)
WHERE {sql.IN_LOOK_BACK}"""

TAGGED_POSTINGS = f"""
SELECT posting_id, {sql.BATCH_SELECT_LIST}
FROM {sql.DISTINCT_FEED}
JOIN search_locations ON lower(location) = lower(search_location)
JOIN search_titles ON contains(lower(title), lower(search_title))"""

ALL_SEARCH_HITS = f"""
SELECT title_pos, location_pos, search_title, search_location, posting_id, job_url, date_posted
FROM {sql.DISTINCT_FEED}
JOIN search_locations ON lower(location) = lower(search_location)
JOIN search_titles ON contains(lower(title), lower(search_title))"""

NEWEST_SEARCH_HITS = f"""
SELECT *, row_number() OVER (
    PARTITION BY title_pos, location_pos ORDER BY {sql.NEWEST_HIT_FIRST}
)::INT AS hit_rank
FROM ({ALL_SEARCH_HITS}) QUALIFY hit_rank <= 20"""

WEEKLY_BATCH = f"WITH {sql.WEEKLY_SEARCH} SELECT posting_id, {sql.BATCH_SELECT_LIST} FROM collected"
