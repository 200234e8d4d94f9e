"""DuckDB SQL equivalents of the queries in `openings`."""

from postsieve.queries import common_sql as sql

_CANONICAL = (
    "rtrim(regexp_replace(lower(trim(job_url, ' ')), '(?s)(#|[?&]utm_).*', ''), '/')"
)
_DISPLAY_COLUMNS = "job_url, title, company, location, date_posted"

_CLUSTERS_CTE = f"""
keyed AS (
    SELECT DISTINCT job_url, nullif(apply_url, '') AS link, {sql.CONTENT_KEY} AS content
    FROM board_postings WHERE job_url IS NOT NULL
),
links AS (
    SELECT a.job_url AS near, b.job_url AS far FROM keyed a JOIN keyed b USING (link)
    UNION SELECT a.job_url, b.job_url FROM keyed a JOIN keyed b USING (content)
),
reached (job_url, other) AS (
    SELECT job_url, job_url FROM keyed
    UNION SELECT job_url, far FROM reached JOIN links ON near = other
),
clusters AS (
    SELECT job_url, min(other) AS cluster_url, count(*) AS cluster_size
    FROM reached GROUP BY job_url
)"""

URL_VARIANT_GROUPS = f"""
SELECT {_CANONICAL} AS canonical_url, count(*) AS n_variants,
       count(*) FILTER (job_url IN {sql.SEEN_URLS}) AS n_in_ledger, min(job_url) AS first_variant
FROM (SELECT job_url FROM search_results UNION FROM seen_jobs)
WHERE job_url IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

UNSEEN_BY_CANONICAL_URL = f"""
WITH batches AS (
    SELECT *, {_CANONICAL} AS canonical_url FROM search_results
    QUALIFY date_posted IS NOT NULL AND seq = min(seq) OVER (PARTITION BY run_id, canonical_url)
),
seen AS (SELECT {_CANONICAL} AS canonical_url FROM seen_jobs)
SELECT seq, run_id, canonical_url, {_DISPLAY_COLUMNS} FROM batches b ANTI JOIN seen USING (canonical_url)
WHERE NOT EXISTS (FROM batches e WHERE e.canonical_url = b.canonical_url AND e.run_id < b.run_id)"""

UNSEEN_BY_CONTENT = f"""
WITH {sql.NEW_ROWS},
firsts AS (
    SELECT seq, {sql.CONTENT_KEY} AS content FROM batches
    QUALIFY content IS NULL OR row_number() OVER (PARTITION BY content ORDER BY run_id, seq) = 1
)
SELECT seq, run_id, site, {_DISPLAY_COLUMNS} FROM new_rows SEMI JOIN firsts USING (seq)"""

SITE_OVERLAP = f"""
WITH listed AS (
    SELECT {sql.CONTENT_KEY} AS content, site, min(listed_at) AS listed_at
    FROM board_postings GROUP BY 1, 2
)
SELECT a.site AS site_a, b.site AS site_b, count(*) AS n_shared,
       count(*) FILTER (a.listed_at < b.listed_at) AS n_a_first,
       count(*) FILTER (b.listed_at < a.listed_at) AS n_b_first
FROM listed a JOIN listed b ON a.content = b.content AND a.site < b.site GROUP BY 1, 2"""

DUPLICATE_CLUSTERS = f"WITH RECURSIVE {_CLUSTERS_CTE} SELECT * FROM clusters"

UNSEEN_OPENINGS = f"""
WITH RECURSIVE {_CLUSTERS_CTE}
SELECT posting_id, site, {_DISPLAY_COLUMNS}, cluster_size AS n_urls
FROM board_postings JOIN clusters USING (job_url)
WHERE date_posted IS NOT NULL
  AND cluster_url NOT IN (SELECT cluster_url FROM clusters SEMI JOIN seen_jobs USING (job_url))
QUALIFY row_number() OVER (PARTITION BY cluster_url ORDER BY posting_id) = 1"""
