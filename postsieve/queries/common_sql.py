"""DuckDB SQL fragments shared by the `*_sql` modules, mostly common table expressions."""

from postsieve.columns import BATCH_COLUMNS, POSTING_COLUMNS, TRACKED_COLUMNS
from postsieve.queries import common

AS_OF = f"TIMESTAMP '{common.AS_OF}'"
POSTING_SELECT_LIST = ", ".join(POSTING_COLUMNS)
BATCH_SELECT_LIST = ", ".join(BATCH_COLUMNS)
TRACKED_SELECT_LIST = ", ".join(TRACKED_COLUMNS)

SEEN_URLS = "(SELECT job_url FROM seen_jobs WHERE job_url IS NOT NULL)"
ON_SEARCHED_SITE = "site IN (SELECT site FROM search_sites WHERE site <> 'glassdoor')"
DISTINCT_FEED = "(SELECT DISTINCT * FROM board_postings)"
NEWEST_HIT_FIRST = "date_posted DESC NULLS LAST, posting_id"
NEWEST_ROW_FIRST = "date_posted DESC, job_url NULLS LAST"

CONTENT_KEY = """
CASE WHEN trim(company, ' ') <> '' AND trim(title, ' ') <> '' AND trim(location, ' ') <> ''
     THEN [lower(trim(company, ' ')), lower(trim(title, ' ')), lower(trim(location, ' '))] END"""

# Requires `as_of` and `hours_old` in addition to the feed columns.
IN_LOOK_BACK = """
listed_at <= as_of AND (
    date_posted IS NULL
    OR date_posted BETWEEN (as_of - to_hours(hours_old))::DATE AND as_of::DATE
)"""

BATCHES = """
batches AS (
    FROM search_results
    WHERE seq IN (SELECT min(seq) FROM search_results GROUP BY run_id, job_url)
      AND date_posted IS NOT NULL
)"""

NEW_ROWS = f"""{BATCHES},
new_rows AS (
    FROM batches b
    WHERE NOT EXISTS (FROM seen_jobs s WHERE s.job_url = b.job_url)
      AND NOT EXISTS (FROM batches e WHERE e.job_url = b.job_url AND e.run_id < b.run_id)
)"""

# Requires a `runs (run_id, as_of, hours_old)` table.
SEARCHED = f"""
matches AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, title_pos, location_pos ORDER BY {NEWEST_HIT_FIRST}
    )::INT AS hit_rank
    FROM {DISTINCT_FEED}
    JOIN search_locations ON lower(location) = lower(search_location)
    JOIN search_titles ON contains(lower(title), lower(search_title))
    JOIN runs ON {IN_LOOK_BACK}
    WHERE {ON_SEARCHED_SITE}
),
hits AS (FROM matches WHERE hit_rank <= 20),
collected AS (
    FROM hits
    QUALIFY date_posted IS NOT NULL AND row_number() OVER (
        PARTITION BY run_id, job_url ORDER BY title_pos, location_pos, hit_rank
    ) = 1
)"""
DAILY_SEARCH = (
    f"runs (run_id, as_of, hours_old) AS (VALUES (1, {AS_OF}, 24)), {SEARCHED}"
)
WEEKLY_SEARCH = (
    f"runs (run_id, as_of, hours_old) AS (VALUES (1, {AS_OF}, 168)), {SEARCHED}"
)

# Requires a `user_runs` table: the saved searches with an added `as_of` column.
SAVED_BATCHES = f"""
user_titles AS (
    SELECT *, unnest(titles) AS search_title, generate_subscripts(titles, 1) AS title_pos
    FROM user_runs WHERE hours_old IN (24, 168)
),
user_searches AS (
    SELECT *, unnest(locations) AS search_location,
           generate_subscripts(locations, 1) AS location_pos
    FROM user_titles
),
user_hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY spec_id, as_of, title_pos, location_pos ORDER BY {NEWEST_HIT_FIRST}
    ) AS hit_rank
    FROM user_searches JOIN {DISTINCT_FEED} ON lower(location) = lower(search_location)
    WHERE contains(lower(title), lower(search_title)) AND {IN_LOOK_BACK}
      AND list_contains(sites, site) AND site <> 'glassdoor'
    QUALIFY hit_rank <= coalesce(results_per_search, 20)
),
user_batches AS (
    FROM user_hits
    QUALIFY date_posted IS NOT NULL AND row_number() OVER (
        PARTITION BY spec_id, as_of, job_url ORDER BY title_pos, location_pos, hit_rank
    ) = 1
)"""

# A token is a field plus its trailing comma or newline, or an unclosed quote through end of file.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]|"")*$'
_TOKEN_PATTERN = rf'{_OPEN_QUOTE_PATTERN}|(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]'
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]|"")*)"(.*)$'
_NAMED_VALUES = ", ".join(
    f"vals[list_position(header, '{name}')] AS {name}" for name in BATCH_COLUMNS
)

CSV_RECORDS = rf"""
tokens AS (
    SELECT path, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT path, regexp_extract_all(
            regexp_replace(content, '^\x{{FEFF}}', '') || chr(13) || chr(10), '{_TOKEN_PATTERN}'
        ) AS found
        FROM csv_files
    )
),
fields AS (
    SELECT path, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           regexp_full_match(token, '{_OPEN_QUOTE_PATTERN}') AS is_open,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY path ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no
    FROM tokens
),
lines AS (
    SELECT path, line_no, bool_or(is_open) AS is_open, list(nullif(
        CASE WHEN prefix(field, '"')
             THEN replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                  || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2)
             ELSE field END, '') ORDER BY token_no) AS vals
    FROM fields GROUP BY path, line_no HAVING count(*) > 1 OR max(field) <> ''
),
files AS (
    SELECT path, modified_at, header, header_no,
           regexp_full_match(path, 'raw/jobs_[^/]*\.csv') AS is_raw,
           regexp_full_match(path, 'output/jobs_new_[^/]*\.csv') AS is_output,
           CASE WHEN header_no IS NULL THEN 'empty'
                WHEN is_open OR widest > len(header) THEN 'malformed'
                WHEN list_contains(header, 'job_url') THEN 'ok'
                ELSE 'no_key' END AS status
    FROM csv_files LEFT JOIN (
        SELECT path, min(line_no) AS header_no, arg_min(vals, line_no) AS header,
               max(len(vals)) AS widest, bool_or(is_open) AS is_open
        FROM lines GROUP BY path
    ) USING (path)
),
records AS (
    SELECT path, modified_at, is_raw, is_output, header, vals, {_NAMED_VALUES}
    FROM files JOIN lines USING (path) WHERE status = 'ok' AND line_no > header_no
),
raw_urls AS (
    SELECT DISTINCT path, modified_at, job_url FROM records WHERE is_raw AND job_url IS NOT NULL
)"""

NEW_RECORDS = f"""{CSV_RECORDS},
new_records AS (
    FROM records r
    WHERE is_raw
      AND NOT EXISTS (FROM seen_jobs s WHERE s.job_url = r.job_url)
      AND NOT EXISTS (
          FROM raw_urls e
          WHERE e.job_url = r.job_url AND (e.modified_at, e.path) < (r.modified_at, r.path)
      )
)"""

BATCH_LABEL = "'jobs_' || hours_old || 'h_' || strftime(started_at, '%Y-%m-%d_%H-%M')"
REPORT_LABEL = "'jobs_new_' || strftime(started_at, '%Y-%m-%d_%H-%M')"
