"""Column names and schemas used by the jobs. Other columns pass through unchanged."""

POSTING_TYPES = {
    "site": "string",
    "job_url": "string",
    "title": "string",
    "company": "string",
    "location": "string",
    "job_type": "string",
    "date_posted": "date",
    "apply_url": "string",
    "is_remote": "boolean",
    "salary": "double",
    "description": "string",
}
POSTING_COLUMNS = tuple(POSTING_TYPES)
POSTING_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in POSTING_TYPES.items()
)

# Columns identifying the search that returned a row.
SEARCH_COLUMNS = ("search_title", "search_location")
BATCH_COLUMNS = (*POSTING_COLUMNS, *SEARCH_COLUMNS)

# Search results from the job boards; `seq` is a unique sequence number in arrival order.
RESULT_COLUMNS = ("seq", "run_id", *SEARCH_COLUMNS, *POSTING_COLUMNS)
RESULTS_SCHEMA = f"seq bigint, run_id bigint, search_title string, search_location string, {POSTING_SCHEMA}"
# Job board listings; rows with the same `posting_id` are duplicates.
FEED_SCHEMA = f"posting_id bigint, listed_at timestamp_ntz, {POSTING_SCHEMA}"
# Contents of a data folder, one row per file.
FILES_SCHEMA = "path string, modified_at timestamp_ntz, content string"

# Columns displayed when viewing a report and when previewing a new batch.
VIEW_COLUMNS = ("location", "job_url", "company", "title")
PREVIEW_COLUMNS = ("site", "title", "company", "location", "job_type", "date_posted")

# A change to any of these columns creates a new version of a posting.
TRACKED_COLUMNS = ("title", "company", "location", "job_type", "date_posted")
