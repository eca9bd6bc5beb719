"""Explicit schemas for the inputs and for tables shared between jobs."""

# One raw response from the paginated feed. Rows with the same run_id and page are duplicates.
FEED_PAGES = "run_id bigint, page bigint, status int, fetched_at timestamp, body string"

# One raw response to a full-article request. Rows with the same request_id are duplicates.
ARTICLE_DETAILS = (
    "request_id bigint, id bigint, status int, fetched_at timestamp, doc string"
)

# The article store: the full document, with the fields that scans need extracted into columns.
# field_stamps holds the position of the last applied update for each field and source; it is
# null until an article is updated.
ARTICLES = (
    "id bigint, tags string, tag_list array<string>, published_at string, doc string, "
    "field_stamps map<string, map<string, array<bigint>>>"
)
ARTICLES_WITH_TAG_ARRAYS = ARTICLES.replace("tags string", "tags array<string>")

# Full articles that predate the store.
ARCHIVED_ARTICLES = "id bigint, tags string, body_text string"

# The article topic. batch_id is the index of the five-second interval in which a message arrived.
ARTICLE_MESSAGES = "msg_offset bigint, msg_key string, msg_value string, batch_id bigint, sent_at timestamp"

# The article topic as written by the ingest job, with lineage headers for each record.
FEED_MESSAGES = f"{ARTICLE_MESSAGES}, run_id bigint, page bigint, pos bigint, id bigint"

# The count topic, which holds the published top tags.
COUNT_MESSAGES = (
    "msg_offset bigint, msg_key string, msg_value string, sent_at timestamp"
)

# The count topic as written by the trending job, with batch and rank headers.
RANKED_COUNT_MESSAGES = f"{COUNT_MESSAGES}, batch_id bigint, rank bigint"

# Ranking snapshots. A ranking too long for one row is split across rows with the same snapshot_id;
# first_rank is the rank at which a row's list starts, and null means 1.
SNAPSHOTS = (
    "snapshot_id bigint, analysis_type string, analysis_date timestamp, total_tags bigint, "
    "tag_counts array<struct<tag: string, count: bigint>>, first_rank bigint"
)

# Lines of CSV ranking exports. Rows with the same export_id and line_no are duplicates.
RANKING_CSV_LINES = "export_id bigint, line_no bigint, line_text string"
