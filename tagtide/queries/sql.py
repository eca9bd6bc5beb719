"""Shared SQL fragments for the DuckDB reference queries that tests compare the reports against.

DuckDB differs from the library in two edge cases, which the tests cover with a pure Python model:
it rejects trailing text after a JSON value, and its lowercasing ignores context (final sigma).
"""


def normalize_tag(expr: str) -> str:
    """Return SQL that lowercases and trims a tag."""
    return rf"regexp_replace(lower({expr}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a strict `YYYY-MM-DDTHH:MM:SSZ` timestamp, or NULL if invalid."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ') "
        f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def json_integer(expr: str) -> str:
    """Return SQL that extracts a 64-bit JSON integer, or NULL for other values."""
    return f"CASE WHEN json_type({expr}) LIKE '%BIGINT' THEN TRY_CAST({expr} AS BIGINT) END"


def string(expr: str) -> str:
    """Return SQL that extracts a JSON string, or NULL for other values."""
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN json_extract_string({expr}, '$') END"


def json_scalar_text(expr: str) -> str:
    """Return SQL that extracts a JSON string, number or boolean as text."""
    return (
        f"CASE WHEN json_type({expr}) NOT IN ('ARRAY', 'OBJECT') "
        f"THEN json_extract_string({expr}, '$') END"
    )


def json_string_array(expr: str) -> str:
    """Return SQL that extracts a JSON array of strings as a list, or NULL for other values."""
    return (
        f"CASE WHEN json_type({expr}) = 'ARRAY' "
        f"AND list_has_all(['VARCHAR'], json_type({expr}, '$[*]')) "
        f"THEN json_extract_string({expr}, '$[*]') END"
    )


def stored_tags(expr: str) -> str:
    """Return SQL that converts a JSON `tags` value to the store's comma-separated format."""
    return f"coalesce({json_scalar_text(expr)}, {array_join(json_string_array(expr), ', ')})"


def array_join(expr: str, separator: str) -> str:
    """Return SQL that joins a list with `separator`. An empty list yields an empty string."""
    return f"CASE WHEN len({expr}) = 0 THEN '' ELSE array_to_string({expr}, '{separator}') END"


def field(path: str) -> str:
    """Return SQL that extracts the JSON field at `path` from the `parsed` column."""
    return f"json_extract(parsed, '$.{path}')"


def with_parsed_json(relation: str, column: str) -> str:
    """Return a subquery that adds `column` as `parsed`, NULL for invalid JSON or duplicate keys."""
    return f"""(
    SELECT * EXCLUDE (candidate),
           CASE WHEN list_bool_and([len(names) = list_unique(names)
                                    FOR names IN json_keys('[' || candidate || ']', '$.**')])
                THEN candidate END AS parsed
    FROM (SELECT *, CASE WHEN json_valid({column}) THEN {column} END AS candidate FROM {relation}))"""


LAST_UPDATED = "strftime(analysis_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S UTC')"
HOUR_START = "to_timestamp(floor(epoch(sent_at) / 3600) * 3600)"

# `pieces`, `written`, `dated`: raw tags from the store. `popularity`: their counts and ranks.
RAW_TAGS = rf"""
pieces AS (
    SELECT id, CAST({parse_timestamp("published_at")} AS DATE) AS published_date,
           generate_subscripts(parts, 1) AS place, unnest(parts) AS tag
    FROM (SELECT *, regexp_split_to_array(tags, ',[ \t\n\x0B\f\r]*') AS parts FROM articles)),
written AS (SELECT * FROM pieces WHERE tag <> ''),
dated AS (SELECT * FROM written WHERE published_date IS NOT NULL),
popularity AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, tag) AS rank, tag, count(*) AS count
    FROM written GROUP BY tag)"""

# `tagged`: distinct normalised tags per article. `sizes`, `pairs`: article counts per tag and pair.
NORMALIZED_TAGS = f"""
tagged AS (
    SELECT DISTINCT id, {normalize_tag("piece")} AS tag
    FROM (SELECT id, unnest(string_split(tags, ',')) AS piece FROM articles)
    WHERE tag <> ''),
sizes AS (SELECT tag, count(*) AS n_articles FROM tagged GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both,
           any_value(x.n_articles) AS n_a, any_value(y.n_articles) AS n_b
    FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag <> b.tag
    JOIN sizes x ON x.tag = a.tag JOIN sizes y ON y.tag = b.tag
    GROUP BY ALL)"""

# `fields`: the typed fields of each stored document.
DOCUMENT_FIELDS = f"""
fields AS (
    SELECT id, {json_integer(field("user.user_id"))} AS user_id, {string(field("title"))} AS title,
           {json_integer(field("reactions"))} AS reactions, {field("tags")} IS NOT NULL AS has_tags
    FROM {with_parsed_json("articles", "doc")})"""

# `screened`: all article messages, with a reject reason for invalid ones.
# `raw_tags`, `uses`: tag occurrences before and after normalisation.
MESSAGE_TAGS = f"""
screened AS (
    SELECT *, {json_integer(field("id"))} AS id,
           CASE WHEN parsed IS NULL THEN 'invalid_json'
                WHEN json_type(parsed) <> 'OBJECT' THEN 'not_object'
                WHEN {field("tag_list")} IS NULL THEN NULL
                WHEN json_type({field("tag_list")}) <> 'ARRAY' THEN 'tag_list_not_array'
                WHEN {json_string_array(field("tag_list"))} IS NULL THEN 'tag_list_element'
           END AS reject_reason
    FROM {with_parsed_json("article_messages", "msg_value")}),
raw_tags AS (
    SELECT msg_offset, batch_id, sent_at, id, source,
           generate_subscripts(parts, 1) - 1 AS place, unnest(parts) AS raw
    FROM (SELECT *, 'tag_list' AS source, {json_string_array(field("tag_list"))} AS parts FROM screened
          UNION ALL
          SELECT *, 'tags', coalesce(regexp_split_to_array(nullif({json_scalar_text(field("tags"))}, ''),
                                                           '[[:space:]]*,[[:space:]]*'),
                                     {json_string_array(field("tags"))}) FROM screened)
    WHERE reject_reason IS NULL),
uses AS (SELECT *, {normalize_tag("raw")} AS tag FROM raw_tags WHERE tag <> ''),
batch_counts AS (
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, tag) AS rank,
           tag, count(*) AS count, count(DISTINCT msg_offset) AS n_messages
    FROM uses GROUP BY batch_id, tag),
leaders AS (SELECT batch_id, rank, tag, count FROM batch_counts WHERE rank <= 10),
edits AS (
    SELECT id, msg_offset, {stored_tags(field("tags"))} AS tags
    FROM screened WHERE id IS NOT NULL AND {field("tags")} IS NOT NULL)"""

# `counts`: valid tag count messages. `state`: the latest count per tag.
LIVE_STATE = f"""
counts AS (
    SELECT msg_offset, {string(field("tag"))} AS tag, {json_integer(field("count"))} AS count, sent_at
    FROM {with_parsed_json("tag_count_messages", "msg_value")}
    WHERE tag IS NOT NULL AND count IS NOT NULL),
state AS (
    SELECT tag, arg_max(count, msg_offset) AS count,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM counts GROUP BY tag)"""

# `entries`: one row per snapshot entry. `newest`: the latest popularity snapshot.
SNAPSHOT_ENTRIES = """
entries AS (
    SELECT * EXCLUDE (entry), entry.tag, entry.count
    FROM (SELECT * EXCLUDE (tag_counts), generate_subscripts(tag_counts, 1) AS rank,
                 unnest(tag_counts) AS entry
          FROM tag_snapshots)),
newest AS (
    SELECT snapshot_id, analysis_date AS taken_at FROM tag_snapshots
    WHERE analysis_type = 'tag_popularity' ORDER BY analysis_date DESC, snapshot_id DESC LIMIT 1)"""

# `responses`: deduplicated article detail responses with status 200 and a JSON object body.
VALID_RESPONSES = f"""
responses AS (
    SELECT DISTINCT * FROM {with_parsed_json("article_details", "doc")}
    WHERE status = 200 AND json_type(parsed) = 'OBJECT')"""

# `sized`: all pages with record counts. `reached`: pages before a run's first empty or failed page.
# `taken`: their records, up to the per-run limit. `published`: those with a valid id.
FEED_RECORDS = f"""
sized AS (
    SELECT *, CASE WHEN status = 200 AND json_type(parsed) = 'ARRAY'
                   THEN json_array_length(parsed) END AS n_records
    FROM {with_parsed_json("(SELECT DISTINCT * FROM feed_pages)", "body")}),
reached AS (
    SELECT * FROM sized
    QUALIFY bool_and(coalesce(n_records, 0) > 0) OVER (PARTITION BY run_id ORDER BY page)),
taken AS (
    SELECT *, {json_integer(field("id"))} AS id
    FROM (SELECT run_id, page, fetched_at, generate_subscripts(records, 1) - 1 AS pos,
                 unnest(records) AS parsed
          FROM (SELECT *, json_extract(parsed, '$[*]') AS records FROM reached))
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page, pos) <= 5000),
published AS (SELECT * FROM taken WHERE id IS NOT NULL)"""

# `merged`: the store after upserting `updates`, a caller-defined CTE with id, parsed and position.
MERGED_STORE = f"""
winners AS (
    SELECT versions.id, member.key AS name, arg_max(member.value, position) AS value
    FROM (SELECT id, parsed, []::BIGINT[] AS position FROM {with_parsed_json("articles", "doc")}
          UNION ALL SELECT id, parsed, position FROM updates) versions,
         json_each(parsed) member
    WHERE json_type(parsed) = 'OBJECT' GROUP BY ALL),
merged AS (
    SELECT id, coalesce(n_updates, 0) AS n_updates, coalesce(n_fields, 0) AS n_fields,
           id NOT IN (SELECT id FROM articles) AS is_new,
           {stored_tags(field("tags"))} AS tags,
           {array_join(json_string_array(field("tag_list")), "|")} AS tag_list_text,
           CASE WHEN json_type({field("published_at")}) <> 'BOOLEAN'
                THEN {json_scalar_text(field("published_at"))} END AS published_at,
           {json_integer(field("user.user_id"))} AS user_id,
           length({string(field("body_text"))}) AS body_chars
    FROM (SELECT id FROM articles)
    FULL JOIN (SELECT id, count(*) AS n_updates FROM updates GROUP BY id) USING (id)
    LEFT JOIN (SELECT id, count(*) AS n_fields, json_group_object(name, value) AS parsed
               FROM winners GROUP BY id) USING (id))"""
