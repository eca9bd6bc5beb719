"""Pure-Python reference implementations of the JSON parsing, tag extraction and ranking rules."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from tests.corpus import Corpus

INVALID = object()


def parse_json(text: str | None) -> object:
    """Parse strict JSON or return `INVALID`. Only objects and arrays may have trailing text."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    text = (text or "").strip(" \t\n\r")
    decoder = json.JSONDecoder(
        object_pairs_hook=reject_duplicate_keys, parse_constant=reject_constant
    )
    try:
        value, end = decoder.raw_decode(text)
    except ValueError:
        return INVALID
    return value if isinstance(value, dict | list) or end == len(text) else INVALID


def as_object(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def parse_document(text: str | None) -> dict:
    return as_object(parse_json(text))


def canonical_json(value: object) -> str:
    """Serialize to JSON with sorted keys so that equivalent values produce the same text."""
    return json.dumps(value, sort_keys=True)


def as_integer(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def as_string_list(value: object) -> list[str] | None:
    is_string_list = isinstance(value, list) and all(
        isinstance(item, str) for item in value
    )
    return value if is_string_list else None


def scalar_text(value: object) -> str | None:
    return json.dumps(value) if isinstance(value, int | float) else string(value)


def stored_tags(value: object) -> str | None:
    return scalar_text(value) if as_string_list(value) is None else ", ".join(value)


def author(doc: dict) -> int | None:
    return as_integer(as_object(doc.get("user")).get("user_id"))


def parse_timestamp(value: object) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", string(value) or "", re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", value)), tzinfo=UTC)
    except ValueError:
        return None


def split_tags(text: str | None) -> list[str]:
    return [] if text is None else re.split(r",[ \t\n\v\f\r]*", text)


def split_nonempty_tags(text: str | None) -> list[str]:
    return [tag for tag in split_tags(text) if tag]


def normalize(tag: str) -> str:
    return tag.lower().strip("".join(map(chr, range(33))))


def clean_tags(tags: Iterable[str | None]) -> list[str]:
    return [normalize(tag) for tag in tags if tag and normalize(tag)]


def tag_set(text: str | None) -> set[str]:
    return set(clean_tags(split_tags(text)))


def reject_reason(text: str | None) -> str | None:
    value = parse_json(text)
    if not isinstance(value, dict):
        return "invalid_json" if value is INVALID else "not_object"
    tag_list = value.get("tag_list", [])
    if not isinstance(tag_list, list):
        return "tag_list_not_array"
    return "tag_list_element" if as_string_list(tag_list) is None else None


def raw_tags(text: str | None) -> dict[str, list[str]]:
    """Return a message's unnormalized tags, keyed by source field."""
    doc = {} if reject_reason(text) else parse_document(text)
    scalar = scalar_text(doc.get("tags"))
    tokens = re.split(r"\s*,\s*", scalar, flags=re.ASCII) if scalar else []
    tags = as_string_list(doc.get("tags")) if scalar is None else tokens
    return {"tag_list": doc.get("tag_list", []), "tags": tags or []}


def message_tags(text: str | None) -> list[str]:
    return clean_tags(tag for tags in raw_tags(text).values() for tag in tags)


class TagOccurrence(NamedTuple):
    """One tag occurrence in the article topic."""

    tag: str
    offset: int
    batch_id: int
    sent_at: datetime
    id: int | None
    user_id: int | None

    @property
    def hour(self) -> datetime:
        return self.sent_at.replace(minute=0, second=0, microsecond=0)


def uses(corpus: Corpus) -> list[TagOccurrence]:
    """Return all tag occurrences in offset order."""
    occurrences = []
    for offset, _, value, batch_id, sent_at in sorted(corpus.article_messages):
        doc = parse_document(value)
        metadata = (offset, batch_id, sent_at, as_integer(doc.get("id")), author(doc))
        occurrences += [TagOccurrence(tag, *metadata) for tag in message_tags(value)]
    return occurrences


def rank_by_count(counts: Mapping) -> list[tuple]:
    """Return `(rank, key, count)` tuples sorted by descending count, breaking ties by key."""
    sorted_items = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    return [(rank, *item) for rank, item in enumerate(sorted_items, 1)]


def group_by(rows: Iterable, key: Callable, value: Callable = lambda row: row) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return groups


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d %H:%M:%S} UTC"


def compact_json(value: object) -> str:
    """Serialize to compact JSON with uppercase hex escapes to match Spark's output."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\\\|\\u(\w{4})", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
    )
