"""A small test dataset of edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 7, 1, tzinfo=UTC)


class Page(NamedTuple):
    run_id: int
    page: int
    status: int | None
    fetched_at: datetime
    body: str | None


class Article(NamedTuple):
    id: int
    tags: str | None
    tag_list: list | None = None
    published_at: str | None = None
    doc: str = "{}"


class Detail(NamedTuple):
    request_id: int
    id: int
    status: int | None
    fetched_at: datetime
    doc: str | None


class Message(NamedTuple):
    msg_offset: int
    msg_key: str | None
    msg_value: str | None
    batch_id: int
    sent_at: datetime


class CountMessage(NamedTuple):
    msg_offset: int
    msg_key: str | None
    msg_value: str | None
    sent_at: datetime


class Snapshot(NamedTuple):
    snapshot_id: int
    analysis_type: str
    analysis_date: datetime
    total_tags: int | None
    tag_counts: list | None


class CsvLine(NamedTuple):
    export_id: int
    line_no: int
    line_text: str | None


_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TAG_COUNTS_TYPE = pa.list_(pa.struct([("tag", _TEXT), ("count", _LONG)]))
TABLES = {
    "feed_pages": (Page, [_LONG, _LONG, pa.int32(), _TIME, _TEXT]),
    "articles": (Article, [_LONG, _TEXT, pa.list_(_TEXT), _TEXT, _TEXT]),
    "article_details": (Detail, [_LONG, _LONG, pa.int32(), _TIME, _TEXT]),
    "article_messages": (Message, [_LONG, _TEXT, _TEXT, _LONG, _TIME]),
    "tag_count_messages": (CountMessage, [_LONG, _TEXT, _TEXT, _TIME]),
    "tag_snapshots": (Snapshot, [_LONG, _TEXT, _TIME, _LONG, _TAG_COUNTS_TYPE]),
    "ranking_csv_lines": (CsvLine, [_LONG, _LONG, _TEXT]),
}


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given input table."""
    row_type, types = TABLES[table]
    schema = pa.schema(zip(row_type._fields, types))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([row._asdict() for row in rows], schema), path)


@dataclass(eq=False)
class Corpus:
    """The seven input tables as lists of rows."""

    feed_pages: list[Page] = field(default_factory=list)
    articles: list[Article] = field(default_factory=list)
    article_details: list[Detail] = field(default_factory=list)
    article_messages: list[Message] = field(default_factory=list)
    tag_count_messages: list[CountMessage] = field(default_factory=list)
    tag_snapshots: list[Snapshot] = field(default_factory=list)
    ranking_csv_lines: list[CsvLine] = field(default_factory=list)

    @classmethod
    def read(cls, data_dir: Path, *tables: str) -> "Corpus":
        """Load the given tables from a data directory."""
        loaded = {
            name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
            for name in tables
        }
        return cls(
            **{
                name: [TABLES[name][0](**row) for row in loaded[name]]
                for name in tables
            }
        )

    def write(self, data_dir: Path) -> str:
        """Write all tables to a data directory and return its path."""
        for name in TABLES:
            write_rows(data_dir / f"{name}.parquet", name, getattr(self, name))
        return str(data_dir)


_LONG_TAG = "long" * 30
_COMMON_TAGS = (
    ["spark"] * 8 + ["python"] * 5 + ["data"] * 4 + ["web"] * 3 + list("abcdefghijklmn")
)
_EDGE_CASE_TAGS = [
    *["Spark", " spark", "SPARK\t", "\x01spark\x1f", "\xa0spark", "two words", " ", ""],
    *[
        "spork",
        "spork",
        "spork",
        "sporks",
        "sporks",
        "xporks",
        "park",
        "psark",
        "🧭spark",
    ],
    *[
        "ΟΔΟΣ",
        "İzmir",
        "É",
        "e\u0301",
        "ｗ",
        "🧭",
        'say "hi"',
        "back\\slash",
        "line\nbreak",
    ],
    *[
        "cr\rlf",
        "null",
        "Tag",
        "007",
        "#c",
        "a|b",
        _LONG_TAG,
        _LONG_TAG,
        _LONG_TAG + "s",
    ],
]
_EDGE_CASE_DATES = [
    *[
        "",
        "2024-02-30T10:00:00Z",
        "2024-03-01",
        "2024-03-01T24:00:00Z",
        "2024-3-01T00:00:00Z",
    ],
    *[
        "2024-03-01T10:00:00+00:00",
        "2024-03-01T10:00:00.5Z",
        "2024-03-01T10:00:00Z\n",
        None,
    ],
    *[
        "1969-12-31T23:59:59Z",
        "2024-02-29T23:59:59Z",
        "2024-12-30T00:00:00Z",
        1719792000,
        True,
    ],
]
EDGE_CASE_JSON = [
    *[
        None,
        "",
        "  ",
        "null",
        "7",
        "7 8",
        '"text"',
        '"text" tail',
        "[]",
        '[{"id": 1}]',
        "{}",
    ],
    *[
        '{"id": 1, "tags": "cut',
        "{'id': 1, 'tags': 'a'}",
        '{"id": 1, "tags": "a",}',
        "NaN",
    ],
    '{"id": 2, "tags": "a", "tags": "b"}',
    '{"id": 2, "tags": "a", "user": {"x": 1, "x": 2}}',
    '{"id": 3, "t\\u0061gs": "escaped"} and a tail',
    '{"id": 4, "tag_list": null, "tags": "a"}',
    '{"id": 4, "tag_list": "a", "tags": "a"}',
    '{"id": 5, "tag_list": ["a", 1]}',
    '{"id": 5, "tag_list": ["a", null], "tags": ["a", null]}',
    '{"id": 6, "tag_list": ["a,b", " "], "tags": ["C, d", ""]}',
    '{"id": 7, "tag_list": [], "tags": []}',
    '{"id": 8.0, "tags": 42}',
    '{"id": 9e0, "tags": true}',
    '{"id": "10", "tags": "quoted id"}',
    '{"id": 9223372036854775808, "tags": "huge id"}',
    '{"id": -1, "tags": 1.0, "user": {"user_id": 5.0}, "title": "v1.0", "reactions": 2.0}',
    '{"id": 901, "tags": 2.5, "Tags": "x", "": 0, "a.b": 1, "team": {"tags": "nested"}}',
    '{"id": 902, "tags": {"a": 1}, "published_at": 1719792000.0, "user": [1]}',
]


def build_edge_case_corpus(seed: int = 7) -> Corpus:
    """Build the dataset, skewed so about a third of messages and feed records share one id."""
    rng = random.Random(seed)
    return Corpus(
        _pages(rng),
        _make_articles(rng),
        _make_details(rng),
        _make_messages(rng),
        _make_count_messages(rng),
        _make_snapshots(rng),
        _make_csv_lines(),
    )


def _random_tag(rng: random.Random) -> str:
    return rng.choice(_EDGE_CASE_TAGS if rng.random() < 0.3 else _COMMON_TAGS)


def _random_skewed_id(rng: random.Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(120, 200)


def _make_document(
    rng: random.Random, article_id: int, n_tags: int | None = None
) -> dict:
    tags = [
        _random_tag(rng) for _ in range(rng.randrange(6) if n_tags is None else n_tags)
    ]
    published_at = START - timedelta(hours=rng.randrange(24 * rng.choice([30, 400])))
    fields = {
        "tags": rng.choice([",", ", ", " ,\t"]).join(tags),
        "tag_list": tags if rng.random() < 0.8 else [_random_tag(rng)],
        "published_at": (
            f"{published_at:%Y-%m-%dT%H:%M:%SZ}"
            if rng.random() < 0.8
            else rng.choice(_EDGE_CASE_DATES)
        ),
        "title": rng.choice([" ".join(tags), '{"tags": "x"}', 5]),
        "reactions": rng.choice([0, 1, 2, 3, 50, -1, "7", 1.5]),
        "user": {"user_id": rng.choice([1, 1, 1, 2, 3, 4, 5, "6"])},
    }
    present_fields = {
        name: value for name, value in fields.items() if n_tags or rng.random() < 0.85
    }
    null_fields = {
        name: None for name in present_fields if not n_tags and rng.random() < 0.05
    }
    return {"id": article_id, **present_fields, **null_fields}


def _make_articles(rng: random.Random) -> list[Article]:
    articles = []
    for article_id in range(1, 160):
        doc = _make_document(
            rng, article_id, n_tags=30 if article_id % 25 == 0 else None
        )
        published_at = doc.get("published_at")
        columns = (
            doc.get("tags"),
            doc.get("tag_list"),
            published_at and str(published_at),
        )
        articles.append(Article(article_id, *columns, json.dumps(doc)))
    return [
        *articles,
        Article(160, "spark", ["spark", None], None, "not json"),
        Article(161, ",", [], "2023-05-05T05:05:05Z", "[1]"),
        Article(800, "alone", None, None, '"text"'),
        Article(801, None, ["only-listed"], None, '{"user": {"user_id": 99}}'),
    ]


def _pages(rng: random.Random) -> list[Page]:
    def make_body(n_records: int) -> str:
        return json.dumps(
            [_make_document(rng, _random_skewed_id(rng)) for _ in range(n_records)]
        )

    tiny_records = json.dumps(
        [{"id": 1000 + index % 3, "n": index} for index in range(2600)]
    )
    edge_case_records = (
        "["
        + ", ".join(["null", '"{\\"id\\": 1}"', "[1]", *EDGE_CASE_JSON[-13:]])
        + "] tail"
    )
    runs = {
        10: [
            (200, make_body(12)),
            (200, make_body(1)),
            (200, edge_case_records),
            (200, "[]"),
            (200, make_body(3)),
        ],
        20: [(200, make_body(9)), (503, make_body(4)), (200, make_body(5))],
        30: [(None, None), (200, make_body(2))],
        40: [
            (200, tiny_records),
            (200, tiny_records),
            (200, make_body(2)),
            (200, '{"error": 1}'),
        ],
        50: [(200, make_body(14)), (200, make_body(14))],
        60: [(200, make_body(14)), (200, make_body(6)[:-9])],
        70: [(200, make_body(8)), (200, '[{"id": 1, "id": 2}]')],
    }
    pages = [
        Page(
            run_id,
            2 * index + 1,
            status,
            START + timedelta(seconds=run_id // 20 * 4 + index * 3),
            text,
        )
        for run_id, responses in runs.items()
        for index, (status, text) in enumerate(responses)
    ]
    return rng.sample(pages + pages[::3], len(pages + pages[::3]))


def _make_details(rng: random.Random) -> list[Detail]:
    details = []
    for request_id in rng.sample(range(500), 150):
        article_id = _random_skewed_id(rng)
        doc = _make_document(rng, article_id) | {
            "tags": [_random_tag(rng)],
            "body_text": "🧭 text",
        }
        text = rng.choice(EDGE_CASE_JSON) if rng.random() < 0.2 else json.dumps(doc)
        fetched_at = START + timedelta(minutes=30 * rng.randrange(100))
        status = rng.choice([200] * 6 + [404, None])
        details.append(Detail(request_id, article_id, status, fetched_at, text))
    return details + details[:10]


def _make_messages(rng: random.Random) -> list[Message]:
    values = [
        json.dumps(_make_document(rng, _random_skewed_id(rng))) for _ in range(300)
    ] + EDGE_CASE_JSON
    rng.shuffle(values)
    messages, batch_id, batch_time = [], 0, START
    for index, value in enumerate([*values, *values[:5]]):
        if rng.random() < 0.07:
            batch_id += rng.randrange(1, 5)
            batch_time += timedelta(minutes=rng.choice([30, 60, 120, 120, 150, 400]))
        delay = timedelta(
            minutes=rng.choice([60, 61, 120, 600]) if rng.random() < 0.15 else 0
        )
        messages.append(
            Message(3 * index + 10, None, value, batch_id, batch_time - delay)
        )
    return [
        *messages,
        Message(9000, None, "cut {", batch_id + 1, batch_time + timedelta(days=2)),
    ]


def _make_count_messages(rng: random.Random) -> list[CountMessage]:
    malformed = [
        '{"tag":"say "hi"","count":1}',
        '{"tag":"a","count":"1"}',
        '{"tag":"a","count":1.0}',
    ]
    malformed += [
        '{"tag":null,"count":1}',
        '{"tag":1,"count":1}',
        '{"tag":"a"}',
        '{"tag":"a',
        None,
    ]
    values = [
        json.dumps({"tag": _random_tag(rng), "count": rng.randrange(-1, 5)})
        for _ in range(120)
    ]
    values = rng.sample(values + malformed, len(values + malformed))
    return [
        CountMessage(
            2 * n, "key", value, START + timedelta(hours=n - rng.choice([0, 0, 24]))
        )
        for n, value in enumerate(values)
    ]


def _make_snapshots(rng: random.Random) -> list[Snapshot]:
    def make_tag_counts(size: int) -> list:
        tag_counts = [
            {"tag": _random_tag(rng), "count": rng.randrange(6)} for _ in range(size)
        ]
        return [
            *tag_counts,
            None,
            {"tag": None, "count": 9},
            {"tag": "spark", "count": None},
        ]

    valid_counts = [
        {"tag": "a", "count": 3},
        {"tag": "c", "count": 1},
        {"tag": "b", "count": 1},
    ]
    day = timedelta(days=1)
    latest = START + timedelta(hours=9, microseconds=999_999)
    return [
        Snapshot(9, "tag_popularity", START - 3 * day, 3, valid_counts),
        Snapshot(8, "tag_popularity", START - 2 * day, None, None),
        Snapshot(7, "tag_popularity", START - day, 13, make_tag_counts(10)),
        Snapshot(1, "tag_popularity", latest, 5, make_tag_counts(15)),
        Snapshot(2, "tag_popularity", latest, None, make_tag_counts(40)),
        Snapshot(3, "Tag_Popularity", latest + day, 0, []),
        Snapshot(4, "", START, 3, valid_counts[::-1]),
        Snapshot(5, "", START, 3, valid_counts),
    ]


def _make_csv_lines() -> list[CsvLine]:
    texts = [
        *[
            "\ufeffTag,Count\r",
            "a,1",
            "a,2\r",
            "a,3\r\r",
            "a,4\n",
            "Tag,Count",
            "\ufeffb,5",
        ],
        *[
            '"a,b",6',
            '"say ""hi""","7"',
            '"",1',
            ",1",
            '"open,1',
            'a"b,1',
            '"a"b,1',
            'a,"1',
            "\r",
        ],
        *[
            "a",
            "a,1,2",
            "a,-1",
            "a, 1",
            "a,1.0",
            "a,٣",
            "a," + "9" * 18,
            "a," + "9" * 19,
            " ,007",
        ],
        *["back\\,8", '"back\\",9', '"""",1', "two\nlines,3", None, ""],
    ]
    lines = [CsvLine(1, line_no, text) for line_no, text in enumerate(texts, 1)]
    return [
        *lines,
        *lines[:3],
        CsvLine(2, 1, "\ufeffno header,1"),
        CsvLine(3, 1, "tag,count"),
    ]
