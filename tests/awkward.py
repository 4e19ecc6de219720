"""Generate small edge-case tables with boundary values, nulls, duplicates and malformed lines.

All data, including the corrupt payloads, is synthetic. Rows are sampled from small value pools
so that key collisions and timestamp ties are frequent.
"""

import base64
import hashlib
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_timestamp, payload

TICK = timedelta(microseconds=1)

WORDS = [
    "Alpha",
    "beta",
    "GAMMA",
    "the",
    "The",
    "école",
    "naïve",
    "x1",
    "42",
    "नमस्ते",
    "中文字",
    "中",
    "a中b",
    "𝒜bc",
]
RARE_WORDS = [f"rare{index}" for index in range(40)]
SEPARATORS = [
    " ",
    " ",
    " ",
    ". ",
    "!\n",
    ", ",
    "。",
    "।",
    "\t",
    " (",
    ") ",
    "\r\n",
    "_",
]

HOSTS = [
    "x.example",
    "www.x.example",
    "M.Tech.X.example",
    "notx.example",
    "y.test",
    "localhost",
    "",
    None,
]
PATHS = [
    "",
    "/",
    "/news/1",
    "/news/world/2",
    "/newsroom",
    "/a%b/3",
    ":80/news/4",
    "?q=http://y.test/",
    "/é 5",
]
CATEGORIES = [
    "Abroad",
    "Abroad:Far",
    "Culture:Film",
    " culture:film ",
    "Living",
    "Money",
    "",
    None,
]
TAGS = ["Alpha", "alpha ", "beta", "中文", "", " ", None]
INLINKS = [
    "http://x.example/news",
    "http://x.example/news/",
    "HTTP://x.example/news",
    "http://y.test/",
    None,
]
BREADCRUMBS = ["Home", " home\t", "News", "World", "news,world", "", None]
SCORES = [
    "0.96",
    "0.95",
    "0.9",
    "0.91",
    "0.7",
    "0.69",
    "0.0005",
    "-0.0005",
    "-0",
    "0",
    "1",
    ".5",
    "9.6e-1",
    "+0.2",
]
INVALID_NUMBERS = ["", "NaN", "Infinity", "1e999", "1d", "0x1p3", " 0.99", "abc"]
FEATURE_NAMES = [
    "a",
    "b",
    "B",
    "x:y",
    "total",
    "twin",
    "norm_score",
    "é",
    "new one",
    "z",
]

CONFIG = {
    "source_domain": [
        "# comment",
        "X.Example \tX Old\t-\t1\r",
        "x.example\tX\t-\t+2",
        "tech.x.example\tX Tech\t-\t3",
        "test\tAny Test\t-\t-4",
        "localhost\tBad Rank\t-\t1.5",
        "#notx.example\tCommented\t-\t1",
        "short\tline",
        "",
    ],
    "source_prefix": [
        "http://x.example/news\tX News\t-\t5",
        "http://x.example/news/world\tX World\t-\t6",
        "https://www.x\tInside Host\t-\t7",
        "http://y.test/a%\tPercent\t-\t8",
        "http://y.test/\t\t-\t9",
    ],
    "category_inlink": [
        "any\thttp://x.example/news\tLiving\t0",
        "any\thttp://x.example/news\tAbroad\t0",
        "other\thttp://y.test/\tCultrue\t0\r",
        "other\thttp://x.example/news/\tToo\tMany\tFields",
    ],
    "category_section": [
        "x.example\tNews\tAbroad",
        "Tech.x.example\t NEWS \tGadgets",
        "test\tworld\tAbroad:Far",
    ],
    "category_crumbs": [
        "x.example\tHome\tLiving",
        "x.example\tHome,News\tAbroad",
        "tech.x.example\thome\tGadgets",
        "example\tnews,world\tAbroad:Far",
    ],
    "category_url": [
        "x.example/news\tAbroad",
        "x.example/news/\tLiving",
        "y.te\tMoney",
        "x.example:80/\tPort",
        "l\tL",
    ],
    "category_expand": [
        "Abroad\tAlpha\tTravel, Living,,",
        "Living\tAlpha\tHomes",
        "Travel\tbeta\tChained",
    ],
    "index_scoring": [
        "1\tLANG_EN\t*\t0\t-1\t.5\t2e0",
        "1\ttag_alpha\t*\t0\t0\t0\t0",
        "1\ttag_beta\t*\t1\tNaN\t1\t1",
    ],
    "feature_dict": [
        "a\t900",
        "a\t7\textra\r",
        "twin\t7",
        "b\t-2",
        "unused\t12",
        "z\tnine",
        "lonely",
        "",
    ],
    "stop_words": [" THE\r", "", "文字"],
    "hot_01": ["Beta ", "", "two words", "Beta", "beta"],
    "hot_02": ["中文\r", "Beta"],
    "hotel": ["no list"],
}


class EdgeCaseGenerator(Random):
    """Random row generator for the edge-case tables."""

    def some(self, pool: list, max_count: int) -> list:
        return self.choices(pool, k=self.randint(0, max_count))

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def text(self, max_words: int) -> str:
        return "".join(
            word + self.choice(SEPARATORS)
            for word in self.some(WORDS * 3 + RARE_WORDS, max_words)
        )

    def url(self) -> str:
        scheme = self.choice(["http://", "http://", "https://", ""])
        return scheme + (self.choice(HOSTS) or "") + self.choice(PATHS)

    def moment(self):
        boundaries = [
            make_timestamp(31),
            make_timestamp(30),
            make_timestamp(29, 12),
            make_timestamp(28),
            make_timestamp(25),
            make_timestamp(1),
            make_timestamp(31) - timedelta(days=180),
        ]
        return self.choice(boundaries + boundaries[:3]) + self.choice(
            [-TICK, 0 * TICK, 0 * TICK, TICK]
        )

    def arrival(self):
        return self.choice(
            [
                make_timestamp(28),
                make_timestamp(28, 15, 40),
                make_timestamp(28, 23, 50),
                make_timestamp(29),
                make_timestamp(29, 23),
                make_timestamp(30, 21),
                make_timestamp(30, 23, 30),
            ]
        )

    def page_fields(self) -> dict:
        return {
            "lang": self.choice(["en", "en", "en", " EN", "zh", "", None]),
            "title": self.maybe(self.text(5)),
            "site_category": self.choice(["News", " news\r", "World", "", None]),
            "inlinks": self.maybe(self.some(INLINKS, 3)),
            "breadcrumbs": self.maybe(self.some(BREADCRUMBS, 4)),
            "tags": self.maybe(self.some(TAGS, 4)),
        }

    def doc_store(self) -> list[dict]:
        date_prefixes = ["231231", "240128", "240129", "240130", "240131"]
        doc_ids = [f"{self.choice(date_prefixes)}k{index}" for index in range(90)] + [
            "240129",
            "24013",
            "é(,)",
            "2401:3",
        ]
        base_texts = [self.text(30) for _ in range(4)]
        documents = []
        for doc_id in doc_ids:
            count_fields = (
                f"{name}_count" for name in ("view", "like", "comment", "share")
            )
            document = self.page_fields() | {
                "doc_id": doc_id,
                "url": self.maybe(self.url()),
                "host": self.choice(HOSTS),
                "body": self.maybe(self.text(25)),
                "published_at": self.maybe(self.moment()),
                "created_at": self.moment(),
                "updated_at": self.moment(),
                "categories": self.maybe(self.some(CATEGORIES, 3)),
                "signals": self.maybe(
                    {name: self.maybe(self.randint(0, 2)) for name in count_fields}
                ),
            }
            if self.random() < 0.6:
                suffix = self.choice(
                    [
                        "",
                        "",
                        "",
                        "",
                        f" only{len(documents)}",
                        f" {self.choice(RARE_WORDS)}",
                    ]
                )
                document |= {
                    "title": None,
                    "body": self.choice(base_texts + base_texts[:1] * 8) + suffix,
                }
            documents.append(document)
        return documents

    def payload(self) -> str | None:
        if self.random() < 0.2:
            malformed = [
                b"[]",
                b"null",
                b"7",
                b"",
                b'{"title": "cut',
                b'{"title": "t", "paragraphs": ["p"]',
                b"{}",
            ]
            malformed += [
                b'{"title": "t", "paragraphs": ["p"]} more',
                b"{'title': 't'}",
                b'{"title": "\xff"}',
            ]
            return self.choice(
                [
                    None,
                    "not base64!",
                    "e30",
                    *(base64.b64encode(raw).decode() for raw in malformed),
                ]
            )
        fields = self.page_fields() | {
            "global_id": self.maybe(f"g{self.randint(1, 9)}"),
            "published": self.maybe(self.choice([0, -1, 1706572800])),
            "paragraphs": self.maybe(
                [self.maybe(self.text(8)) for _ in range(self.randint(0, 6))]
            ),
            "unknown": {"nested": [1]},
        }
        return payload(
            **{name: value for name, value in fields.items() if self.random() < 0.95}
        )

    def crawl_records(self, urls: list[str]) -> list[dict]:
        records = [
            {
                "record_id": record_id,
                "url": self.choice(urls),
                "payload": self.payload(),
            }
            | {"fetched_at": self.moment(), "arrived_at": self.arrival()}
            for record_id in self.sample(range(1000), 220)
        ]
        return records + self.choices(records, k=30)

    def url_ledger(self, records: list[dict], documents: list[dict]) -> list[dict]:
        doc_ids = [document["doc_id"] for document in documents[:15]] + ["gone"]
        hashes = {
            record["url"]: hashlib.md5((record["payload"] or "").encode()).hexdigest()
            for record in records[:60]
        }
        return [
            {
                "url": url,
                "doc_id": self.choice(doc_ids),
                "content_hash": self.maybe(hashes[url]),
            }
            for url in hashes
        ]

    def html(self) -> str:
        fragments = [
            "<p>",
            "</p>",
            "<a\nhref='x'>",
            "<>",
            "<",
            ">",
            "&amp;",
            "<script>beta()</script>",
            "$1",
            '"',
        ]
        return "".join(self.some(fragments + [self.text(3) for _ in range(5)], 8))

    def line(self, fields: list[str]) -> str:
        padding = ["", "", "", "", " ", "\r", "\t", "\v\f", "\N{NO-BREAK SPACE}"]
        output_fields = fields[: self.randint(0, 2)] if self.random() < 0.1 else fields
        return self.choice(padding) + "\t".join(output_fields) + self.choice(padding)

    def answer(self) -> str | None:
        scores = [
            "0.75",
            "0.25",
            "0.1",
            "0.11",
            "0.01",
            "0.075",
            "0.001",
            "1e-4",
            "-1",
            "0.5",
            "NaN",
            "",
        ]
        labels = ["Alpha", "alpha", "beta", "a:b", "中", ""]
        predictions = [
            f"__label__{self.choice(labels)}:{self.choice(scores)}" for _ in range(12)
        ]
        return self.maybe(
            self.line(
                [
                    ";".join(
                        self.some(
                            [
                                *predictions,
                                "",
                                "short:1",
                                "__label__bare",
                                "😀234567890:1",
                            ],
                            9,
                        )
                    )
                ]
            )
        )

    def neighbor_line(self, keys: list[str]) -> str:
        entries = [
            f"{self.choice(keys)},0,0,{self.choice(SCORES * 2 + INVALID_NUMBERS)}"
            for _ in range(9)
        ]
        entries += ["", ",0,0,1", "k,0.99", f"{self.choice(keys)},,,0.97,extra"]
        return self.line(
            [self.choice(keys), self.choice(["3", ""]), "4.5", *self.some(entries, 4)]
        )

    def impression(self) -> dict:
        return {
            "user_id": self.maybe(self.choice([0, 0, 1])),
            "request_id": self.maybe(f"r{self.randint(1, 8)}"),
            "item_id": self.maybe(self.randint(1, 6)),
            "ts": self.moment(),
            "dt": date(2024, 1, self.randint(24, 30)),
        }

    def feature_dumps(self) -> list[dict]:
        values = [0.0, -0.0, 1.0, 1.0, -2.5, 7.25, 1e-7, math.nan, math.inf, None]
        dumps = []
        for dump_id in self.sample(range(5000), 500):
            dump = self.impression()
            names = self.some([*FEATURE_NAMES, f"{40 - dump['dt'].day}th", None], 5)
            features = [
                {"feature_name": name, "feature_value": self.choice(values)}
                for name in names
            ]
            extra_fields = {
                "score": self.choice(values),
                "item_ts": self.maybe(self.moment()),
            }
            dumps.append(
                dump
                | extra_fields
                | {"dump_id": dump_id, "features": self.maybe(features)}
            )
        return dumps + self.choices(dumps, k=50)

    def sample_line(self) -> str:
        features = [
            f"{name}:{self.choice(SCORES)}{self.choice(['', '', ' '])}"
            for name in FEATURE_NAMES * 4
        ]
        features += ["", "7", ":1", f"a:{self.choice(INVALID_NUMBERS)}"]
        return self.line(
            [
                "r1",
                self.choice(["0", "0", "1", "1", "2", "", "01", " 1"]),
                *self.some(features, 5),
            ]
        )

    def embedding(self) -> list | None:
        edge_cases = [
            None,
            [],
            [0.0, 0.0, 0.0],
            [1.0, None, 2.0],
            [1.0, math.nan, 0.0],
            [math.inf, 1.0, 1.0],
            [1.0] * 7,
        ]
        valid_vectors = [
            [self.gauss(0, 1) for _ in range(self.choice([3, 3, 3, 2]))],
            [1.0, 2.0, 2.0],
            [2.0, 4.0, 4.0],
        ]
        return self.choice(
            edge_cases if self.random() < 0.15 else valid_vectors + valid_vectors[:2]
        )

    def model_weights(self) -> list[dict]:
        labels_by_model = {
            "section": ["Abroad", "Living", "Money"],
            "category": list("ABCDEFG"),
            "tag": [*WORDS, "Al"],
        }
        terms = [
            "<bias>",
            "alpha",
            "beta",
            "gamma",
            "the",
            "Alpha",
            "中文",
            "文字",
            "école",
            "rare1",
        ]
        return [
            {"model_name": model, "class_label": label, "term": term, "weight": weight}
            for model, labels in labels_by_model.items()
            for label in labels
            for term, weight in zip(
                self.sample(terms, 5),
                self.choices([0.0, 0.5, -0.5, 1.25] * 6 + [800.0], k=5),
            )
        ]

    def tables(self) -> dict[str, list[dict]]:
        documents = self.doc_store()
        urls = [self.url() for _ in range(70)]
        records = self.crawl_records(urls)
        doc_ids = [document["doc_id"] for document in documents[-40:]] + [
            "stranger",
            "0 first",
        ]
        return {
            "doc_store": documents,
            "crawl_records": records,
            "url_ledger": self.url_ledger(records, documents),
            "crawl_requests": [
                {"url": self.url(), "submitted_at": self.arrival()} for _ in range(60)
            ],
            "partner_articles": [
                {"line_id": line_id, "arrived_at": self.arrival()}
                | {
                    "raw_line": self.line(
                        [
                            f"p{line_id % 9}",
                            self.text(3),
                            self.html(),
                            *self.some(["extra"], 1),
                        ]
                    )
                }
                for line_id in range(60)
            ],
            "classifier_outputs": [
                {
                    "call_id": call_id,
                    "article_id": self.maybe("c"),
                    "title": self.maybe(self.text(4)),
                }
                | {"category_output": self.answer(), "tag_output": self.answer()}
                for call_id in range(120)
            ],
            "neighbor_lines": [
                {"line_id": line_id, "raw_line": self.neighbor_line(doc_ids)}
                for line_id in range(70)
            ],
            "feature_dumps": self.feature_dumps(),
            "session_logs": [
                self.impression() | {"clicked": self.maybe(self.random() < 0.3)}
                for _ in range(500)
            ],
            "sample_lines": [
                {
                    "sample_id": sample_id,
                    "dt": date(2024, 1, self.randint(27, 31)),
                    "raw_line": self.sample_line(),
                }
                for sample_id in range(300)
            ],
            "config_lines": [
                {"file_name": name, "line_no": line_no, "raw_line": line}
                for name, lines in CONFIG.items()
                for line_no, line in enumerate(lines, 1)
            ],
            "model_weights": self.model_weights(),
            "embeddings": [
                {
                    "vec_id": vec_id,
                    "embedding": self.embedding(),
                    "label": vec_id % 3 or None,
                }
                for vec_id in range(120)
            ],
            "pages": [
                {"page_id": page_id, "url": "u", "html": self.maybe(self.html())}
                for page_id in range(60)
            ],
        }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write one Parquet file per table to ``output_dir``."""
    for name, records in EdgeCaseGenerator(seed).tables().items():
        table = pa.Table.from_pylist(records)
        if name == "embeddings":
            table = table.set_column(
                1, "embedding", table["embedding"].cast(pa.list_(pa.float32()))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
