"""Small test archives. All values, including the corrupted ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
COUNT = pa.int64()
TIME = pa.timestamp("us")
NAN, INF = float("nan"), float("inf")


def _texts(names: str) -> dict:
    return dict.fromkeys(names.split(), TEXT)


_METRICS = {
    "impressions": COUNT,
    "clicks": COUNT,
    "conversions": COUNT,
    "spend": pa.float64(),
}
_RECORD = {
    **_texts("campaign_id campaign_name vendor_timestamp platform status"),
    "metrics": pa.struct(_METRICS),
    "audience": pa.struct({**_texts("region age_group"), "interests": pa.list_(TEXT)}),
}
_ENVELOPE = {
    **_RECORD,
    **_texts("region age_group impressions clicks conversions spend"),
}
_PAGED_RECORD = {
    **_RECORD,
    "creatives": pa.list_(pa.struct({"format": TEXT, "weight": COUNT})),
    "hour_blocks": pa.list_(pa.list_(COUNT)),
}
NETWORK_COLUMNS = (
    "ad_network_id network_name report_date region device_type impressions clicks spend_usd ctr"
    " conversion_rate"
)
SCHEMAS = {
    "campaign_feed": {
        **_ENVELOPE,
        "extra_field": TEXT,
        "data": pa.struct(_ENVELOPE),
        "received_at": TIME,
    },
    "network_feed": {**_texts(NETWORK_COLUMNS), "received_at": TIME},
    "paged_feed": {
        "page_id": COUNT,
        "account": pa.struct({"code": TEXT, "labels": pa.list_(TEXT)}),
        "data": pa.list_(pa.struct(_PAGED_RECORD)),
        "received_at": TIME,
    },
    "landing_files": {"file_name": TEXT, "received_at": TIME, "content": TEXT},
    "fact_store": {
        **_texts("id vendor name platform status region age_group"),
        **_METRICS,
        **_texts("event_timestamp etl_load_utc_ts date_str"),
    },
    "repair_rules": {
        "rule_id": COUNT,
        **_texts("vendor column_name bad_value new_value"),
    },
}


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows as an archive; omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, archive_dir / f"{name}.parquet")
    return str(archive_dir)


def read_table(archive_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{archive_dir}/{name}.parquet").to_pylist()


# One hot key accounts for a third of the rows. U+FF5E precedes U+1F600 by code point, but not in UTF-16.
IDS = ["hot"] * 6 + [
    "a",
    "A",
    "a ",
    "b",
    "c",
    "d",
    "",
    " ",
    "～",
    "\U0001f600",
    None,
    None,
]
NAMES = ["Spring", "spring ", "Été", "Été", 'say "hi", ok', "two\r\nlines", "", None]
LABELS = [
    "live",
    "live",
    "live",
    "LIVE",
    " live",
    "held",
    "İ",
    "～",
    "\U0001f600",
    "",
    None,
]
COUNTS = [0, 1, 2, 5, 17, 40, 300, 10**12, -3, None]
AMOUNTS = [0.0, -0.0, 0.1, 0.2, 1.005, 2.675, 19.99, 250.0, 1e7 + 0.5, -4.25, NAN, None]
NUMBER_TEXTS = [
    *(
        "12",
        "+7",
        "-7.9",
        " 30\t",
        "007",
        "1e3",
        "1.5E-2",
        ".5",
        "5.",
        "0.0193",
        "9" * 20,
    ),
    *("NaN", "nan", "-NaN", "1,234", "$5", "5d", "0x1F", "٣", "12\n3", "n/a", "", None),
]
TIME_TEXTS = [
    *(
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
        "2025-03-08T21:30:00-05",
        "2025-03-09",
    ),
    *("2025-03-10T01:00:00+0530", "2025-03-09T20:30:00+18", "03-04-2025", "04-03-2025"),
    *("13-03-2025", "03-03-2025", "2025-11-02 01:30:00", "1970-01-01", "2099-12-31"),
    *(
        "2025-03-09T02:30:00+19",
        "2025-03-09T02:30:00+05:30",
        "2025-03-09T02:30:00",
        "2025-02-30",
    ),
    *(
        "2025-03-09T23:59:59.123456789-01:00",
        "2025-03-09T02:30:00.5",
        "2025-03-09 24:00:00",
    ),
    *(
        " 2025-03-09",
        "2025-03-09\n",
        "2025-3-9",
        "2025/03/09",
        "03/09/2025",
        "03/10/25",
    ),
    *(
        "12/31/99",
        "3/9/2025",
        "09.03.2025",
        "20250309",
        "1741487400",
        "2025-03-",
        "",
        None,
    ),
]
JSON_FILES = {
    "blank.json": " \n",
    "zero length.json": "",
    "empty list.json": "[]",
    "empty object.json": "{}",
    "cut off.json": '[{"campaign_id": "a"}, {"campaign_id": "b',
    "two documents.json": '{"campaign_id": "a"}\n{"campaign_id": "b"}',
    "comma between.json": '{"campaign_id": "a"}, {"campaign_id": "b"}',
    "trailing.json": '[{"campaign_id": "a"}] x',
    "extra bracket.json": '[{"campaign_id": "a"}]]',
    "null element.json": '[{"campaign_id": "a"}, null]',
    "scalar.json": "12",
    "list of texts.json": '["{}"]',
    "single quotes.json": "{'campaign_id': 'a'}",
    "100% a+b [x] é.json": '{"campaign_id": "first", "campaign_id": "last", "Campaign_Name": "x"}',
    "wrong shapes.json": json.dumps(
        [
            {
                "campaign_id": 42,
                "campaign_name": ["a", 1],
                "status": True,
                "metrics": "n/a",
            },
            {
                "metrics": {"clicks": 12000000.5, "impressions": " 7 ", "spend": "NaN"},
                "data": [],
            },
            {
                "audience": {"interests": "tea", "region": {"code": 3}},
                "metrics.clicks": 4,
            },
            {
                "audience": {"interests": [None, "tea", {"kind": "x"}]},
                "data_campaign_id": "no",
            },
            {
                "a/b": {"~": [[1.5, False], []], "": "nameless", 'it\'s "q"': 1},
                "*": {"*": "star"},
            },
        ],
        indent=2,
    ),
    "_hidden.json": '{"campaign_id": "hidden"}',
    "_a=b.json": '{"campaign_id": "hidden"}',
    ".hidden.json": '{"campaign_id": "hidden"}',
    "upper.JSON": '{"campaign_id": "hidden"}',
    "partial.json.tmp": '{"campaign_id": "hidden"}',
}
CSV_FILES = {
    "zero length.csv": "",
    "header only.csv": "ad_network_id,clicks\n",
    "shuffled.csv": 'clicks,"report_date",ad_network_id,clicks\r\n\r\n1,03/09/25,a,2\r\n,"",b,\r\n',
    "quoted.csv": 'ad_network_id,network_name\n"a,1","two\r\nlines ""q"""\n 5" tv , x \n""""\n',
    "ragged.csv": f"{NETWORK_COLUMNS.replace(' ', ',')}\na,b\n{'1,' * 12}\n\n ",
    "notes.txt": "ad_network_id\nhidden\n",
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate random rows from small pools of edge-case values to force duplicate keys and ties."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value, keep_probability=0.7):
        return value if rng.random() < keep_probability else None

    def random_list(factory):
        return maybe_null(
            [maybe_null(factory(), 0.85) for _ in range(rng.randrange(4))], 0.85
        )

    def random_received_at():
        offset = timedelta(
            days=pick([-5, 0, 2, 2, 25, 60]), microseconds=pick([0, 0, 500_000])
        )
        return datetime(2025, 3, 9, 2, 30) + offset

    def random_metrics():
        counters = {
            name: pick(COUNTS) for name in ("impressions", "clicks", "conversions")
        }
        return {**counters, "spend": pick(AMOUNTS)}

    def random_record():
        audience = {"region": pick(LABELS), "age_group": pick(LABELS)}
        return {
            "campaign_id": pick(IDS),
            "campaign_name": pick(NAMES),
            "vendor_timestamp": pick(TIME_TEXTS),
            "platform": pick(LABELS),
            "status": pick(LABELS),
            "metrics": maybe_null(random_metrics()),
            "audience": maybe_null(
                {**audience, "interests": random_list(lambda: pick(LABELS))}
            ),
        }

    def random_envelope():
        flat_metrics = {name: pick(NUMBER_TEXTS) for name in _METRICS}
        return {
            **random_record(),
            **flat_metrics,
            "region": pick(LABELS),
            "age_group": pick(LABELS),
        }

    def random_network_row():
        metrics = {name: pick(NUMBER_TEXTS) for name in NETWORK_COLUMNS.split()[5:]}
        return {
            "ad_network_id": pick(IDS),
            "network_name": pick(NAMES),
            "report_date": pick(TIME_TEXTS),
            "region": pick(LABELS[3:]),
            "device_type": pick(["TV", "tv, Phone ,TV", " , ", "", "Phone,,İ", None]),
            **metrics,
            "received_at": random_received_at(),
        }

    def random_page(page_id):
        def random_paged_record():
            creatives = random_list(
                lambda: {"format": pick(LABELS), "weight": pick(COUNTS)}
            )
            hour_blocks = random_list(lambda: random_list(lambda: rng.randrange(24)))
            return {
                **random_record(),
                "creatives": creatives,
                "hour_blocks": hour_blocks,
            }

        account = maybe_null(
            {"code": pick(IDS), "labels": random_list(lambda: pick(LABELS))}
        )
        data = random_list(random_paged_record)
        return {
            "page_id": page_id,
            "account": account,
            "data": data,
            "received_at": random_received_at(),
        }

    def random_fact(**overrides):
        day_offset = pick([*range(-3, 12), 20, 30, 33, 37, 45, -20155, 27000])
        timestamp = maybe_null(
            str(datetime(2025, 3, 9) + timedelta(day_offset, pick([0, 9000, 86399]))),
            0.9,
        )
        return {
            "id": pick(IDS),
            "vendor": pick(["vendor_a", "vendor_a", "vendor_b", "vendor c/d"]),
            "name": maybe_null(pick(NAMES), 0.2),
            **{
                column: pick(LABELS)
                for column in ("platform", "status", "region", "age_group")
            },
            **random_metrics(),
            "event_timestamp": timestamp,
            "etl_load_utc_ts": str(random_received_at().replace(microsecond=0)),
            "date_str": timestamp[:10] if timestamp else "invalid_date",
            **overrides,
        }

    def random_rule(rule_id):
        return {
            "rule_id": rule_id,
            "vendor": pick([None, "vendor_a", "vendor_z"]),
            "column_name": pick(["status", "region", "name", "id", "colour"]),
            "bad_value": pick(LABELS),
            "new_value": pick(LABELS[:-1]),
        }

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    campaigns = [
        {
            **random_envelope(),
            "data": maybe_null(random_envelope(), 0.4),
            "received_at": random_received_at(),
        }
        for _ in range(500)
    ]
    payload = json.dumps([{**row, "received_at": None} for row in campaigns[:100]])
    payload = payload.replace(": NaN", ': "NaN"')
    files = {**JSON_FILES, **CSV_FILES, "many.json": payload, "many (1).json": payload}
    infinite_spend_facts = [
        random_fact(id="d", vendor="vendor c/d", spend=INF, clicks=1) for _ in range(2)
    ]
    return {
        "campaign_feed": with_duplicates(campaigns),
        "network_feed": with_duplicates([random_network_row() for _ in range(500)])
        + [{**random_network_row(), "report_date": "2025-03-11", "spend_usd": " -Inf"}],
        "paged_feed": [random_page(page_id) for page_id in range(40)],
        "landing_files": [
            {"file_name": name, "received_at": random_received_at(), "content": content}
            for name, content in files.items()
        ],
        "fact_store": with_duplicates([random_fact() for _ in range(900)])
        + infinite_spend_facts,
        "repair_rules": [random_rule(rule_id) for rule_id in range(40)],
    }
