"""Test that JSON landing files are ingested losslessly. All test files are synthetic."""

import json
import random
from datetime import datetime

import pytest
from adtally.plans import loads, nested, streams
from adtally.streaming.stores import FileIngestionStream
from tests.archives import write_archive
from tests.comparing import assert_same_rows

RECEIVED_AT = datetime(2025, 4, 14)
NUMBER_FORMATS_JSON = """[
    {"campaign_id": 1.10, "metrics": {"clicks": 1e3, "spend": 1e3}},
    {"campaign_id": 1.1, "metrics": {"clicks": 7.90}},
    {"campaign_id": {"z": 100.0, "a": ["{x", true]}, "metrics": "{\\"clicks\\": 5}"}
]"""
IDS_AND_CLICKS = [("1.10", None), ("1.1", 7), ('{"z":100.0,"a":["{x",true]}', None)]


@pytest.fixture(scope="module")
def spelled(tmp_path_factory):
    files = {
        "export 2025-04-14T10:00.json": NUMBER_FORMATS_JSON,
        "b:c.csv": "clicks\n",
        "none.json": "",
    }
    rows = [
        {"file_name": name, "received_at": RECEIVED_AT, "content": text}
        for name, text in files.items()
    ]
    return write_archive(tmp_path_factory.mktemp("spelled"), landing_files=rows)


@pytest.mark.parametrize(
    "plan", [loads.ingest_landing_folder, streams.stream_landing_ingest]
)
def test_ids_differing_only_in_number_format_remain_distinct(spark, spelled, plan):
    assert_same_rows(plan(spark, spelled).select("id", "clicks"), IDS_AND_CLICKS)


@pytest.fixture
def pages(tmp_path):
    records = [
        {"campaign_id": f"c{number}", "note": '"data": [,]'} for number in range(200)
    ]
    page = json.dumps(
        {"a": [1, 2], "status": "on", "data": records, "z": [3, 4], "platform": "p"}
    )
    files = {
        "page.json": page,
        "cut off.json": page[:-40],
        "no list.json": json.dumps({"campaign_id": "lone", "other": records}),
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_text(content)
    expected_facts = [(f"c{number}", "on", "p") for number in range(200)]
    return str(tmp_path / "landing"), [
        *expected_facts,
        ("lone", None, None),
        (None, None, None),
    ]


def test_explode_and_flatten_preserve_top_level_and_nested_interests(spark, tmp_path):
    def make_campaign(campaign_id, *interests):
        return {"campaign_id": campaign_id, "audience": {"interests": list(interests)}}

    campaigns = [
        {
            **make_campaign("top", "tea", None),
            "data": make_campaign("inner", "maps", "art"),
        },
        {"data": make_campaign("only inner", "golf")},
        make_campaign("none"),
    ]
    feed_records = [campaign | {"received_at": RECEIVED_AT} for campaign in campaigns]
    archive = write_archive(tmp_path, campaign_feed=feed_records)
    array_columns = ["audience_interests", "data_audience_interests"]
    assert_same_rows(
        nested.explode_arrays(spark, archive).select(
            "campaign_id", "data_campaign_id", *array_columns
        ),
        [
            *(
                ("top", "inner", outer, inner)
                for outer in ("tea", None)
                for inner in ("maps", "art")
            ),
            (None, "only inner", None, "golf"),
            ("none", None, None, None),
        ],
    )
    serialized_arrays = [
        ('["tea",null]', '["maps","art"]'),
        (None, '["golf"]'),
        ("[]", None),
    ]
    assert_same_rows(
        nested.flatten_structs(spark, archive).select(*array_columns, "received_at"),
        [(*pair, "2025-04-14 00:00:00") for pair in serialized_arrays],
    )
