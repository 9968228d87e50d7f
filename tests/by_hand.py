"""A pure-Python reference implementation of the rules for landed files, used to verify the jobs."""

import csv
import io
import json
import re
from datetime import datetime, timezone

from tests.archives import NETWORK_COLUMNS

TIME_FORMATS = {
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(Z|[+-]((0\d|1[0-7])\d\d|1800))": "%Y-%m-%dT%H:%M:%S%z",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d-\d\d-\d{4}": "%m-%d-%Y",
    r"\d{2}-\d{2}-\d{4}": "%d-%m-%Y",
}
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}/\d\d/\d\d": "%Y/%m/%d",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d\d-\d\d-\d{4}": "%m-%d-%Y",
}


def parse_timestamp(text: str | None, formats: dict[str, str]) -> str | None:
    text = re.sub(r"(T.*[+-]\d\d)\Z", r"\g<1>00", text or "")
    text = re.sub(r"\A(\d\d/\d\d/)(\d\d)\Z", r"\g<1>20\2", text)
    for regex, time_format in formats.items():
        if re.fullmatch(regex, text, re.ASCII):
            try:
                parsed = datetime.strptime(text, time_format)
            except ValueError:
                continue
            return str(parsed.astimezone(timezone.utc) if parsed.tzinfo else parsed)[
                :19
            ]
    return None


def read_count(text: str | None) -> int | None:
    match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text or "", re.ASCII)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def read_amount(text: str | None) -> float | None:
    if (
        text is None
        or not text.isascii()
        or re.search(r"(?i)[_\x1c-\x1f]|[+-]nan", text)
    ):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def is_data_file(file: dict, suffix: str) -> bool:
    return file["file_name"].endswith(suffix) and file["file_name"][0] not in "_."


def json_records(content: str) -> list[dict] | None:
    """Return the records in a JSON file, or None if it is malformed."""
    if not content.strip():
        return []
    try:
        document = json.loads(content)
    except ValueError:
        return None
    records = document if isinstance(document, list) else [document]
    return records if all(isinstance(record, dict) for record in records) else None


def iter_valid_json_records(files: list[dict]):
    """Yield ``(file, record number, record)`` for each record in the well-formed JSON files."""
    for file in files:
        if is_data_file(file, ".json"):
            for record_number, record in enumerate(
                json_records(file["content"]) or [], 1
            ):
                yield file, record_number, record


def scan_json_files(files: list[dict]):
    """Yield ``(file name, record)`` pairs; a malformed file yields one empty record."""
    for file in files:
        if is_data_file(file, ".json"):
            records = json_records(file["content"])
            for record in [{}] if records is None else records:
                yield file["file_name"], record


def csv_lines(content: str) -> tuple[list[str], list[list[str]]]:
    rows = [row for row in csv.reader(io.StringIO(content, newline="")) if row]
    return (rows[0], rows[1:]) if rows else ([], [])


def scan_csv_files(files: list[dict]):
    """Yield ``(file name, row)`` pairs, with each row as a dict of the ten known columns."""
    for file in files:
        if is_data_file(file, ".csv"):
            header, rows = csv_lines(file["content"])
            for row in rows:
                fields = dict(reversed(list(zip(header, row))))
                yield file["file_name"], {
                    n: fields.get(n) or None for n in NETWORK_COLUMNS.split()
                }


def get_value_at_path(record, path: str):
    for key in path.split("."):
        record = record.get(key) if isinstance(record, dict) else None
    return record


def get_text_at_path(record: dict, path: str) -> str | None:
    value = get_value_at_path(record, path)
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def iter_json_leaves(value, path: tuple = ()):
    """Yield ``(path, value)`` for each string, number or boolean leaf."""
    if isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_json_leaves(child, (*path, key))
    elif value is not None:
        yield path, value


def to_json_pointer(path) -> str:
    return "".join("/" + str(key).replace("~", "~0").replace("/", "~1") for key in path)


def get_json_type(value) -> str:
    return {str: "string", bool: "boolean"}.get(type(value), "number")


def build_campaign_fact(record: dict) -> tuple:
    def coalesce_paths(convert, *paths):
        candidate_paths = (prefix + path for path in paths for prefix in ("", "data."))
        values = (
            convert(get_text_at_path(record, candidate))
            for candidate in candidate_paths
        )
        return next((value for value in values if value is not None), None)

    def coalesce_text(*paths):
        return coalesce_paths(lambda text: text, *paths)

    timestamp = coalesce_paths(
        lambda text: parse_timestamp(text, TIME_FORMATS), "vendor_timestamp"
    )
    return (
        coalesce_text("campaign_id"),
        "vendor_a",
        *(coalesce_text(name) for name in ("campaign_name", "platform", "status")),
        *(coalesce_text(f"audience.{name}", name) for name in ("region", "age_group")),
        *(
            coalesce_paths(read_count, f"metrics.{n}", n)
            for n in ("impressions", "clicks", "conversions")
        ),
        coalesce_paths(read_amount, "metrics.spend", "spend"),
        timestamp,
        timestamp[:10] if timestamp else "invalid_date",
    )


def build_network_fact(row: dict) -> tuple:
    timestamp = parse_timestamp(row["report_date"], DATE_FORMATS)
    name = row["network_name"]
    return (
        *(row["ad_network_id"], "vendor_b", name, name, None, row["region"], None),
        *(read_count(row["impressions"]), read_count(row["clicks"]), None),
        *(
            read_amount(row["spend_usd"]),
            timestamp,
            timestamp[:10] if timestamp else "invalid_date",
        ),
    )


def extract_facts(files: list[dict]) -> list[tuple]:
    """Return every conformed record in the files as a fact tuple without the load timestamp."""
    campaign_facts = [
        build_campaign_fact(record) for _, record in scan_json_files(files)
    ]
    return campaign_facts + [
        build_network_fact(row) for _, row in scan_csv_files(files)
    ]


def key_of(fact: tuple) -> tuple:
    return fact[1], fact[0], fact[11]


def survivor_rank(fact: tuple) -> list[tuple]:
    values = (fact[8], *fact[2:8], *fact[9:11])
    return [(0,) if v is None else (2,) if v != v else (1, v) for v in values]


def deduplicate_facts(facts: list[tuple]) -> list[tuple]:
    return list(
        {key_of(fact): fact for fact in sorted(facts, key=survivor_rank)}.values()
    )
