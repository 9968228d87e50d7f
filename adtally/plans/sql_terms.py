"""DuckDB SQL fragments and expression builders shared by the plans."""

RECORD_COLUMNS = """
id, vendor, name, platform, status, region, age_group, impressions, clicks, conversions, spend,
event_timestamp, date_str
"""
FACT_COLUMNS = RECORD_COLUMNS.replace("date_str", "etl_load_utc_ts, date_str")
FACT_KEY = "vendor, id, event_timestamp"
CONTENT_COLUMNS = (
    "clicks, name, platform, status, region, age_group, impressions, conversions, spend"
)
DEDUP_ORDER = ", ".join(
    f"{column} DESC NULLS LAST" for column in CONTENT_COLUMNS.split(", ")
)

DATE_STR = "coalesce(left(event_timestamp, 10), 'invalid_date') AS date_str"
WEEK = "date_trunc('week', TRY_CAST(date_str AS DATE))::DATE"
SPEND = "(CASE WHEN spend IS NULL OR isnan(spend) THEN 0 ELSE spend END)"

TOTAL_SPEND = f"sum({SPEND}) AS total_spend"
TOTAL_CLICKS = "sum(coalesce(clicks, 0))::BIGINT AS total_clicks"
TOTAL_CONVERSIONS = "sum(coalesce(conversions, 0))::BIGINT AS total_conversions"
TOTAL_IMPRESSIONS = "sum(coalesce(impressions, 0))::BIGINT AS total_impressions"

REPORTED_FACTS = "(SELECT * FROM fact_store WHERE clicks IS NOT NULL)"
CAMPAIGN_FACTS = f"""
(SELECT * FROM {REPORTED_FACTS} WHERE id IS NOT NULL AND date_str <> 'invalid_date')
"""
PAID_CLICKS = (
    "(SELECT * FROM fact_store WHERE clicks > 0 AND spend > 0 AND isfinite(spend))"
)


def _if_matches(text: str, regex: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{regex}') THEN {value} END"


def count(text: str) -> str:
    """Parse a string as a BIGINT count."""
    integer_expr = rf"TRY_CAST(regexp_extract({text}, '[+-]?\d+') AS BIGINT)"
    return _if_matches(text, r"[[:space:]]*[+-]?\d+(\.\d*)?[[:space:]]*", integer_expr)


def amount(text: str) -> str:
    """Parse a string as a DOUBLE."""
    regex = r"(?i)[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*"
    return _if_matches(
        text, regex, f"TRY_CAST(regexp_extract({text}, '[^[:space:]]+') AS DOUBLE)"
    )


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as a string with second precision."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def spelled(text: str, regex: str, fmt: str) -> str:
    """Parse a timestamp with the given format. The regex guards against DuckDB's lenient parsing."""
    return _if_matches(text, regex, f"try_strptime({text}, '{fmt}')")


def parse_iso_timestamp(text: str, suffix_regex: str) -> str:
    """Parse an ISO 8601 timestamp with an optional offset of up to 18 hours, converting to UTC."""
    local_ts = f"try_strptime(left({text}, 19), '%Y-%m-%dT%H:%M:%S')"
    offset = (
        rf"rpad(replace(regexp_extract({text}[20:], '[+-](.*)', 1), ':', ''), 4, '0')"
    )
    minutes = f"(TRY_CAST({offset}[1:2] AS INT) * 60 + TRY_CAST({offset}[3:4] AS INT))"
    sign = f"(CASE WHEN contains({text}[20:], '-') THEN -1 ELSE 1 END)"
    utc_ts = f"CASE WHEN {minutes} <= 1080 THEN {local_ts} - to_minutes({sign} * {minutes}) END"
    return _if_matches(
        text, r"\d{4}-\d\d-\d\dT[0-2]\d:[0-5]\d:[0-5]\d" + suffix_regex, utc_ts
    )


def parse_vendor_time(text: str) -> str:
    """Parse any of vendor A's timestamp formats into a UTC timestamp string."""
    parse_exprs = [
        parse_iso_timestamp(text, r"(Z|[+-]\d\d([0-5]\d)?)"),
        spelled(text, r"\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d", "%Y-%m-%d %H:%M:%S"),
        spelled(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        spelled(text, r"\d\d-\d\d-\d{4}", "%m-%d-%Y"),
        spelled(text, r"\d\d-\d\d-\d{4}", "%d-%m-%Y"),
    ]
    return format_timestamp(f"coalesce({', '.join(parse_exprs)})")


def report_date(text: str) -> str:
    """Parse any of vendor B's date formats into a timestamp string at midnight."""
    with_century = f"try_strptime({text}[1:6] || '20' || {text}[7:8], '%m/%d/%Y')"
    parse_exprs = [
        spelled(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        spelled(text, r"\d{4}/\d\d/\d\d", "%Y/%m/%d"),
        spelled(text, r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
        spelled(text, r"\d\d-\d\d-\d{4}", "%m-%d-%Y"),
        _if_matches(text, r"\d\d/\d\d/\d\d", with_century),
    ]
    return format_timestamp(f"coalesce({', '.join(parse_exprs)})")


def cents(dollars: str) -> str:
    """Round dollars to the nearest cent using decimal arithmetic, with ties away from zero."""
    return (
        f"coalesce(round(TRY_CAST({dollars} AS DECIMAL(30, 6)), 2)::DOUBLE, {dollars})"
    )


def folded(text: str) -> str:
    """Trim surrounding spaces and lowercase ASCII letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(trim({text}, ' '), '{upper}', '{upper.lower()}')"


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two relations on comma-separated columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )
