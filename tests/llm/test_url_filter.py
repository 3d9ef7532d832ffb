import random
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.url_filter import ACTIONS, filter_urls
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_df

# All URLs and filter lists are synthetic.
ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day_to_timestamp(day_offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def brute_force_verdict(url, fetched_at, entries):
    state = {}
    sorted_entries = sorted(
        entries,
        key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or day_to_timestamp(999)),
    )
    for list_name, pattern, action, listed_at, expires_at in sorted_entries:
        if listed_at <= fetched_at:
            state[list_name, pattern] = action, expires_at
    parsed_url, active = urlsplit(url), []
    for (list_name, pattern), (action, expires_at) in state.items():
        domain, slash, path = pattern.partition("/")
        is_match = f".{parsed_url.hostname}".endswith(f".{domain}")
        is_match &= f"{parsed_url.path}/".startswith(f"{slash}{path}/")
        if (
            is_match
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            active.append(
                (
                    -domain.count("."),
                    -pattern.count("/"),
                    action != "block",
                    list_name,
                    pattern,
                )
            )
    return (
        (len(active), *min(active)[3:], not min(active)[2])
        if active
        else (0, None, None, False)
    )


@pytest.mark.parametrize("period_days", [1, 30])
def test_filter_matches_brute_force_list_replay(spark, period_days):
    rng = random.Random(period_days)
    hosts = ["a.example", "www.a.example", "ba.example", "b.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day_to_timestamp(start_day),
            rng.choice([None, day_to_timestamp(start_day + rng.randint(-1, 20))]),
        )
        for start_day in rng.choices(range(5, 60, 3), k=120)
    ]
    captures = [
        (
            n,
            f"https://{rng.choice(hosts)}{rng.choice(paths)}?q=/x",
            day_to_timestamp(rng.randrange(70)),
        )
        for n in range(500)
    ]
    actual = filter_urls(
        create_df(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, entries * 2, ENTRIES_SCHEMA),
        period_days,
    )
    expected = [
        (n, *brute_force_verdict(url, fetched_at, entries))
        for n, url, fetched_at in captures
    ]
    assert_same_rows(
        actual.select("page_id", "n_active", "list_name", "pattern", "blocked"),
        expected,
    )


def test_edge_case_urls_and_entries_produce_expected_results(spark):
    entries = [
        (None, "HTTP://Bad.Example./shop/", "block", day_to_timestamp(0)),
        ("p", "[::1]", "block", day_to_timestamp(0)),
    ]
    entries += [
        ("p", None, "block", day_to_timestamp(0)),
        ("p", "ok.example", None, day_to_timestamp(0)),
        ("p", "ok.example", "block", None),
    ]
    blocked_urls = [
        "http://user:pw@WWW.bad.example.:8080//shop/a#b",
        "bad.example/shop",
        "http://[::1]:80/",
        "//bad.example/shop/" + "a/" * 50_000,
        "a." * 5000 + "bad.example/shop",
    ]
    allowed_urls = [
        None,
        "",
        "http://",
        "http://ok.example/bad.example/shop",
        "http://bad.example/Shop",
        "http://bad.example@ok.example/shop",
    ]
    rows = [
        (1, url, day_to_timestamp(1)) for url in blocked_urls * 2 + allowed_urls
    ] + [(None, blocked_urls[1], None)]
    captures = create_df(spark, rows, CAPTURES_SCHEMA).withColumns(
        {"pattern": F.lit(1), "url_key": F.lit(2), "labels": F.lit(3)}
    )
    actual = filter_urls(
        captures, create_df(spark, entries, ENTRIES_SCHEMA.rpartition(",")[0])
    )
    expected = [
        (url, 2, 3, url in blocked_urls and fetched_at is not None)
        for _, url, fetched_at in rows
    ]
    assert_same_rows(actual.select("url", "url_key", "labels", "blocked"), expected)


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures = create_df(
        spark, [(1, "http://a.example", day_to_timestamp(1))], CAPTURES_SCHEMA
    )
    entries = create_df(
        spark, [("p", "a.example", "block", day_to_timestamp(0), None)], ENTRIES_SCHEMA
    )
    assert filter_urls(captures, entries.limit(0)).select(
        "n_active", "blocked"
    ).collect() == [(0, False)]
    assert filter_urls(captures.limit(0), entries).isEmpty()
