"""Reference implementations of the fetch queries, simulating requests sequentially."""

from datetime import datetime
from functools import cache
from types import SimpleNamespace

from tests.plain import documents as d
from tests.plain import pages
from tests.plain.basics import group_by
from tests.plain.goals import RAW_TABLES

RUN_TIME = datetime(2024, 3, 11)
TEAM_URL = "https://api.example.com/team/{}"


@cache
def _group_replies_by_url(t):
    return group_by(
        sorted(t.http_replies, key=lambda row: (row.attempt, -row.reply_id)),
        lambda row: row.url,
    )


def _simulate_attempts(t, url, max_attempts, is_terminal, **request):
    attempts = []
    while len(attempts) < max_attempts and not (attempts and is_terminal(attempts[-1])):
        replies = [
            (row.status, row.body)
            for row in _group_replies_by_url(t)[url]
            if row.attempt <= len(attempts) + 1
        ]
        status, body = replies[-1] if replies else (None, None)
        # Redact the token (a dummy value, not a real credential).
        body = body and body.replace("demo-token-0000", "***")
        attempts.append(
            SimpleNamespace(
                url=url, status=status, body=body, attempt=len(attempts) + 1, **request
            )
        )
    return attempts


@cache
def _simulate_crawls(t):
    """Return the fetch attempts for each link, grouped by listing URL."""
    crawls = {}
    for url in sorted({row.url for row in t.listing_responses}):
        links = pages.extract_links(
            _simulate_attempts(
                t, url, 6, lambda reply: pages.extract_links(reply) is not None
            )[-1]
        )
        crawls[url] = [
            _simulate_attempts(t, link, 6, lambda reply: reply.status == 200)
            for link in set(links or [])
        ]
    return crawls


def _simulate_api_attempts(t, url, **request):
    def is_terminal(reply):
        return (
            d.get_data_entries(reply) is not None
            or reply.feed == "members"
            and reply.status not in (200, None)
        )

    return _simulate_attempts(t, url, 4, is_terminal, **request)


@cache
def _simulate_sync(t):
    """Return the final reply to each sync request."""

    def fetch(url, **request):
        return _simulate_api_attempts(t, url, **request)[-1]

    list_replies = [
        fetch(
            row.url,
            feed=row.feed,
            goal_status=row.goal_status,
            source_id=row.request_id,
        )
        for row in t.list_requests
        if row.feed in ("users", "teams", "goals")
    ]
    listed_team_ids = {
        record.key
        for reply in list_replies
        if reply.feed == "teams"
        for record in d.records(reply)
    }
    team_ids = listed_team_ids - {None} | {row.team_id for row in t.teams_raw}
    return list_replies + [
        fetch(TEAM_URL.format(team), feed="members", goal_status=None, source_id=team)
        for team in team_ids
    ]


def fetch_live_responses(t):
    attempts = []
    for url, crawls in group_by(t.listing_responses, lambda row: row.url).items():
        first_id = min(crawl.crawl_id for crawl in crawls)
        attempts += _simulate_attempts(
            t,
            url,
            6,
            lambda reply: pages.extract_links(reply) is not None,
            feed="listing",
            source_id=first_id,
        )
    for row in (
        row for row in t.list_requests if row.feed in ("users", "teams", "goals")
    ):
        attempts += _simulate_api_attempts(
            t, row.url, feed=row.feed, source_id=row.request_id
        )
    for row in t.teams_raw:
        attempts += _simulate_api_attempts(
            t, TEAM_URL.format(row.team_id), feed="members", source_id=row.team_id
        )
    return [(r.feed, r.source_id, r.attempt, r.url, r.status, r.body) for r in attempts]


def fetch_and_archive_crawl(t):
    for listing_url, link_attempts in _simulate_crawls(t).items():
        if all(attempts[-1].status == 200 for attempts in link_attempts):
            yield from (
                (listing_url, r.url, RUN_TIME.date(), r.attempt, r.body)
                for *_, r in link_attempts
            )


def fetch_and_load_sync(t):
    rows = {
        (feed, key): (loaded_at, None, None, None, d.encode(d.decode(document)))
        for feed, table in RAW_TABLES.items()
        for key, loaded_at, document in (
            vars(row).values() for row in getattr(t, table)
        )
    }
    for reply in sorted(
        _simulate_sync(t),
        key=lambda r: (r.goal_status is not None, r.goal_status or 0, r.source_id),
    ):
        for r in (record for record in d.records(reply) if record.key is not None):
            loaded_at, *_ = rows.get((r.feed, r.key), [RUN_TIME])
            rows[r.feed, r.key] = (
                loaded_at,
                r.source_id,
                r.attempt,
                r.position,
                d.encode(r.value),
            )
    return [(*key, *row) for key, row in rows.items()]
