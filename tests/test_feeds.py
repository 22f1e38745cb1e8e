"""Tests for response parsing against the standard library's JSON decoder. The corrupted bodies are synthetic."""

from random import Random
from types import SimpleNamespace

from pyspark.sql.functions import transform

from gleanery.functions.json_values import as_json
from gleanery.plans.goals import feeds
from gleanery.schemas import TABLES
from tests.builders import day, envelope, timestamp_at
from tests.comparing import normalized_rows
from tests.plain import documents

RECORD = '{"user_id": "7", "team_id": -0, "goal_id": 10, "x": [1.50e1, "~\\"", {"y": null}], "z": true}'


def generate_corrupted_responses(count: int) -> list[tuple]:
    """Generate responses by inserting, replacing or deleting up to two characters in a valid body."""
    rng, rows = Random(count), []
    for response_id in range(count):
        feed = rng.choice(feeds.FEEDS).name
        body = envelope(feed, RECORD)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(body) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\~01-+.eEnu/' \t\n\0\xa0"])
            body = body[:offset] + inserted + body[offset + rng.randrange(2) :]
        rows.append((response_id, day(0), timestamp_at(0), feed, None, None, 200, body))
    return rows


def test_corrupted_body_parses_iff_valid_json_with_expected_structure(frame):
    rows = generate_corrupted_responses(30_000)
    parsed_df = feeds.parse_responses(frame("api_responses", rows))
    records_by_response = dict(
        normalized_rows(parsed_df.select("response_id", transform("records", as_json)))
    )
    for row in rows:
        response = SimpleNamespace(**dict(zip(TABLES["api_responses"].names, row)))
        records = records_by_response[response.response_id]
        assert (records is None) == (
            documents.get_data_entries(response) is None
        ), response.body
        expected = [record.value for record in documents.records(response)]
        assert list(map(documents.decode, records or [])) == expected, response.body


def collect_keys_and_problems(frame, *bodies: tuple[str, str]) -> list[tuple]:
    rows = [
        (n, day(0), timestamp_at(0), feed, None, None, 200, body)
        for n, (feed, body) in enumerate(bodies)
    ]
    records_df = feeds.extract_records(frame("api_responses", rows)).orderBy(
        "response_id", "position"
    )
    return normalized_rows(records_df.select("key", "problem"))


def test_duplicate_envelope_field_uses_last_value(frame):
    assert collect_keys_and_problems(
        frame,
        ("users", '{"data":{"user":"x","user":[{"user_id":1}]}}'),
        ("teams", '{"data":7,"data":{"team":[{"team_id":2}]}}'),
        ("members", '{"data":[],"data":{"team":{"team_id":3}}}'),
        (
            "goals",
            '{"data":{"goal":[{"people_goals":1.5,"people_goals":[{"goal_id":4}]}]}}',
        ),
        ("users", '{"data":{"user":[{"user_id":5}],"user":"x"}}'),
        ("users", '{"data":{"user":[{"user_id":6}]}},null]} not json'),
    ) == [
        (1, None),
        (2, None),
        (3, None),
        (4, None),
        (None, "bad_body"),
        (None, "bad_body"),
    ]
