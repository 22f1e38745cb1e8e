"""Reference implementations of the goal queries. JSON columns use the compact format of `documents.encode`."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise
from types import SimpleNamespace

from tests.plain import catalog
from tests.plain import documents as d
from tests.plain.basics import (
    WHITESPACE,
    Tables,
    deduplicate_responses,
    fold,
    group_by,
    mean,
)

AS_OF = datetime(2024, 3, 4, tzinfo=timezone.utc)
RAW_TABLES = {
    "users": "users_raw",
    "teams": "teams_raw",
    "members": "team_members_raw",
    "goals": "goals_raw",
}
FEED_BY_TABLE = {
    "users": "users",
    "teams": "teams",
    "team_members": "members",
    "goals": "goals",
    "metrics": "goals",
}
NESTED_TABLES = ("team_members", "metrics")


@cache
def _get_ordered_records(t):
    def load_order(r):
        return r.sync_date, r.goal_status is not None, r.goal_status or 0, r.response_id

    return [
        record
        for r in sorted(deduplicate_responses(t.api_responses), key=load_order)
        for record in d.records(r)
    ]


def versions(t, feed):
    return [
        record
        for record in _get_ordered_records(t)
        if record.feed == feed and record.key is not None
    ]


def _get_daily_versions(t, feed):
    latest = {
        (version.key, version.sync_date): version for version in versions(t, feed)
    }
    return group_by(latest.values(), lambda version: version.key)


@cache
def _get_stored_rows(t, feed):
    rows = (vars(row).values() for row in getattr(t, RAW_TABLES[feed]))
    return {
        key: SimpleNamespace(
            loaded=loaded_at, value=d.decode(document), response_id=None, position=None
        )
        for key, loaded_at, document in rows
    }


@cache
def _get_upserted_rows(t, feed, only_known_teams=True):
    table = dict(_get_stored_rows(t, feed))
    for version in versions(t, feed):
        if (
            feed != "members"
            or not only_known_teams
            or version.team_id in _get_upserted_rows(t, "teams")
        ):
            loaded_at = (
                table[version.key].loaded
                if version.key in table
                else version.fetched_at
            )
            table[version.key] = SimpleNamespace(**vars(version), loaded=loaded_at)
    return table


@cache
def _parse_entities(t, table, source=_get_stored_rows):
    rows = source(t, FEED_BY_TABLE[table]).items()
    if table in NESTED_TABLES:
        return [
            entity
            for key, row in rows
            for entity in d.parse_nested_entities(table, key, row.value) or []
        ]
    return [d.parse_entity(table, key, row.value) for key, row in rows]


def get_valid_entities(t, table, source=_get_stored_rows):
    return [entity for entity in _parse_entities(t, table, source) if not entity.bad]


def _group_by_key(entities):
    return group_by(entities, lambda entity: entity.key)


def _column(entities, name):
    return {entity.key: getattr(entity, name) for entity in entities}


def _find_invalid_lists(t, table):
    rows = (
        _get_stored_rows(t, FEED_BY_TABLE[table]).items()
        if table in NESTED_TABLES
        else []
    )
    return [
        (key, row.value)
        for key, row in rows
        if d.parse_nested_entities(table, key, row.value) is None
    ]


def _filter_unique_keys(entities, name):
    counts = Counter(getattr(entity, name) for entity in entities)
    counts[None] = 0
    return [entity for entity in entities if counts[getattr(entity, name)] == 1]


def _apply_key_constraints(t, source):
    """Return each table's rows with a valid primary key, and the subset that also has valid foreign keys."""
    pk_valid = {table: get_valid_entities(t, table, source) for table in FEED_BY_TABLE}
    pk_valid["goals"] = _filter_unique_keys(pk_valid["goals"], "goal_id")
    pk_valid["metrics"] = _filter_unique_keys(pk_valid["metrics"], "metric_id")
    owners, teams = (
        {None, *_group_by_key(pk_valid[table])} for table in ("users", "teams")
    )
    goals = [goal for goal in pk_valid["goals"] if goal.goal_id in source(t, "goals")]
    goals = [
        goal
        for goal in goals
        if goal.goal_owner in owners and goal.goal_team_id in teams
    ]
    goal_ids = {goal.goal_id for goal in goals}
    metrics = [metric for metric in pk_valid["metrics"] if metric.key in goal_ids]
    return pk_valid, {**pk_valid, "goals": goals, "metrics": metrics}


def people(t):
    members_by_team = _group_by_key(
        member
        for member in get_valid_entities(t, "team_members")
        if member.id is not None
    )
    return {
        team: {member.id for member in members}
        for team, members in members_by_team.items()
    }


def _get_ingested_rows(t, feed, *names):
    for key, row in _get_upserted_rows(t, feed).items():
        texts = (d.text(d.fields(row.value).get(name)) for name in names)
        yield key, row.loaded, d.encode(row.value), row.response_id, *texts


def prepare_landing_tables(t):
    yield "raw_pages", True, 0, "id,crawl_date,url,html"
    yield "ads", True, 0, "id,load_date,url,id_num,price,release_text,screen,color"
    for feed, table in RAW_TABLES.items():
        columns = (
            f"{d.KEY_FIELDS[feed]},datetime_load,{table.removesuffix('s_raw')}_data"
        )
        yield table, False, len(getattr(t, table)), columns


def query_tables_by_name(t):
    types = {
        "": "string",
        "name": "string",
        "id": "bigint",
        "epoch": "timestamp",
        "number": "decimal(38,9)",
    }
    columns = {
        "raw_pages": "id:id crawl_date:date url html",
        "ads": "id:id load_date:date url id_num price:int release_text screen color",
    }
    for feed, table in RAW_TABLES.items():
        columns[table] = (
            f"{d.KEY_FIELDS[feed]}:id datetime_load:timestamp_ntz {table.removesuffix('s_raw')}_data"
        )
    for table, feed in FEED_BY_TABLE.items():
        key = "" if table == "goals" else f"{d.KEY_FIELDS[feed]}:id "
        columns[table] = key + d.FIELDS[table].replace("goal_type:", "goal_type_name:")

    for stage, source in (("before", _get_stored_rows), ("after", _get_upserted_rows)):
        rows = {
            name: [tuple(vars(row).values()) for row in getattr(t, name)]
            for name in list(columns)[:6]
        }
        if stage == "after":
            rows["ads"] = [("any id", *row) for row in catalog.load_price_ledger(t)]
            for feed, table in RAW_TABLES.items():
                upserts = {
                    key: (key, row.loaded, row.value)
                    for key, row in source(t, feed).items()
                    if row.position
                }
                rows[table] = list(
                    ({row[0]: row for row in rows[table]} | upserts).values()
                )
        for table, entities in _apply_key_constraints(t, source)[1].items():
            rows[table] = [
                entity.row if table == "goals" else (entity.key, *entity.row)
                for entity in entities
            ]
        for table, table_rows in rows.items():
            for i, (name, _, kind) in enumerate(
                column.partition(":") for column in columns[table].split()
            ):
                yield stage, table, name, i + 1, types.get(kind, kind), len(
                    table_rows
                ), sum(row[i] is None for row in table_rows)


def check_landing_keys(t):
    for table in ("raw_pages", "ads", *RAW_TABLES.values()):
        rows = [tuple(vars(row).values()) for row in getattr(t, table)]
        key_counts = Counter(row[3:5] if table == "ads" else row[:1] for row in rows)
        duplicate_counts = [
            count for key, count in key_counts.items() if count > 1 and None not in key
        ]
        null_count = sum(count for key, count in key_counts.items() if None in key)
        yield table, len(rows), null_count, len(duplicate_counts), sum(duplicate_counts)


def goals_by_status(t):
    open_only_tables = Tables(t.folder)
    open_only_tables.api_responses = [r for r in t.api_responses if r.goal_status == 1]
    return _get_ingested_rows(open_only_tables, "goals", "goal_status")


def json_records(t):
    for v in (version for feed in RAW_TABLES for version in versions(t, feed)):
        yield v.response_id, v.position, v.feed, v.sync_date, v.goal_status, v.key, d.encode(
            v.value
        )


def sync_coverage(t):
    for feed in RAW_TABLES:
        seen_keys, prev_keys = set(), set()
        for day, day_versions in group_by(
            versions(t, feed), lambda version: version.sync_date
        ).items():
            keys = set(_group_by_key(day_versions))
            yield feed, day, len(keys), len(keys - seen_keys), len(
                keys & seen_keys - prev_keys
            ), len(prev_keys - keys)
            seen_keys, prev_keys = seen_keys | keys, keys


def ingest_users(t):
    return _get_ingested_rows(t, "users", "email", "status", "last_visited_at")


def ingest_teams(t):
    return _get_ingested_rows(t, "teams", "team_name", "updated_at", "parent_team_id")


def ingest_goals(t):
    return _get_ingested_rows(
        t, "goals", "goal_status", "goal_progress", "goal_permission"
    )


def ingest_team_members(t):
    for row in _get_ingested_rows(t, "members"):
        members = d.parse_nested_entities("team_members", row[0], d.decode(row[2]))
        yield *row, None if members is None else len(members)


def sync_raw_tables(t):
    for feed, table in RAW_TABLES.items():
        responses = [
            r for r in deduplicate_responses(t.api_responses) if r.feed == feed
        ]
        responses = [
            r
            for r in responses
            if feed != "members" or r.team_id in _get_upserted_rows(t, "teams")
        ]
        before = len(_get_stored_rows(t, feed))
        after = len(_get_upserted_rows(t, feed))
        untouched = sum(
            row.response_id is None for row in _get_upserted_rows(t, feed).values()
        )
        skipped = sum(record.key is None for r in responses for record in d.records(r))
        failed = sum(d.get_data_entries(r) is None for r in responses)
        yield table, before, after - before, before - untouched, untouched, after, skipped, failed


def erase_users(t):
    disabled_ids = {
        key
        for key, row in _get_stored_rows(t, "users").items()
        if d.fields(row.value).get("status") == "disabled"
    }
    for table in ("users_raw", "team_members_raw", "goals_raw"):
        for key, loaded_at, document in (
            vars(row).values() for row in getattr(t, table)
        ):
            value = d.decode(document)
            root, members = d.fields(value), d.fields(value).get("team_members")
            members = map(d.fields, members if isinstance(members, list) else [])
            pii_by_table = {
                "users_raw": [(root, key, "email external_id profile")],
                "team_members_raw": [
                    (m, d.integer(m.get("id")), "email first_name last_name")
                    for m in members
                ],
                "goals_raw": [
                    (root, d.integer(root.get("goal_owner")), "goal_owner_full_name")
                ],
            }
            to_erase = (
                (fields, names.split())
                for fields, user_id, names in pii_by_table[table]
                if user_id in disabled_ids
            )
            removed = [
                fields.pop(name)
                for fields, names in to_erase
                for name in names
                if name in fields
            ]
            yield table, key, loaded_at, len(removed), d.encode(value)


def stream_raw_upsert(t):
    for feed in RAW_TABLES:
        for key, row in _get_upserted_rows(t, feed, False).items():
            yield feed, key, row.loaded, row.response_id, row.position, d.encode(
                row.value
            )


def publish_raw_tables_to_database(t):
    yield from (
        ("raw_pages", *vars(page).values(), None, d.encode(None), None, None)
        for page in t.raw_pages
    )
    timestamp_fields = {
        "users": "last_visited_at",
        "teams": "updated_at",
        "goals": "goal_modified_at",
    }
    for feed, table in RAW_TABLES.items():
        for key, row in _get_upserted_rows(t, feed, False).items():
            timestamp = d.text(d.fields(row.value).get(timestamp_fields.get(feed)))
            member_count = (
                len(d.parse_nested_entities("team_members", key, row.value) or [])
                if feed == "members"
                else None
            )
            yield table, key, None, None, None, row.loaded, d.encode(
                row.value
            ), timestamp, member_count


def publish_typed_tables_to_database(t):
    rows, columns = [], {}
    for table, entities in _apply_key_constraints(t, _get_stored_rows)[1].items():
        names = [
            d.KEY_FIELDS[FEED_BY_TABLE[table]],
            *(field.partition(":")[0] for field in d.FIELDS[table].split()),
        ]
        columns |= dict.fromkeys(names)
        rows += [
            (table, dict(zip(names, (entity.key, *entity.row)))) for entity in entities
        ]
    return [(table, *map(row.get, columns)) for table, row in rows]


def stream_typed_metrics(t):
    return [
        (metric.key, metric.position, *metric.row)
        for metric in get_valid_entities(t, "metrics", _get_upserted_rows)
    ]


def build_users(t):
    return [(user.key, *user.row) for user in get_valid_entities(t, "users")]


def build_teams(t):
    return [(team.key, *team.row) for team in get_valid_entities(t, "teams")]


def build_team_members(t):
    return [
        (member.key, *member.row) for member in get_valid_entities(t, "team_members")
    ]


def build_goals(t):
    goals = _filter_unique_keys(get_valid_entities(t, "goals"), "goal_id")
    return [goal.row for goal in goals if goal.goal_id in _get_stored_rows(t, "goals")]


def build_metrics(t):
    return [
        (metric.key, *metric.row)
        for metric in _filter_unique_keys(get_valid_entities(t, "metrics"), "metric_id")
    ]


def rebuild_typed_tables(t):
    pk_valid, published = _apply_key_constraints(t, _get_stored_rows)
    for table in FEED_BY_TABLE:
        stage_counts = [
            len(rows)
            for rows in (
                _parse_entities(t, table),
                get_valid_entities(t, table),
                pk_valid[table],
                published[table],
            )
        ]
        rejected_counts = (before - after for before, after in pairwise(stage_counts))
        yield table, stage_counts[0], len(
            _find_invalid_lists(t, table)
        ), *rejected_counts, stage_counts[-1]


def goals_end_to_end(t):
    _, tables = _apply_key_constraints(t, _get_upserted_rows)
    emails = _column(tables["users"], "email")
    team_names = _column(tables["teams"], "team_name")
    members = _group_by_key(tables["team_members"])
    metrics = _group_by_key(tables["metrics"])
    for g in tables["goals"]:
        joined = emails.get(g.goal_owner), team_names.get(g.goal_team_id)
        counts = len(members[g.goal_team_id]), len(metrics[g.goal_id])
        yield g.goal_id, g.goal_status, g.goal_progress, g.goal_modified_at, *joined, *counts


def ingest_counts(t):
    for r in deduplicate_responses(t.api_responses):
        entries = d.get_data_entries(r)
        keys = [record.key for record in d.records(r)]
        if entries is None:
            summary = (
                "bad_body" if r.status == 200 else "bad_status",
                None,
                None,
                None,
                None,
            )
        else:
            summary = (
                "ok",
                len(entries),
                len(keys),
                keys.count(None),
                len(set(keys) - {None}),
            )
        yield r.response_id, r.feed, r.sync_date, *summary


def goals_per_person(t):
    for r in (r for r in deduplicate_responses(t.api_responses) if r.feed == "goals"):
        for position, person in enumerate(d.get_data_entries(r) or [], 1):
            email = d.text(person.get("user_email"))
            goal_count = len(person["people_goals"])
            yield r.response_id, position, r.sync_date, r.goal_status, email, goal_count


def skipped_records(t):
    for r in (record for record in _get_ordered_records(t) if record.key is None):
        reason = "missing_key" if r.raw_key is None else "bad_key"
        reason = reason if isinstance(r.value, dict) else "not_object"
        key_text = None if d.is_nested(r.raw_key) else d.text(r.raw_key)
        yield r.response_id, r.position, r.feed, reason, key_text, d.encode(r.value)


def goal_feed_conflicts(t):
    for key, group in group_by(
        versions(t, "goals"), lambda v: (v.sync_date, v.key)
    ).items():
        open_rows, closed_rows = (
            [v for v in group if v.goal_status == status] for status in (1, 2)
        )
        if open_rows and closed_rows:
            progress = (
                d.text(rows[-1].value.get("goal_progress"))
                for rows in (open_rows, closed_rows)
            )
            yield *key, len(open_rows), len(closed_rows), *progress, closed_rows[
                -1
            ].response_id


def team_detail_requests(t):
    responses = [
        r for r in deduplicate_responses(t.api_responses) if r.feed == "members"
    ]
    attempts_by_team = group_by(
        sorted(responses, key=lambda r: (r.sync_date, r.response_id)),
        lambda r: r.team_id,
    )
    for team in _get_upserted_rows(t, "teams"):
        attempts = attempts_by_team[team]
        success_dates = [
            r.sync_date for r in attempts if d.get_data_entries(r) is not None
        ]
        latest = attempts[-1].status if attempts else None, max(
            success_dates, default=None
        )
        yield team, f"https://api.example.com/team/{team}", len(attempts), len(
            attempts
        ) - len(success_dates), *latest


def stale_records(t):
    for feed in ("users", "teams", "goals"):
        sync_dates = {
            r.sync_date
            for r in t.api_responses
            if r.feed == feed and d.get_data_entries(r) is not None
        }
        last_seen = _column(versions(t, feed), "sync_date")
        for key in _get_upserted_rows(t, feed):
            if missed_syncs := sum(
                day > last_seen.get(key, date.min) for day in sync_dates
            ):
                yield feed, key, key in _get_stored_rows(t, feed), last_seen.get(
                    key
                ), missed_syncs


def document_field_profile(t):
    types = {
        str: "string",
        d.JsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    for feed in RAW_TABLES:
        feed_versions = versions(t, feed)
        fields = [
            (name, types.get(type(x), "null"), v.sync_date)
            for v in feed_versions
            for name, x in v.value.items()
        ]
        for key, group in group_by(fields, lambda field: field[:2]).items():
            yield feed, *key, len(group), len(group) / len(feed_versions), min(group)[
                2
            ], max(group)[2]


def cast_failures(t):
    for table in FEED_BY_TABLE:
        failures = [
            (entity.key, entity.position, *error)
            for entity in _parse_entities(t, table)
            for error in entity.bad
        ]
        list_field = d.get_list_field(table)
        failures += [
            (key, 0, list_field, "list", value[list_field])
            for key, value in _find_invalid_lists(t, table)
        ]
        yield from (
            (table, *details, None if d.is_nested(raw) else d.text(raw))
            for *details, raw in failures
        )


def check_primary_keys(t):
    for table in ("goals", "metrics"):
        for value, group in group_by(
            get_valid_entities(t, table), lambda entity: entity.row[0]
        ).items():
            violation = ("", "null") if value is None else (str(value), "repeated")
            if value is None or len(group) > 1:
                yield table, *violation, len(group), min(_group_by_key(group)), max(
                    _group_by_key(group)
                )


def check_foreign_keys(t):
    goals = get_valid_entities(t, "goals")
    rules = [
        (
            "goal_owner",
            goals,
            "goal_owner",
            _group_by_key(get_valid_entities(t, "users")),
        ),
        (
            "goal_team",
            goals,
            "goal_team_id",
            _group_by_key(get_valid_entities(t, "teams")),
        ),
        ("goal_lineage", goals, "goal_id", _get_stored_rows(t, "goals")),
        (
            "metric_goal",
            get_valid_entities(t, "metrics"),
            "key",
            {goal.goal_id for goal in goals},
        ),
    ]
    for rule, children, foreign_key, parent_keys in rules:
        for value, group in group_by(
            children, lambda child: getattr(child, foreign_key)
        ).items():
            if value is not None and value not in parent_keys:
                yield rule, value, len(group), min(_group_by_key(group))


def copied_field_mismatches(t):
    team_names = [
        (goal, goal.goal_team_id, goal.goal_team_name)
        for goal in get_valid_entities(t, "goals")
    ]
    emails = [
        (member, member.id, member.email)
        for member in get_valid_entities(t, "team_members")
    ]
    rules = [
        (
            "goal_team_name",
            team_names,
            _column(get_valid_entities(t, "teams"), "team_name"),
            str,
        ),
        (
            "member_email",
            emails,
            _column(get_valid_entities(t, "users"), "email"),
            fold,
        ),
    ]
    for rule, copies, sources, normalize in rules:
        for entity, source_id, copied_value in (
            entry for entry in copies if None not in entry
        ):
            source_value = sources.get(source_id)
            if source_value is None or normalize(source_value) != normalize(
                copied_value
            ):
                problem = "differs" if source_id in sources else "no_source"
                yield rule, entity.key, entity.position, problem, source_id, copied_value, source_value


def goal_history(t):
    def get_state(version):
        goal = d.parse_entity("goals", version.key, version.value)
        return goal.goal_status, goal.goal_owner, goal.goal_team_id, goal.goal_progress

    for key, daily_versions in _get_daily_versions(t, "goals").items():
        changes = [
            (next(group).sync_date, state)
            for state, group in groupby(daily_versions, get_state)
        ]
        for (valid_from, state), (valid_to, _) in pairwise([*changes, (None, None)]):
            yield key, valid_from, valid_to, *state


def backfill_goal_snapshots(t):
    def group_open_goals_by_team(states):
        goals = ((key, d.fields(value)) for key, value in states.items())
        still_open = (
            goal for goal in goals if d.integer(goal[1].get("goal_status"), 32) == 1
        )
        return group_by(still_open, lambda goal: d.integer(goal[1].get("goal_team_id")))

    states = {key: row.value for key, row in _get_stored_rows(t, "goals").items()}
    for day in sorted({response.sync_date for response in t.api_responses}):
        before = group_open_goals_by_team(states)
        states |= {
            version.key: version.value
            for version in versions(t, "goals")
            if version.sync_date == day
        }
        after = group_open_goals_by_team(states)
        for team in {*before, *after} - {None}:
            old = dict(before[team]).keys()
            new = dict(after[team]).keys()
            progress = [
                d.number(fields.get("goal_progress")) for _, fields in after[team]
            ]
            yield day, team, len(new), len(new - old), len(old - new), mean(
                [p for p in progress if p is not None]
            )


def document_changes(t):
    for feed in ("users", "teams", "goals"):
        for key, row in _get_stored_rows(t, feed).items():
            before = d.fields(row.value)
            after = d.fields(_get_upserted_rows(t, feed)[key].value)
            for name in {*before, *after}:
                old, new = before.get(name), after.get(name)
                if (
                    not d.is_nested(old)
                    and not d.is_nested(new)
                    and d.text(old) != d.text(new)
                ):
                    change = (
                        "added"
                        if old is None
                        else "removed" if new is None else "changed"
                    )
                    yield feed, key, name, change, d.text(old), d.text(new)


def membership_changes(t):
    stored = _get_stored_rows(t, "members")
    for team, daily_versions in _get_daily_versions(t, "members").items():
        documents = [(None, stored[team].value)] if team in stored else []
        documents += [(version.sync_date, version.value) for version in daily_versions]
        member_lists = [
            (day, d.parse_nested_entities("team_members", team, value))
            for day, value in documents
        ]
        snapshots = [
            (day, {m.id: m.team_role for m in members})
            for day, members in member_lists
            if members is not None
        ]
        for (_, old), (day, new) in pairwise(snapshots):
            for user in {user for user, _ in old.items() ^ new.items()} - {None}:
                change = (
                    "joined"
                    if user not in old
                    else "left" if user not in new else "role_changed"
                )
                yield team, day, user, change, old.get(user), new.get(user)


def metric_forecast(t):
    for goal_id, daily_versions in _get_daily_versions(t, "goals").items():
        observations = {
            (metric.metric_id, (version.sync_date - date(2024, 3, 4)).days): metric
            for version in daily_versions
            for metric in d.parse_nested_entities("metrics", goal_id, version.value)
            or []
            if not metric.bad
            and None not in (metric.metric_id, metric.metric_achieve_target)
        }
        for metric_id, series in group_by(
            observations.items(), lambda item: item[0][0]
        ).items():
            points = [
                (Fraction(day), Fraction(m.metric_achieve_target))
                for (_, day), m in series
            ]
            if len(points) < 3:
                continue
            mean_x, mean_y = (sum(axis) / len(points) for axis in zip(*points))
            slope = sum((x - mean_x) * y for x, y in points) / sum(
                (x - mean_x) ** 2 for x, _ in points
            )
            estimates = (
                float(v) if abs(v) >= 1e-6 else 0.0
                for v in (slope, mean_y + slope * (27 - mean_x))
            )
            latest = series[-1][1]
            yield goal_id, metric_id, len(
                points
            ), *estimates, latest.metric_achieve_target, latest.metric_target


def goal_scorecard(t):
    emails = _column(get_valid_entities(t, "users"), "email")
    team_names = _column(get_valid_entities(t, "teams"), "team_name")
    metrics = _group_by_key(get_valid_entities(t, "metrics"))
    for g in get_valid_entities(t, "goals"):
        metric_values = [
            (m.metric_initial_data, m.metric_target, m.metric_achieve_target)
            for m in metrics[g.key]
        ]
        measurable = [
            map(Fraction, row)
            for row in metric_values
            if None not in row and row[0] != row[1]
        ]
        ratios = [
            min(max((value - start) / (target - start), 0), 1)
            for start, target, value in measurable
        ]
        joined = emails.get(g.goal_owner), team_names.get(g.goal_team_id)
        progress = len(metric_values), len(ratios), ratios.count(1), mean(ratios)
        yield g.key, g.goal_name, g.goal_status, *joined, *progress


def _is_past(timestamp):
    return timestamp is not None and d.EPOCH < timestamp < AS_OF


def team_scorecard(t):
    goals = group_by(get_valid_entities(t, "goals"), lambda goal: goal.goal_team_id)
    members = people(t)
    for team in get_valid_entities(t, "teams"):
        member_ids = members.get(team.key, set())
        open_rows, closed_rows = (
            [g for g in goals[team.key] if g.goal_status == status] for status in (1, 2)
        )
        overdue = sum(_is_past(goal.goal_target_date) for goal in open_rows)
        non_member_owned = sum(
            goal.goal_owner not in {None, *member_ids} for goal in open_rows
        )
        progress = [d.number(goal.goal_progress) for goal in open_rows]
        average = mean([value for value in progress if value is not None])
        yield team.key, team.team_name, len(member_ids), len(open_rows), len(
            closed_rows
        ), overdue, non_member_owned, average


def open_goals(t):
    return {
        goal.key: goal
        for goal in get_valid_entities(t, "goals")
        if goal.goal_status == 1
    }


def user_workload(t):
    open_by_id = open_goals(t)
    team_counts = Counter(user for members in people(t).values() for user in members)
    goal_counts = Counter(goal.goal_owner for goal in open_by_id.values())
    metric_counts = Counter(
        metric.metric_owner
        for metric in get_valid_entities(t, "metrics")
        if metric.key in open_by_id
    )
    workload = goal_counts + metric_counts
    for org, users in group_by(
        get_valid_entities(t, "users"), lambda user: user.org_id
    ).items():
        for u in users:
            rank = 1 + sum(workload[other.key] > workload[u.key] for other in users)
            yield u.key, org, u.status, team_counts[u.key], goal_counts[
                u.key
            ], metric_counts[u.key], rank


def overdue_metrics(t):
    open_by_id = open_goals(t)
    emails = _column(get_valid_entities(t, "users"), "email")
    for m in get_valid_entities(t, "metrics"):
        if m.key in open_by_id and _is_past(m.metric_next_update):
            owner_id = (
                open_by_id[m.key].goal_owner
                if m.metric_owner is None
                else m.metric_owner
            )
            metric_fields = m.metric_id, m.metric_name, m.metric_update_interval
            yield m.key, m.position, *metric_fields, (
                AS_OF - m.metric_next_update
            ).days, owner_id, emails.get(owner_id)


def user_activity_cohorts(t):
    owners = {goal.goal_owner for goal in get_valid_entities(t, "goals")}
    users = [
        user
        for user in get_valid_entities(t, "users")
        if None not in (user.org_id, user.create_at)
    ]
    for key, cohort in group_by(
        users, lambda u: (u.org_id, u.create_at.date().replace(day=1))
    ).items():
        visits = [user.last_visited_at or d.EPOCH for user in cohort]
        active = sum(visit >= AS_OF - timedelta(days=30) for visit in visits)
        never_visited = sum(visit <= d.EPOCH for visit in visits)
        yield *key, len(cohort), active, len(
            cohort
        ) - active - never_visited, never_visited, len(
            owners & {*_group_by_key(cohort)}
        )


def _get_ancestor_paths(t):
    """Return each team's parent and its ancestor path, starting with the team itself."""
    teams = _get_stored_rows(t, "teams")
    declared_parents = {
        key: d.integer(d.fields(row.value).get("parent_team_id"))
        for key, row in teams.items()
    }
    parents = {
        key: parent if parent in teams else None
        for key, parent in declared_parents.items()
    }
    paths = {team: [team] for team in teams}
    for path in paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    return parents, paths


def team_hierarchy(t):
    parents, paths = _get_ancestor_paths(t)
    for team, path in paths.items():
        if parents[path[-1]] is None:
            yield team, parents[team], "rooted", path[-1], len(path) - 1, "/".join(
                map(str, path[::-1])
            )
        else:
            state = "in_loop" if parents[path[-1]] == team else "below_loop"
            yield team, parents[team], state, None, None, None


def team_subtree_rollup(t):
    members = people(t)
    goal_counts = Counter(
        (goal.goal_team_id, goal.goal_status) for goal in get_valid_entities(t, "goals")
    )
    pairs = [
        (ancestor, team)
        for team, path in _get_ancestor_paths(t)[1].items()
        for ancestor in path
    ]
    for ancestor, subtree in group_by(pairs, lambda pair: pair[0]).items():
        member_ids = set().union(*(members.get(team, ()) for _, team in subtree))
        counts = (
            sum(goal_counts[team, status] for _, team in subtree) for status in (1, 2)
        )
        yield ancestor, len(subtree), len(member_ids), *counts


def team_overlap(t):
    for (team_a, a), (team_b, b) in combinations(sorted(people(t).items()), 2):
        if len(a & b) * 2 >= len(a | b):
            yield team_a, team_b, len(a), len(b), len(a & b), len(a & b) / len(a | b)


def duplicate_accounts(t):
    users = get_valid_entities(t, "users")
    by_email = group_by(
        (u for u in users if fold(u.email or "")), lambda u: fold(u.email)
    )
    with_external_id = (
        u
        for u in users
        if u.org_id is not None and (u.external_id or "").strip(WHITESPACE)
    )
    components = {user.key: {user.key} for user in users}
    for linked in [
        *by_email.values(),
        *group_by(with_external_id, lambda u: (u.org_id, u.external_id)).values(),
    ]:
        merged = set().union(*(components[user.key] for user in linked))
        components.update(dict.fromkeys(merged, merged))
    return [(key, min(accounts), len(accounts)) for key, accounts in components.items()]


def goal_closure_model(t):
    is_closed = {
        version.key: version.goal_status == 2 for version in versions(t, "goals")
    }
    return [(key, key % 4 == 0, is_closed.get(key)) for key in open_goals(t)]
