"""Parse documents and responses with the standard library's JSON decoder."""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from types import SimpleNamespace

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Each entity's fields in column order. Fields without a type suffix are parsed as text.
FIELDS = {
    "users": "email org_id:id status create_at:epoch external_id created_from last_visited_at:epoch",
    "teams": """team_name team_type created_at:epoch team_owner:id updated_at:epoch external_id
        created_from parent_team_id""",
    "team_members": "id:id email last_name team_role first_name",
    "goals": """goal_id:id goal_name goal_type:name goal_owner:id goal_status:int goal_team_id:id
        goal_progress goal_create_at:epoch goal_narrative goal_team_name goal_created_by:id
        goal_permission goal_start_date:epoch goal_updated_by:id goal_modified_at:epoch
        goal_target_date:epoch goal_owner_full_name""",
    "metrics": """metric_id:id metric_name metric_unit:name metric_owner:id metric_target:number
        metric_create_at:epoch metric_created_by:id metric_updated_by:id metric_last_update:epoch
        metric_next_update:epoch metric_source_from metric_initial_data:number
        metric_progress_type:name metric_achieve_target:number metric_update_interval:name
        metric_update_interval_day""",
}
KEY_FIELDS = {
    "users": "user_id",
    "teams": "team_id",
    "members": "team_id",
    "goals": "goal_id",
}


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    written: str


def decode(document):
    """Return the decoded JSON, or None if the document is null or invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            document,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def encode(value):
    """Serialize a value to compact JSON, preserving the source text of numbers."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{encode(name)}:{encode(item)}" for name, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(encode, value)) + "]"
    return (
        value.written
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def fields(value):
    return value if isinstance(value, dict) else {}


def is_nested(value):
    return isinstance(value, (dict, list))


def text(value):
    return value if value is None or isinstance(value, str) else encode(value)


def integer(value, bits=64):
    if re.fullmatch(r" *[+-]?[0-9]+ *", text(value) or ""):
        return (
            int(text(value))
            if -(2 ** (bits - 1)) <= int(text(value)) < 2 ** (bits - 1)
            else None
        )
    return None


def epoch(value):
    seconds = integer(value, 32)
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def number(value):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text(value) or ""
    ):
        return None
    rounded = Decimal(text(value)).quantize(
        Decimal("1e-9"), ROUND_HALF_UP, Context(38, traps=[])
    )
    return rounded if rounded.is_finite() else None


FIELD_PARSERS = {
    "": text,
    "name": lambda value: text(fields(value).get("name")),
    "id": integer,
    "int": lambda value: integer(value, 32),
    "epoch": epoch,
    "number": number,
}


def parse_entity(table, key, value, position=0):
    """Parse a user, team, member, goal or metric into an object with typed attributes.

    `row` holds the values in column order, and `bad` lists the fields that failed to cast.
    """
    parsed, cast_errors = {}, []
    for name, _, field_type in (
        field.partition(":") for field in FIELDS[table].split()
    ):
        raw = fields(value).get(name)
        parsed[name] = FIELD_PARSERS[field_type](raw)
        if raw is not None and parsed[name] is None and field_type != "name":
            cast_errors.append((name, field_type, raw))
    row = tuple(parsed.values())
    return SimpleNamespace(
        **parsed, key=key, position=position, row=row, bad=cast_errors, value=value
    )


def parse_nested_entities(table, key, document):
    """Parse a document's members or metrics, including invalid ones. Return None if the list is malformed."""
    elements = fields(document).get(get_list_field(table), [])
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return None
    return [
        parse_entity(table, key, element, position)
        for position, element in enumerate(elements, 1)
    ]


def get_list_field(table):
    return "goal_metrics" if table == "metrics" else table


def get_data_entries(response):
    """Return the list of entries under `data`, or None if the response is invalid."""
    data = (
        fields(fields(decode(response.body)).get("data"))
        if response.status == 200
        else {}
    )
    if response.feed == "members":
        return [data["team"]] if isinstance(data.get("team"), dict) else None
    entries = data.get(response.feed[:-1]) if response.feed in KEY_FIELDS else None
    if not isinstance(entries, list):
        return None
    has_goals = all(
        isinstance(fields(person).get("people_goals"), list) for person in entries
    )
    return entries if response.feed != "goals" or has_goals else None


def records(response):
    """Yield each record with the response's columns plus `position`, `value`, `raw_key` and `key`."""
    values = get_data_entries(response) or []
    if response.feed == "goals":
        values = [goal for person in values for goal in person["people_goals"]]
    for position, value in enumerate(values, 1):
        raw_key = fields(value).get(KEY_FIELDS[response.feed])
        record_fields = {
            "position": position,
            "value": value,
            "raw_key": raw_key,
            "key": integer(raw_key),
        }
        yield SimpleNamespace(**vars(response), **record_fields)
