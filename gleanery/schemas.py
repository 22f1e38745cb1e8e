"""Explicit schemas for the landing tables. Schemas are never inferred from data.

Timestamps without a time zone are in UTC.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by one nullable column per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


TABLES = {
    "listing_responses": columns(
        crawl_id=BIGINT, fetched_at=TIME, url=STRING, status=INT, body=STRING
    ),
    "page_responses": columns(
        response_id=BIGINT,
        crawl_id=BIGINT,
        fetched_at=TIME,
        url=STRING,
        status=INT,
        body=STRING,
    ),
    "raw_pages": columns(id=BIGINT, crawl_date=DATE, url=STRING, html=STRING),
    "ads": columns(
        id=BIGINT,
        load_date=DATE,
        url=STRING,
        id_num=STRING,
        price=INT,
        release_text=STRING,
        screen=STRING,
        color=STRING,
    ),
    "pages": columns(page_id=BIGINT, url=STRING, html=STRING),
    "api_responses": columns(
        response_id=BIGINT,
        sync_date=DATE,
        fetched_at=TIME,
        feed=STRING,
        team_id=BIGINT,
        goal_status=INT,
        status=INT,
        body=STRING,
    ),
    "list_requests": columns(
        request_id=BIGINT, feed=STRING, goal_status=INT, url=STRING
    ),
    "http_replies": columns(
        reply_id=BIGINT, url=STRING, attempt=INT, status=INT, body=STRING
    ),
    "users_raw": columns(user_id=BIGINT, datetime_load=TIME, user_data=STRING),
    "teams_raw": columns(team_id=BIGINT, datetime_load=TIME, team_data=STRING),
    "team_members_raw": columns(
        team_id=BIGINT, datetime_load=TIME, team_member_data=STRING
    ),
    "goals_raw": columns(goal_id=BIGINT, datetime_load=TIME, goal_data=STRING),
}
