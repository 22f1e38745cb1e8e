"""Generate small synthetic test tables covering the edge cases that the schemas allow."""

import json
from random import Random

from tests.builders import (
    INITIAL_LOAD_TIME,
    day,
    envelope,
    listing_page,
    timestamp_at,
    product_page,
    product_path,
    product_url,
)
from tests.plain.documents import FIELDS, KEY_FIELDS
from tests.plain.pages import (
    GRID_CLASS,
    HEADING_CLASS,
    ORIGIN,
    OVERVIEW_CLASS,
    PRICE_BOX_CLASS,
)

PRODUCT_CODES = [f"P{n}{'X' * (n % 3)}" for n in range(24)] + [
    "",
    "É",
    "\U0001f680",
    "￮",
]
EDGE_CASE_PRICES = [
    *(
        "$998.50",
        "$999.49",
        "\n$1,2\n34.5&nbsp;",
        "-2.5",
        "0",
        "+.5",
        "7.",
        "0.4999999999999",
    ),
    *(
        "2147483647.4",
        "2147483647.5",
        "-2147483648",
        "9" * 50,
        "1e3",
        "From $5",
        "",
        ".",
        "1 2",
        "٣",
    ),
]
EDGE_CASE_OVERVIEWS = [
    "",
    "<p></p>",
    "<p>Released 2018</p><p>http://x/13-inch</p>",
    "<p>released\nJuly 123456<p> http://x/.5-INCH</p>",
    "<p>many-inch, 15-inch</p><p>rele<b>ased</b> <!-- 1999 -->2001　</p>",
    "<p><script>'released</p>'</script><style>-inch</style></p><p>&nbsp;ÜBER 1\n4-Inch released</p>",
]
EDGE_CASE_PANELS = [
    "",
    f'<div class="{HEADING_CLASS}">A</div><div>x</div><div class="b {HEADING_CLASS}">B</div><div>y</div>',
    f'<h4 class="{HEADING_CLASS}"> A </h4>text<!-- c --><div></div><br><div>no</div>'
    f'<p class="{HEADING_CLASS}">a</p><div>1\n2</div></span><div>1\n2</div>',
    f'<section><i class="{HEADING_CLASS}"></i><div>in<div>ner</div></div></section><div>out</div>',
]
EDGE_CASE_PAGES = [
    None,
    "",
    ' "quoted", \\ back\r\nslash\r ',
    f'<div class="{PRICE_BOX_CLASS}"><span>$5</span></div>',
    f"<DIV CLASS='{PRICE_BOX_CLASS}'><span>Now <SPAN>&#36;5</span></span></div>",
    f'<b><div class="{PRICE_BOX_CLASS}"><span/><span>6</b>7<div class="{OVERVIEW_CLASS}"><p>released',
    f"<!-- {product_page(1)} -->",
]

# Serialized JSON values that are invalid or unexpected in most fields.
EDGE_CASE_VALUES = [
    *(
        "null",
        '""',
        '" "',
        "true",
        '"true"',
        "1.5",
        "12.0",
        "50.10",
        "1e3",
        "-0",
        '" +7 "',
        '"007"',
    ),
    *(
        '"\\t7"',
        "2147483648",
        "-5",
        "0",
        "9223372036854775807",
        "9223372036854775808",
        '"x"',
        "1e29",
    ),
    *(
        "123456789012.1234567895",
        '"5e-10"',
        '".5"',
        '"1.5~"',
        '"~1~"',
        '"\\u007e~x"',
        '"[]"',
        '"{}"',
    ),
    *(
        "[]",
        "{}",
        '[1.50,"~",{"~k~":"[","~~":2.0}]',
        '{"name":2.50}',
        '{"name":{"a":1}}',
    ),
    *('"{\\"name\\":\\"x\\"}"', '"say \\"~1~\\": 1.5\\\\"', '"\\u00e9\\n"'),
]
EDGE_CASE_LISTS = [
    "null",
    "{}",
    '"[]"',
    '"[{}]"',
    "5",
    "[]",
    "[{}]",
    "[{}, 1]",
    "[null]",
    "[[{}]]",
    '[""]',
]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "5",
    '"{}"',
    "{}",
    '{"email": "cut',
    "{'email': 1}",
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"data": null}',
        '{"data": []}',
        '{"data": "{}"}',
    ),
    '{"data": {"user": {}, "team": "{}", "goal": [{"people_goals": null}]}}',
    '{"data": {"user": "[]", "team": null, "goal": [{"people_goals": []}, 5]}}',
    '{"data": {"user": [], "team": [], "goal": []}}',
    '{"data": {"user": [NaN], "team": {"team_id": NaN}, "goal": []}}',
    '{"data": {"team": {}, "goal": [{"people_goals": []}, {"user_email": 1.50, "people_goals": [7]}]}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every landing table, with one hot key wherever key skew is possible."""
    rng = Random(seed)
    tables = {
        **_generate_shop_tables(rng),
        **_generate_crawl_tables(rng),
        **_generate_goal_tables(rng),
    }
    return {**tables, **_generate_network_tables(rng, tables)}


def _generate_network_tables(rng: Random, tables: dict) -> dict:
    """Build requests and mock HTTP responses from the landing tables, with random attempt numbers."""
    responses = [
        row[-3:]
        for name in ("listing_responses", "page_responses")
        for row in tables[name]
    ]
    requests = {}
    for response_id, _, _, feed, team_id, goal_status, status, body in tables[
        "api_responses"
    ]:
        url = (
            f"https://api.example.com/team/{team_id}"
            if feed == "members"
            else f"{feed}/{response_id % 7}"
        )
        requests[response_id] = (response_id, feed, goal_status, url)
        responses.append((url, status, body))
    mock_responses = [
        (n, url, rng.choice([0, 1, 1, 2, 4, 7]), *response)
        for n, (url, *response) in enumerate(responses)
    ]
    return {"list_requests": list(requests.values()), "http_replies": mock_responses}


def _skewed_choice(rng: Random, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _maybe_edge_case(rng: Random, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_page(rng: Random, code: str) -> str | None:
    index = PRODUCT_CODES.index(code)
    price = _maybe_edge_case(
        rng, f"${rng.choice([949, 999, 1049]) + index:,}.00", EDGE_CASE_PRICES, 0.2
    )
    overview = f"<p>released {2018 + index % 3}</p><p>{13 + index % 2}.3-inch</p>"
    specs = {
        "Ports": range(8),
        "Memory": [index % 4],
        "Storage": [_maybe_edge_case(rng, "SSD", [" ssd", 2])],
    }
    page = product_page(
        price,
        _maybe_edge_case(rng, overview, EDGE_CASE_OVERVIEWS, 0.2),
        _maybe_edge_case(rng, specs, [None, *EDGE_CASE_PANELS], 0.2),
    )
    return _maybe_edge_case(rng, page, EDGE_CASE_PAGES)


def _generate_shop_tables(rng: Random) -> dict:
    raw_pages = []
    for page_id in rng.sample(range(-50_000, 400_000), 400):
        code = _skewed_choice(rng, PRODUCT_CODES)
        url = product_url(
            code, _maybe_edge_case(rng, "Silver", ["Silver-Space-Gray", "Gold"])
        )
        url = _maybe_edge_case(rng, url, [None, "", ORIGIN + "/a", url.lower()])
        raw_pages.append(
            (
                page_id,
                day(-rng.choice([1, 2, 3, 5, 9, 10, 20])),
                url,
                _generate_page(rng, code),
            )
        )
    raw_pages += [
        (500_000 + 30_000 * n, day(-2 + n // 8), None, [None, ""][n // 5 % 2])
        for n in range(14)
    ]
    code_price_pairs = {
        (rng.choice([*PRODUCT_CODES, "gone"]).lower(), rng.randrange(940, 1010))
        for _ in range(60)
    }
    texts = [None, "", " Padded É \U0001f680 ", "x" * 40_000]
    ads = [
        (3 * n - 5, day(-60), rng.choice(texts), *pair, *rng.choices(texts, k=3))
        for n, pair in enumerate(sorted(code_price_pairs))
    ]
    nav = '<script>"<nav>"</script><NAV class=x><a href="/é ?a&amp;b"><a href=/é>'
    nav += "<a href><a></nav><nav><a href=n>"
    site_urls = [None, "", "host", "https://a.example", "https://a.example/b/c"]
    pages = [
        (n, url, html)
        for n, (url, html) in enumerate(
            (u, h) for u in site_urls for h in (nav, None, "x")
        )
    ]
    return {"raw_pages": raw_pages, "ads": ads, "pages": pages}


def _generate_crawl_tables(rng: Random) -> dict:
    listings, attempts = [], []
    for crawl_id in rng.sample(range(100), 40):
        codes = rng.sample(PRODUCT_CODES[:6], rng.randrange(4))
        links = {product_path(code): code for code in codes}
        links |= _maybe_edge_case(
            rng,
            {},
            [
                {"": PRODUCT_CODES[0]},
                {"/a#f": PRODUCT_CODES[0]},
                {"https://b.example/c": ""},
            ],
        )
        body = listing_page(*links, *(f"{link}?from=a&amp;b" for link in links))
        body = _maybe_edge_case(
            rng,
            body,
            [None, "<p>no grid</p>", f'<div class="{GRID_CLASS}-v2"><a href="/a">'],
        )
        fetched_at = timestamp_at(
            rng.randrange(3), rng.choice([0, 0.2, 0.4, 599.9, 600])
        )
        url = f"{ORIGIN}/aisle-{_skewed_choice(rng, range(3))}"
        listings.append(
            (
                crawl_id,
                fetched_at,
                url,
                _maybe_edge_case(rng, 200, [None, 206, 503]),
                body,
            )
        )
        for link, code in [*links.items(), ("/never-linked", PRODUCT_CODES[1])]:
            status_sequences = [
                [],
                [404],
                [None, 200],
                [429, 503, 200],
                [200, 200],
                [200, 206],
            ]
            for status in _maybe_edge_case(rng, [200], status_sequences, 0.4):
                attempted_at = timestamp_at(0, rng.choice([0, 9.9999, 10, 35]))
                attempts.append(
                    (
                        crawl_id,
                        attempted_at,
                        ORIGIN + link,
                        status,
                        _generate_page(rng, code),
                    )
                )
    attempts.append((999, timestamp_at(1), product_url("P0"), 200, product_page(1)))
    rng.shuffle(attempts)
    responses = [(2 * n, *attempt) for n, attempt in enumerate(attempts)]
    duplicates = [_skewed_choice(rng, responses) for _ in range(40)]
    return {"listing_responses": listings, "page_responses": responses + duplicates}


def _generate_typical_value(rng: Random, name: str, field_type: str, key: int):
    maybe_stringify = rng.choice([str, lambda value: value])
    if name == "goal_id":
        return maybe_stringify(_maybe_edge_case(rng, key, [1, 999]))
    if name == "metric_id":
        return maybe_stringify(key * 10 + rng.randrange(4))
    if name == "parent_team_id":
        return maybe_stringify(_maybe_edge_case(rng, key - 1, range(20), 0.4))
    if name in ("email", "external_id"):
        return rng.choice([str, str.upper, "{} ".format])(
            f"u{rng.randrange(25)}@example.com"
        )
    if name == "goal_progress" or field_type == "number":
        return maybe_stringify(rng.choice([0, 50, 50.0, 12.25, 100]))
    values_by_type = {
        "id": _skewed_choice(rng, range(1, 4 if name == "org_id" else 9)),
        "int": rng.choice([1, 1, 2]),
        "epoch": rng.choice(
            [0, 1706745599, 1706918400, 1709510399, 1709510400, 1719510400]
        ),
    }
    if field_type in values_by_type:
        return maybe_stringify(values_by_type[field_type])
    return (
        {"name": "Weekly"}
        if field_type == "name"
        else rng.choice(["red", "red", "Red", None])
    )


def _generate_json_object(
    rng: Random, table: str | None, key: int, **extra_fields: str
) -> str:
    pairs = []
    for name, _, field_type in (
        field.partition(":") for field in FIELDS.get(table, "").split()
    ):
        for _ in range(_maybe_edge_case(rng, 1, [0, 2], 0.06)):
            typical_value = json.dumps(
                _generate_typical_value(rng, name, field_type, key)
            )
            pairs.append(
                (name, _maybe_edge_case(rng, typical_value, EDGE_CASE_VALUES, 0.05))
            )
    pairs += [pair for pair in extra_fields.items() if rng.random() > 0.04]
    rng.shuffle(pairs)
    separator = rng.choice([":", ": ", "\n :\t"])
    return "{" + ", ".join(f'"{name}"{separator}{value}' for name, value in pairs) + "}"


def _generate_document(rng: Random, feed: str, key: int) -> str:
    extra_fields = _maybe_edge_case(
        rng,
        {},
        [{name: rng.choice(EDGE_CASE_VALUES)} for name in ("~new~", "Email", "")],
    )
    if feed != "goals":
        extra_fields[KEY_FIELDS[feed]] = _maybe_edge_case(
            rng, rng.choice([f"{key}", f'"{key}"']), EDGE_CASE_VALUES
        )
    if feed in ("members", "goals"):
        table, name = (
            ("metrics", "goal_metrics") if feed == "goals" else ("team_members",) * 2
        )
        elements = ", ".join(
            _generate_json_object(rng, table, key) for _ in range(rng.randrange(1, 6))
        )
        extra_fields[name] = _maybe_edge_case(
            rng, f"[{elements}]", EDGE_CASE_LISTS, 0.15
        )
    return _generate_json_object(
        rng, None if feed == "members" else feed, key, **extra_fields
    )


def _generate_goal_tables(rng: Random) -> dict:
    keys_by_feed = {
        "users": range(30),
        "teams": range(20),
        "members": range(24),
        "goals": range(-4, 60),
    }
    tables = {}
    for feed, feed_keys in keys_by_feed.items():
        rows = [(key, _generate_document(rng, feed, key)) for key in feed_keys[:-3]]
        tables[f"{feed.replace('members', 'team_members')}_raw"] = [
            (
                key,
                INITIAL_LOAD_TIME,
                _maybe_edge_case(
                    rng, text, [*EDGE_CASE_DOCUMENTS, f"{text} x", f"\n{text} "]
                ),
            )
            for key, text in rows
        ]
    responses = []
    for response_id in rng.sample(range(1000), 160):
        feed = rng.choice(
            ["users", "teams", "goals", "goals", "members", "members", "members"]
        )
        record_keys = [
            _skewed_choice(rng, keys_by_feed[feed][-30:])
            for _ in range(1 if feed == "members" else 6)
        ]
        records = [
            _maybe_edge_case(
                rng, _generate_document(rng, feed, key), EDGE_CASE_VALUES, 0.06
            )
            for key in record_keys
        ]
        body = envelope(feed, *records)
        malformed_bodies = [body[:-1], body + "}", f"{body},{body}", f"[{body}]"]
        body = _maybe_edge_case(rng, body, [*EDGE_CASE_BODIES, *malformed_bodies], 0.2)
        team_id = (
            _maybe_edge_case(rng, record_keys[0], [None, 3, 777])
            if feed == "members"
            else None
        )
        goal_status = (
            _maybe_edge_case(rng, rng.choice([1, 2]), [None, 3])
            if feed == "goals"
            else None
        )
        time_fields = day(rng.choice([0, 1, 2, 4, 6])), timestamp_at(
            0, rng.random() * 9000
        )
        feed, status = _maybe_edge_case(rng, feed, ["other"], 0.02), _maybe_edge_case(
            rng, 200, [None, 204, 500]
        )
        responses.append(
            (response_id, *time_fields, feed, team_id, goal_status, status, body)
        )
    duplicates = [_skewed_choice(rng, responses) for _ in range(30)]
    return {**tables, "api_responses": responses + duplicates}
