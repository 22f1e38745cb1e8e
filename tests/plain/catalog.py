"""Reference implementations of the catalog queries. Columns with unspecified values, such as new ids, are omitted."""

from collections import Counter
from datetime import date
from functools import cache
from itertools import combinations, groupby, pairwise
from statistics import median
from types import SimpleNamespace

import numpy as np

from tests.plain import pages
from tests.plain.basics import deduplicate_responses, group_by, mean


@cache
def _parse_archived_pages(t):
    return [pages.read_page(row) for row in sorted(t.raw_pages, key=lambda row: row.id)]


def _get_valid_pages(t):
    return [page for page in _parse_archived_pages(t) if not page.error]


def get_latest_daily_pages(valid_pages):
    """Return each product's last page per crawl date, sorted by date."""
    by_product = group_by(valid_pages, lambda page: page.id_num)
    return {
        id_num: [
            page
            for _, page in sorted({page.crawl_date: page for page in group}.items())
        ]
        for id_num, group in by_product.items()
    }


def get_daily_snapshots(t):
    return get_latest_daily_pages(_get_valid_pages(t))


def current(t):
    return [snapshots[-1] for snapshots in get_daily_snapshots(t).values()]


def _group_attempts_by_link(t):
    ordered = sorted(
        deduplicate_responses(t.page_responses), key=lambda r: r.response_id
    )
    return group_by(ordered, lambda r: (r.crawl_id, r.url))


@cache
def _get_crawled_pages(t):
    attempts, crawled = _group_attempts_by_link(t), []
    for listing in sorted(t.listing_responses, key=lambda row: row.crawl_id):
        urls = sorted(set(pages.extract_links(listing) or []))
        successes = [
            [r for r in attempts[listing.crawl_id, url] if r.status == 200]
            for url in urls
        ]
        if all(successes):
            day = listing.fetched_at.date()
            crawled += [
                SimpleNamespace(**vars(group[0]), crawl_date=day, html=group[0].body)
                for group in successes
            ]
    return crawled


def _build_ledger(t, day, **sources):
    rows = {(r.id_num, r.price): (*list(vars(r).values())[1:], "stored") for r in t.ads}
    for origin, source in sources.items():
        for p in (page for page in source if not page.error):
            row = (
                day,
                p.url,
                p.id_num,
                p.price,
                p.release_text,
                p.screen,
                p.color,
                origin,
            )
            rows.setdefault((p.id_num, p.price), row)
    return list(rows.values())


def _diff_items(before, after):
    added = set(after) - set(before)
    removed = set(before) - set(after)
    return [(item, "added") for item in added] + [(item, "removed") for item in removed]


def listing_links(t):
    return [
        (listing.crawl_id, url, anchor_count, pages.product(url), pages.color(url))
        for listing in t.listing_responses
        for url, anchor_count in Counter(pages.extract_links(listing) or []).items()
    ]


def extract_links_by_selector(t):
    link_counts = Counter(
        (page.page_id, "/".join(page.url.split("/")[:3]) + href.partition("?")[0])
        for page in t.pages
        if page.url is not None
        for nav in pages.parse_html(page.html).all("nav")[:1]
        for href in pages.extract_hrefs(nav)
    )
    return [(*key, anchor_count) for key, anchor_count in link_counts.items()]


def crawl_status_gate(t):
    attempts = _group_attempts_by_link(t)
    for listing in t.listing_responses:
        links = pages.extract_links(listing)
        success_flags = [
            [r.status == 200 for r in attempts[listing.crawl_id, url]]
            for url in set(links or [])
        ]
        fetched = [flags for flags in success_flags if any(flags)]
        outcome = "passed" if len(fetched) == len(success_flags) else "missing_pages"
        if links is None:
            outcome = "no_grid" if listing.status == 200 else "bad_status"
        recovered = sum(not flags[0] for flags in fetched)
        failed = sum(flags.count(False) for flags in success_flags)
        yield listing.crawl_id, outcome, len(success_flags), len(
            fetched
        ), recovered, failed


def unanswered_links(t):
    attempts = _group_attempts_by_link(t)
    for listing in t.listing_responses:
        for url in set(pages.extract_links(listing) or []):
            statuses = [r.status for r in attempts[listing.crawl_id, url]]
            if 200 not in statuses:
                yield listing.crawl_id, url, listing.fetched_at.date(), len(statuses)


def listing_churn(t):
    crawls = [
        row for row in t.listing_responses if pages.extract_links(row) is not None
    ]
    crawls.sort(key=lambda row: (row.fetched_at, row.crawl_id))
    for url, group in group_by(crawls, lambda row: row.url).items():
        for before, after in pairwise(group):
            for link, change in _diff_items(
                pages.extract_links(before), pages.extract_links(after)
            ):
                yield after.crawl_id, link, change, url, before.crawl_id


def crawl_to_archive(t):
    return [(p.crawl_id, p.url, p.crawl_date, p.html) for p in _get_crawled_pages(t)]


def stream_crawl_archive(t):
    return [
        (p.crawl_id, p.url, p.crawl_date, p.response_id, p.html)
        for p in _get_crawled_pages(t)
    ]


def parse_product_pages(t):
    for p in _parse_archived_pages(t):
        offer = (
            [None] * 5
            if p.error
            else [p.id_num, p.price, p.release_text, p.screen, p.color]
        )
        yield p.id, *offer, p.error


def extract_specs(t):
    for page in _parse_archived_pages(t):
        for heading, specs in group_by(page.specs, lambda spec: spec[0]).items():
            yield from (
                (page.id, heading, position, value)
                for position, (_, value) in enumerate(specs, 1)
            )


def load_price_ledger(t):
    return [
        row[:-1]
        for row in _build_ledger(t, date(2024, 3, 4), archive=_parse_archived_pages(t))
    ]


stream_price_ledger = load_price_ledger


def catalog_end_to_end(t):
    crawled = map(pages.read_page, _get_crawled_pages(t))
    return _build_ledger(
        t, date(2024, 3, 10), archive=_parse_archived_pages(t), crawl=crawled
    )


def publish_ledger_to_database(t):
    return [tuple(vars(row).values()) for row in t.ads]


def reconcile_ledger(t):
    ledger, archive = (
        group_by(rows, lambda row: row.id_num) for rows in (t.ads, _get_valid_pages(t))
    )
    for id_num in {*ledger, *archive}:
        ledger_prices, archive_prices = (
            {row.price for row in source[id_num]} for source in (ledger, archive)
        )
        missing = sorted(archive_prices - ledger_prices)
        missing_since = min(
            (p.crawl_date for p in archive[id_num] if p.price in missing), default=None
        )
        counts = (
            len(ledger_prices & archive_prices),
            len(ledger_prices - archive_prices),
            len(missing),
        )
        yield id_num, *counts, ",".join(map(str, missing)), missing_since


def compact_archive(t):
    ordered = sorted(t.raw_pages, key=lambda page: (page.crawl_date, page.id))
    for url, group in group_by(ordered, lambda page: page.url).items():
        for html, run in groupby(group, lambda page: page.html):
            run = list(run)
            html_length = None if html is None else len(html)
            yield run[0].id, url, run[0].crawl_date, run[-1].crawl_date, len(
                run
            ), html_length


def extraction_health(t):
    prior_total = prior_errors = 0
    for day, group in sorted(
        group_by(_parse_archived_pages(t), lambda page: page.crawl_date).items()
    ):
        valid_pages = [page for page in group if not page.error]
        errors = len(group) - len(valid_pages)
        missing_flags = [
            (not p.release_text, not p.screen, p.color == "N/A", not p.specs)
            for p in valid_pages
        ]
        missing_counts = (sum(flags[i] for flags in missing_flags) for i in range(4))
        prior_rate = prior_errors / prior_total if prior_total else None
        yield day, len(
            group
        ), errors, *missing_counts, prior_rate, errors * prior_total > 2 * prior_errors * len(
            group
        )
        prior_total = prior_total + len(group)
        prior_errors = prior_errors + errors


def availability_spells(t):
    crawl_dates = sorted({page.crawl_date for page in t.raw_pages})
    by_product = group_by(t.raw_pages, lambda page: pages.product(page.url))
    by_product.pop(None, None)
    for id_num, group in by_product.items():
        available_dates = {page.crawl_date for page in group}
        gap_length = None
        has_prior_period = False
        for is_available, run in groupby(crawl_dates, available_dates.__contains__):
            run = list(run)
            if is_available:
                yield id_num, run[0], run[-1], len(run), gap_length, run[
                    -1
                ] == crawl_dates[-1]
                has_prior_period = True
            elif has_prior_period:
                gap_length = len(run)


def frequent_urls(t):
    counts = Counter(page.url for page in t.raw_pages if page.url is not None)
    return [
        (url, n, counts.total())
        for url, n in counts.items()
        if n * 500 >= counts.total()
    ]


def current_catalog(t):
    by_product = group_by([*t.ads, *_get_valid_pages(t)], lambda row: row.id_num)
    for id_num, snapshots in get_daily_snapshots(t).items():
        latest = snapshots[-1]
        prices = {row.price for row in by_product[id_num]}
        offer = (
            latest.url,
            latest.price,
            latest.release_text,
            latest.screen,
            latest.color,
        )
        price_stats = min(prices), max(prices), len(prices), latest.price == min(prices)
        yield id_num, *offer, snapshots[0].crawl_date, latest.crawl_date, *price_stats


def price_history(t):
    for id_num, snapshots in get_daily_snapshots(t).items():
        runs = [list(run) for _, run in groupby(snapshots, lambda page: page.price)]
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            change = prev_run and run[0].price - prev_run[0].price
            valid_to = next_run and next_run[0].crawl_date
            yield id_num, run[0].crawl_date, valid_to, run[0].price, change, len(run)


def price_index(t):
    inliers = []
    for id_num, snapshots in get_daily_snapshots(t).items():
        priced = [page for page in snapshots if page.price > 0]
        median_price = median([page.price for page in priced] or [0])
        inliers += [
            (id_num, p.crawl_date, p.price)
            for p in priced
            if median_price / 2 <= p.price <= median_price * 2
        ]
    daily_counts = Counter(day for _, day, _ in inliers)
    linked_dates = set(sorted(daily_counts)[:1])
    for _ in daily_counts:
        linked_products = {id_num for id_num, day, _ in inliers if day in linked_dates}
        linked_dates |= {day for id_num, day, _ in inliers if id_num in linked_products}
    effects = [*{id_num for id_num, _, _ in inliers}, *daily_counts]
    dummies = np.array(
        [[effect in row[:2] for effect in effects] for row in inliers], float
    )
    coefs = (
        dict(
            zip(
                effects,
                np.linalg.lstsq(dummies, np.log([row[2] for row in inliers]))[0],
            )
        )
        if inliers
        else {}
    )
    for day, count in daily_counts.items():
        yield day, count, (
            float(100 * np.exp(coefs[day] - coefs[min(daily_counts)]))
            if day in linked_dates
            else None
        )


def top_price_drops(t):
    drops = [
        snapshots
        for snapshots in get_daily_snapshots(t).values()
        if snapshots[-1].price < snapshots[0].price
    ]
    drops.sort(
        key=lambda snapshots: (
            snapshots[-1].price - snapshots[0].price,
            snapshots[0].id_num,
        )
    )
    for size, group in group_by(drops, lambda snapshots: snapshots[-1].size).items():
        for rank, (first, *_, last) in enumerate(group[:10], 1):
            yield size, rank, last.id_num, first.price, last.price, first.price - last.price


def price_rollup(t):
    for depth in range(4):
        for key, group in group_by(
            current(t), lambda p: (p.year, p.size, p.color)[:depth]
        ).items():
            prices = [page.price for page in group]
            price_stats = (
                len(prices),
                min(prices),
                max(prices),
                mean(prices),
                float(median(prices)),
            )
            yield *key, *["all"] * (3 - depth), *price_stats


def price_outliers(t):
    for id_num, group in group_by(
        _get_valid_pages(t), lambda page: page.id_num
    ).items():
        median_price = float(median(page.price for page in group))
        for p in group:
            if (
                len(group) >= 5
                and median_price > 0
                and not median_price / 2 <= p.price <= median_price * 2
            ):
                yield p.id, id_num, p.crawl_date, p.price, median_price, (
                    "high" if p.price > median_price else "low"
                )


def spec_facets(t):
    spec_pages = [(spec, page) for page in current(t) for spec in set(page.specs)]
    heading_counts = Counter(
        heading for heading, _ in {(spec[0], page.id_num) for spec, page in spec_pages}
    )
    for spec, group in group_by(spec_pages, lambda pair: pair[0]).items():
        prices = [page.price for _, page in group]
        yield *spec, len(group), len(group) / heading_counts[spec[0]], min(prices), max(
            prices
        ), mean(prices)


def spec_changes(t):
    for id_num, snapshots in get_latest_daily_pages(
        page for page in _get_valid_pages(t) if page.specs
    ).items():
        for before, after in pairwise(snapshots):
            for spec, change in _diff_items(before.specs, after.specs):
                yield id_num, after.crawl_date, *spec, change, before.crawl_date


def same_configuration_offers(t):
    for specs, group in group_by(
        current(t), lambda page: frozenset(page.specs)
    ).items():
        min_price, cheapest_id = min((page.price, page.id_num) for page in group)
        if specs and len(group) > 1:
            yield from (
                (
                    p.id_num,
                    p.price,
                    p.color,
                    len(group),
                    cheapest_id,
                    p.price - min_price,
                )
                for p in group
            )


def comparable_products(t):
    products = sorted((p.id_num, p.price, set(p.specs)) for p in current(t) if p.specs)
    for (id_a, price_a, specs_a), (id_b, price_b, specs_b) in combinations(products, 2):
        if (
            specs_a != specs_b
            and len(specs_a & specs_b) * 5 >= len(specs_a | specs_b) * 4
        ):
            yield id_a, id_b, len(specs_a & specs_b) / len(
                specs_a | specs_b
            ), price_b - price_a


def stream_new_low_alerts(t):
    min_prices = {
        row.id_num: row.price for row in sorted(t.ads, key=lambda row: -row.price)
    }
    for p in _get_valid_pages(t):
        prev_min = min_prices.get(p.id_num, p.price)
        if p.price < prev_min:
            yield p.id, p.id_num, p.crawl_date, p.price, prev_min
        min_prices[p.id_num] = min(prev_min, p.price)


def stream_fetch_health(t):
    def get_window_start(response):
        timestamp = response.fetched_at
        return timestamp.replace(
            minute=timestamp.minute // 10 * 10, second=0, microsecond=0
        )

    for start, group in group_by(
        deduplicate_responses(t.page_responses), get_window_start
    ).items():
        status_counts = [
            sum(r.status in codes for r in group)
            for codes in ([200], [429], range(500, 600), [None])
        ]
        total_bytes = sum(len((r.body or "").encode()) for r in group)
        yield start, len(group), *status_counts, len(group) - sum(
            status_counts
        ), total_bytes
