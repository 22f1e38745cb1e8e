"""In-memory tables (lists of rows) and shared helpers for the reference implementations."""

from collections import defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


class Tables:
    """Expose a directory's Parquet tables as lazily loaded, cached attributes."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)


def fold(text):
    return text.strip(WHITESPACE).lower()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate_responses(responses):
    return list({response.response_id: response for response in responses}.values())


def mean(numbers):
    return float(sum(numbers) / len(numbers)) if numbers else None
