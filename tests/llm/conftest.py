import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from gleanery.llm.queries import VOCABULARY_FILE
from gleanery.session import stage
from tests.llm import plain

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
CORPUS_NAMES = ("awkward", "sample", "empty")
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "row",
        "spans",
        "fingerprint",
        "component_id",
        "start",
        "guess",
        "odd.name",
    ),
    *("part", "words", "term", "key", "size", "shard", "file"),
)


@dataclass(frozen=True)
class Corpus:
    """A directory of test tables, with the canonical text for each document ID and the benchmark rows."""

    folder: str
    texts: dict[int, str | None]
    items: list[tuple]

    def rows(self, table: str) -> dict[int, dict]:
        """Return the canonical `documents` or `labels` row for each document ID."""
        all_rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        matched_rows = (row for row in all_rows if row["doc_id"] in self.texts)
        return {
            row["doc_id"]: row
            for row in matched_rows
            if table == "labels" or row["text"] == self.texts[row["doc_id"]]
        }


def write_corpus(
    folder: Path,
    texts: dict,
    benchmark_items: list[tuple] = (),
    extra_rows: list[tuple] = (),
) -> Corpus:
    def to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    rows = [
        (n, text, "xx" if n % 5 else None, (None, "web", "Éd", "books")[n % 4])
        for n, text in texts.items()
    ]
    labels = [(n, n % 2, (0, 1, None)[n % 3]) for n in texts if n % 11]
    documents = to_arrow_table([*rows, *extra_rows], DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(
            name, pa.array([name] * len(documents), pa.string())
        )
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        part_table = documents.take(
            pa.array(range(part, len(documents), 3), pa.int64())
        )
        pq.write_table(part_table, folder / "documents.parquet" / f"{part}.parquet")
    pq.write_table(
        to_arrow_table(benchmark_items, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    pq.write_table(
        to_arrow_table([*labels, *labels[:3], (None, 1, 1)], LABELS_SCHEMA),
        folder / "labels.parquet",
    )
    return Corpus(str(folder), texts, list(benchmark_items))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Corpus:
    """Edge cases: null, empty, repetitive and very long texts, null and duplicate IDs, and conflicting column names."""
    texts = plain.make_edge_case_texts()
    base_words = plain.generate_text("base", 400).split()
    benchmark_items = [
        *(
            (1, " ".join(base_words[80:120])),
            (1, " ".join(base_words[200:210])),
            (10, ", ".join(base_words[100:130]).upper()),
        ),
        *(
            (2, "two words"),
            (2, "two words"),
            (3, None),
            (4, "..."),
            (None, "la " * 12),
            (5, "words one"),
        ),
        (6, " ".join(base_words[300:309]) + " unheard of"),
    ]
    extra_rows = [
        (None, "no id", "xx"),
        (1, texts[1], "xx", "web"),
        (1, "A lesser text", "yy"),
        (8, None, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), texts, benchmark_items, extra_rows
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("nothing"), {})


@pytest.fixture(scope="session")
def sample(sample_folder) -> Corpus:
    def read_id_text_pairs(name: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{sample_folder}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )

    return Corpus(
        sample_folder,
        dict(read_id_text_pairs("documents")),
        read_id_text_pairs("benchmark"),
    )


@pytest.fixture(params=CORPUS_NAMES)
def corpus(request) -> Corpus:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark, awkward, sample, empty):
    """Provide a query's staged result for a corpus. On first use, the query runs on all three concurrently.

    Automatic broadcast joins are disabled for the edge-case corpus so that it is joined like a large table.
    """
    sessions = {
        corpus.folder: spark.newSession() for corpus in (awkward, sample, empty)
    }
    sessions[awkward.folder].conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    @cache
    def submit_query(query):
        return {
            folder: pool.submit(lambda path: stage(query(sessions[path], path)), folder)
            for folder in sessions
        }

    with ThreadPoolExecutor() as pool:
        yield lambda query, corpus: submit_query(query)[corpus.folder].result()


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from a mapping of ID to text."""
    return lambda texts: spark.createDataFrame(
        pa.table({"doc_id": list(texts), "text": list(texts.values())})
    )


@pytest.fixture
def text_shuffles(no_broadcast, monkeypatch, capsys):
    """Return a function that counts shuffles of full document text in the plans of all staged DataFrames."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    return lambda: len(
        re.findall(
            r"\) Exchange\nInput \[2\]: \[doc_id#\d+L, text#\d+\]",
            capsys.readouterr().out,
        )
    )


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def collect_by_id(df, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
