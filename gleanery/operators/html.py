"""Extract raw text from an HTML column.

Real pages are not well-formed XML, so this is the only transformation that needs Python. It parses
each page once, in batches of a few megabytes, and returns small arrays of raw text. Cleaning and
selection are left to column expressions, and the HTML column is dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, transform
from pyspark.sql.pandas.types import to_arrow_type

from gleanery.functions.arrays import value_counts
from gleanery.functions.urls import canonical_url
from gleanery.operators import markup
from gleanery.operators.markup import Attributes, Part, Selector, make_extractor
from gleanery.session import prepare_for_python_tasks

cloudpickle.register_pickle_by_value(markup)


def extract(pages: DataFrame, html: str, **parts: Part) -> DataFrame:
    """Replace the `html` column with one array column per part, null if its container is missing.

    Duplicate pages within an Arrow batch are parsed once. This step blocks predicate pushdown and
    column pruning, so filter and select beforehand.
    """
    passthrough_cols = [name for name in pages.columns if name != html]
    part_cols = [
        lit(None).cast(part.data_type).alias(name) for name, part in parts.items()
    ]
    schema = pages.select(*passthrough_cols, *part_cols).schema
    arrow_types = [to_arrow_type(schema[name].dataType) for name in parts]
    extract_parts = make_extractor(list(parts.values()))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch.column(html).dictionary_encode()
            extracted = [extract_parts(page.as_py()) for page in encoded.dictionary]
            arrays = [
                pa.array([page_parts[i] for page_parts in extracted], arrow_type).take(
                    encoded.indices
                )
                for i, arrow_type in enumerate(arrow_types)
            ]
            yield pa.record_batch(
                [*map(batch.column, passthrough_cols), *arrays], names=schema.names
            )

    return prepare_for_python_tasks(pages).mapInArrow(extract_batches, schema)


def extract_links(
    pages: DataFrame, key: str, html: str, container: Selector, origin: Column
) -> DataFrame:
    """Return one row per page and distinct `link` in its container, with the count in `anchors`.

    `key` must be unique per page. Links are counted within each page's row, which avoids a shuffle.
    """
    pages = pages.select(key, html, origin.alias("origin")).where(
        col("origin").isNotNull()
    )
    links = transform("hrefs", lambda href: canonical_url(col("origin"), href))
    hrefs_df = extract(pages, html, hrefs=Attributes(container, "a", "href"))
    return hrefs_df.select(key, inline(value_counts(links)).alias("link", "anchors"))
