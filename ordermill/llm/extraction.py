"""Extract the main text of web pages using wrappers induced from pages of the same host.

Pages are partitioned into cohorts, and wrappers are induced per cohort. A small host is one cohort.
For a larger host, all pages are first clustered by layout and each layout is partitioned
separately: a rare layout stays in one cohort, while a common one is spread over as many tasks as
needed. Pages are re-parsed for this rather than stored. Duplicate or null ids cost one extra
shuffle, which deduplicates identical rows.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    length,
    lower,
    regexp_extract,
)

from ordermill.llm.documents import apply_per_distinct_row, sanitize_text
from ordermill.llm.dom import parse
from ordermill.llm.layouts import find_layouts, with_dom_signatures
from ordermill.llm.tasks import Columns, map_groups, stored
from ordermill.llm.wrappers import extract_main_blocks

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"

# Large pages reduce the cohort size, but never below what is needed to detect a template.
_COHORT_BYTES, _MIN_COHORT_PAGES = 8 << 20, 32


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Blocks are output in document order, one per line. HTML that is null, empty or has no main text
    yields an empty string. Malformed markup is parsed best-effort, and long pages are not truncated.
    Duplicates of an article do not cause it to be treated as template, and ties between equally
    large sections go to the first. A page with no host, or the only page of its host, is evaluated
    on its own markup and text. Duplicate rows and rows with a null id each get a result. Other
    columns are not read.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html"),
        regexp_extract(lower(sanitize_text("url")), _HOST, 1).alias("host"),
    )
    extract = partial(_extract_by_cohort, cohort_pages)
    n_rows, n_distinct_ids = pages.select(count("*"), count_distinct("page_id")).first()
    texts = (
        extract(pages)
        if n_rows == n_distinct_ids
        else apply_per_distinct_row(pages, extract)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _extract_by_cohort(cohort_pages: int, pages: DataFrame) -> DataFrame:
    """Replace `html` and `host` with the extracted main `text`. Expects distinct pages."""
    sizes = pages.selectExpr("host", "1 AS n_pages", "octet_length(html) AS n_bytes")
    large_hosts = stored(
        sizes.groupBy("host").agg(_cohort_count(cohort_pages)).where("cohorts > 1")
    )
    signatures = find_layouts(
        pages.join(large_hosts.where("host <> ''"), "host", "semi")
    )
    layouts = signatures.groupBy("host", "layout").agg(
        _cohort_count(cohort_pages), count("*").alias("n")
    )
    # Look up the layout with the most DOM signatures by host, to keep the signature table small.
    default_layouts = layouts.groupBy("host").agg(
        expr("max(struct(n, layout, cohorts)) AS usual")
    )
    signature_layouts = signatures.join(layouts, ["host", "layout"]).join(
        default_layouts, "host"
    )
    cohorts_by_signature = signature_layouts.where("layout <> usual.layout").select(
        "kind", "layout", "cohorts"
    )
    cohorts_by_host = large_hosts.join(default_layouts, "host", "left").selectExpr(
        "host", "nvl(usual.cohorts, cohorts) AS usual_cohorts"
    )
    salt = "pmod(xxhash64(page_id, url, html), coalesce(cohorts, usual_cohorts, 1))"
    # Concatenate the key: a separate host key would let Spark reuse the join's one-task-per-host partitioning.
    pages_with_cohort = (
        with_dom_signatures(pages)
        .join(stored(cohorts_by_host), "host", "left")
        .join(stored(cohorts_by_signature), "kind", "left")
        .selectExpr(*pages.columns, f"concat_ws('/', host, layout, {salt}) AS cohort")
    )
    passthrough_schema = pages.drop("html", "host").schema.toDDL()
    return map_groups(
        pages_with_cohort,
        ["cohort"],
        _extract_cohort_text,
        f"{passthrough_schema}, text string",
    )


def _cohort_count(cohort_pages: int) -> Column:
    """Compute the number of `cohorts` a group needs from its `n_pages` and `n_bytes`."""
    count_by_size = (
        f"least(sum(n_bytes) / {_COHORT_BYTES}, sum(n_pages) DIV {_MIN_COHORT_PAGES})"
    )
    return expr(
        f"ceil(greatest(sum(n_pages) / {cohort_pages}, {count_by_size})) AS cohorts"
    )


def _extract_cohort_text(cohort: pa.Table) -> Columns:
    cohort = cohort.sort_by([("page_id", "ascending"), ("html", "ascending")])
    trees = [parse(html) for html in cohort["html"].to_pylist()]
    sites = [trees] if cohort["host"][0].as_py() else [[tree] for tree in trees]
    texts = [
        "\n".join(blocks) for site in sites for blocks in extract_main_blocks(site)
    ]
    return dict(zip(cohort.column_names, cohort.columns), text=texts)
