"""Extract the main text of web pages using per-host layout consensus.

Scoring a page in isolation is unreliable, since comments can outscore a short article. Pages on a
host share a layout, so each page scores its containers and votes for the path of the best one. A
second pass then extracts every page using its host's winning paths. The same aggregation detects
the host's template: paths whose text is constant across otherwise different pages. Template paths
cannot win, but headings, lists and tables shared by a host's articles are preserved in the
extracted text (see ``containers``).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from material_ledger.llm.batches import flat_map
from material_ledger.llm.containers import ScoredPage
from material_ledger.llm.corpus import null_to_empty
from material_ledger.llm.outline import Element
from material_ledger.llm.urls import extract_host
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

# Minimum fraction and number of a host's pages that must agree on a path.
MIN_HOST_SHARE = 0.2
MIN_PAGES = 2
# A path is part of the template if its text varies this many times less than the full page text.
TEMPLATE_REPETITION = 4

_MIN_SCORE_RATIO = 0.05


def extract_main_text(
    pages_df: DataFrame, layouts_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and the text's location per input row.

    ``text`` has one line per article block, with character references decoded and whitespace
    collapsed. ``path`` is the container's path, and ``by_consensus`` indicates whether it was
    selected by host consensus. A page with no host, or none of its host's paths, falls back to its
    own best container. Null or empty HTML yields empty text, and malformed markup is parsed on a
    best-effort basis. Pages are never truncated. Duplicate rows each vote and are each returned,
    and ties go to the first container. Other columns are ignored, and empty input yields no rows.

    ``layouts_df`` may come from an earlier crawl; by default it is learned from ``pages_df``.
    """
    layout_lookup = Lookup.of(
        learn_host_layouts(pages_df) if layouts_df is None else layouts_df, "host"
    )
    with_host_df = pages_df.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    with_layout_df = layout_lookup.onto(with_host_df, F.struct("page_id", "url"))
    return flat_map(
        with_layout_df.select(
            "page_id", "url", null_to_empty("html"), "winners", "template"
        ),
        _extract_page,
        "page_id long, url string, text string, n_chars long, path string, by_consensus boolean",
    )


def learn_host_layouts(pages_df: DataFrame) -> DataFrame:
    """Return path hashes per ``host``: its ``winners``, by descending votes, and its ``template``.

    Exact positions (``place``) are counted like paths. Ties are ordered by hash. A path must occur
    on a fifth of the host's pages, so both lists stay short regardless of host size.
    """
    with_host_df = pages_df.select(
        extract_host("url").alias("host"), null_to_empty("html")
    ).where("host != ''")
    votes_df = flat_map(
        with_host_df,
        _emit_path_votes,
        "host string, path long, is_root boolean, is_content boolean, vote long, text long",
    )
    path_stats_df = materialize(
        votes_df.groupBy("host", "path", "is_root")
        .agg(
            F.count("*").alias("pages"),
            F.sum("vote").alias("votes"),
            F.approx_count_distinct("text", 0.1).alias("texts"),
            F.bool_or("is_content").alias("is_content"),
        )
        .where(F.col("pages") >= MIN_PAGES)
    )
    host_stats_df = path_stats_df.where("is_root").selectExpr(
        "host",
        f"pages * {MIN_HOST_SHARE} AS quorum",
        "least(texts / pages, 1) AS variety",
    )
    common_paths_df = (
        Lookup.of(host_stats_df, "host")
        .onto(path_stats_df, "path")
        .where("pages >= quorum")
    )
    is_template = F.expr(
        f"NOT is_content AND {TEMPLATE_REPETITION} * texts <= variety * pages"
    )
    is_winner = ~is_template & F.expr(
        f"NOT is_root AND votes >= greatest(quorum, {MIN_PAGES})"
    )
    ranked = F.sort_array(
        F.collect_list(F.when(is_winner, F.struct("votes", "path"))), asc=False
    )
    return common_paths_df.groupBy("host").agg(
        ranked["path"].alias("winners"),
        F.collect_list(F.when(is_template, F.col("path"))).alias("template"),
    )


def _emit_path_votes(host: str, html: str) -> Iterator[tuple]:
    """Yield a row with a text checksum for each path and position of a non-empty container."""
    page = ScoredPage(html)
    best = page.best_container()
    best_lineage, checksums = set(best.lineage()), {}
    for element in page.elements:
        if (
            element in best_lineage
            or element.parent in checksums
            and not element.is_furniture
        ):
            checksums[element] = 0
    for block in page.blocks:
        if block.element in checksums:
            checksums[block.element] += xxh32_intdigest(block.text.encode()) + 1
    checksum_by_path, element_by_path = Counter(), {}
    for element in reversed(checksums):
        if element.parent:
            checksums[element.parent] += checksums[element]
        if checksums[element] and element.is_container:
            for path in {element.path, element.place}:
                checksum_by_path[path] += checksums[element]
                element_by_path[path] = element
    for path, element in element_by_path.items():
        vote = int(path in (best.path, best.place))
        yield host, path, not element.parent, element.is_content, vote, checksum_by_path[
            path
        ]


def _extract_page(
    page_id: int | None,
    url: str | None,
    html: str,
    winners: list | None,
    template: list | None,
) -> Iterator[tuple]:
    page = ScoredPage(html, set(template or ()))
    consensus_container = _find_consensus_container(page, winners or ())
    container = consensus_container or page.best_container()
    text = page.text_within(container)
    yield page_id, url, text, len(
        text
    ), container.full_path(), consensus_container is not None


def _find_consensus_container(
    page: ScoredPage, winners: Sequence[int]
) -> Element | None:
    """Return the element at the first matching winning path, preferring a winning position.

    Positions shift when a page has an extra container, so matches with almost no text are skipped.
    """
    for path in winners:
        if matches := [element for element in page.elements if element.path == path]:
            best = max(matches, key=page.scores.__getitem__)
            min_score = _MIN_SCORE_RATIO * page.scores[best]
            eligible = {
                match.place: match
                for match in matches
                if page.scores[match] >= min_score
            }
            return next(filter(None, map(eligible.get, winners)), best)
    return None
