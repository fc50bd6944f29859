"""Extract the main text of web pages by comparing pages from the same site.

The DOM trees of a host's pages are merged by path into one site style tree (Yi, Liu and Li,
"Eliminating Noisy Information in Web Pages for Data Mining", 2003). Content repeated by a template
is boilerplate, while content that varies between pages is important:

* A node's content importance decreases with the entropy of its text blocks across pages. It is 1
  if each block appears on one page, and 1/n if each is spread evenly over n pages.
* Its presentation importance is the entropy of the layouts of its children.

The tree is a table with one row per node, built by aggregation, so no task holds a whole site. It
is pruned once per distinct page layout, and the resulting masks are joined back to the pages.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tableshift.llm.batches import map_slices, map_text_slices
from tableshift.llm.markup import (
    ARTICLE,
    CONTAINER_TAGS,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    OUTLINE_SCHEMA,
    parse_outline,
)
from tableshift.llm.urls import extract_host
from tableshift.operators.joins import join_dimension
from tableshift.sources.scratch import stage

MIN_IMPORTANCE = 0.6

_MARKUP_WEIGHT = 20
_NODES_PER_BATCH = 2**15


def extract_main_text(
    pages: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_importance: float = MIN_IMPORTANCE,
    trust_markup: bool = True,
) -> DataFrame:
    """Return each row's ``key``, ``url`` and article ``text``, with one text block per line.

    A subtree is pruned if its importance is below ``least_importance`` times that of the page's
    core node, the node with the most important text. Comparing pages cannot distinguish an article
    from comments or rotating ads, and gives no signal for single-page sites. With ``trust_markup``,
    elements marked up as menus, footers, ads or similar therefore get zero importance, and elements
    marked up as the article get a higher weight.

    Null, empty and text-free pages give empty text, and there is no limit on page length or depth.
    A page without a host is treated as its own site. Duplicate rows and null keys are preserved,
    and duplicated pages still keep their article text. Empty input gives empty output.
    """
    site = when(extract_host(url) != "", xxhash64(extract_host(url))).otherwise(
        xxhash64(key, html)
    )
    id_cols = [col(key).alias("id"), col(url).alias("address"), site.alias("site")]
    outlines_df = pages.select(
        *id_cols, map_text_slices(_parse_outlines, html, OUTLINE_SCHEMA).alias("page")
    )
    layout = xxhash64("site", "page.nodes.node").alias("layout")
    parsed_df = stage(outlines_df.select("id", "address", "site", layout, "page.*"))

    layouts_df = parsed_df.select("site", "layout", "nodes").distinct()
    nodes_df = layouts_df.select("site", "layout", posexplode("nodes")).select(
        "*", "col.*"
    )
    scored_df = join_dimension(
        nodes_df,
        stage(build_site_style_tree(parsed_df)),
        ["site", "node"],
        spread="layout",
    )
    node_fields = (
        "parent",
        "tag",
        "name",
        "role",
        "chars",
        "link_chars",
        "content",
        "presentation",
    )
    trees_df = scored_df.groupBy("layout").agg(
        sort_array(collect_list(struct("pos", *node_fields)))
    )
    classify = partial(
        _classify_nodes, least_importance=least_importance, trust_markup=trust_markup
    )
    keep_mask = map_slices(
        classify, col("tree"), "array<boolean>", _NODES_PER_BATCH
    ).alias("kept")
    masks_df = stage(trees_df.toDF("layout", "tree").select("layout", keep_mask))

    text = expr(
        "array_join(filter(blocks, block -> kept[block.place]).text, '\\n') AS text"
    )
    joined_df = join_dimension(parsed_df, masks_df, "layout")
    return joined_df.select(col("id").alias(key), col("address").alias(url), text)


def build_site_style_tree(parsed_df: DataFrame) -> DataFrame:
    """Compute both importance scores and mean characters per page, by ``site`` and ``node``."""
    styles_df = parsed_df.selectExpr(
        "site", "inline(arrays_zip(nodes.node, styles)) AS (node, style)"
    )
    entropy = "ln(sum(count)) - sum(count * ln(count)) / sum(count)"
    presentation_df = (
        styles_df.groupBy("site", "node", "style")
        .count()
        .groupBy("site", "node")
        .agg(
            expr("sum(count) AS pages"),
            expr(f"try_divide({entropy}, ln(sum(count))) AS presentation"),
        )
    )
    blocks_df = parsed_df.selectExpr("site", "nodes.node AS nodes", "inline(blocks)")
    features_df = blocks_df.groupBy(
        "site", expr("nodes[place] AS node"), xxhash64("text")
    ).agg(
        expr("ln(count(*)) - avg(ln(repeats)) AS entropy"),
        expr("sum(length(text)) AS chars"),
        expr("sum(link_chars) AS link_chars"),
    )
    content_df = features_df.groupBy("site", "node").agg(
        expr("exp(-avg(entropy)) AS content"),
        expr("sum(chars) AS chars"),
        expr("sum(link_chars) AS link_chars"),
    )
    tree_df = presentation_df.join(content_df, ["site", "node"], "left").fillna(0)
    return tree_df.withColumns(
        {name: col(name) / col("pages") for name in ("chars", "link_chars")}
    )


@dataclass(eq=False)
class _Node:
    """A node in a page layout, with its site style tree metrics and totals for its subtree."""

    pos: int
    parent: "_Node | None"
    tag: str
    name: str
    role: str | None
    chars: float
    link_chars: float
    content: float
    presentation: float
    barred: bool = False
    declared: bool = False
    branch_chars: float = 0.0
    branch_links: float = 0.0
    branch_weight: float = 0.0

    @property
    def own_importance(self) -> float:
        return self.content * (1 - self.link_chars / self.chars) if self.chars else 0.0

    @property
    def prose(self) -> float:
        return 1 - self.branch_links / self.branch_chars if self.branch_chars else 0.0

    @property
    def composite(self) -> float:
        """The mean importance of the subtree, boosted by the node's presentation importance."""
        mean_importance = (
            self.branch_weight / self.branch_chars if self.branch_chars else 0.0
        )
        return mean_importance + (1 - mean_importance) * self.presentation / 2

    def lineage(self) -> list["_Node"]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def _parse_outlines(pages: pa.Array) -> list:
    return [parse_outline(html) for html in pages.to_pylist()]


def _classify_nodes(
    trees: pa.Array, least_importance: float, trust_markup: bool
) -> list[list[bool]]:
    return [
        _prune(_score_nodes(tree, trust_markup), least_importance)
        for tree in trees.to_pylist()
    ]


def _score_nodes(tree: list[dict], trust_markup: bool) -> list[_Node]:
    """Propagate markup roles top-down, then aggregate importance scores bottom-up."""
    nodes = [_Node(**fields) for fields in tree]
    nodes[0].parent = None
    for node in nodes[1:]:
        node.parent, node.role = nodes[node.parent], node.role if trust_markup else None
        node.barred = node.parent.barred or node.role == FURNITURE
        node.declared = node.parent.declared or node.role in (ARTICLE, MAIN)
    for node in (node for node in reversed(nodes) if not node.barred):
        node.branch_chars += node.chars
        node.branch_links += node.link_chars
        node.branch_weight += node.chars * node.content
        if node.parent:
            node.parent.branch_chars += node.branch_chars
            node.parent.branch_links += node.branch_links
            node.parent.branch_weight += node.branch_chars * node.composite
    return nodes


def _prune(nodes: list[_Node], least_importance: float) -> list[bool]:
    """Return a mask indicating whether each node's own text belongs to the article."""

    def weight(node: _Node) -> float:
        factor = 0 if node.barred else _MARKUP_WEIGHT if node.declared else 1
        return node.own_importance * node.chars * factor

    core = max(nodes, key=weight)
    if not weight(core):
        return [False] * len(nodes)
    threshold = least_importance * core.own_importance
    core_path = core.lineage()
    body = next(
        (node for node in core_path[1:] if node.tag in CONTAINER_TAGS | {"td"}), core
    )
    region = _find_article_region(nodes, core, body, threshold)
    path_nodes = set(core_path)
    body_nodes = set(core_path[: core_path.index(body) + 1])
    continuation_nodes = {
        node.parent for node in nodes if (node.tag, node.name) == (core.tag, core.name)
    }
    kept_nodes = set(core_path[: core_path.index(region) + 1])
    for node in nodes:
        if node in path_nodes or node.parent not in kept_nodes or node.barred:
            continue
        if node.parent in body_nodes:
            body_nodes.add(node)
            # Subheadings, table cells and similar repeat across pages but are not boilerplate.
            is_plain = not node.name and node.tag not in CONTAINER_TAGS
            should_keep = (
                node.prose > 0.5
                if is_plain
                else node.composite * node.prose >= threshold
            )
            should_keep = should_keep or node.tag in HEADING_TAGS
        elif node.tag in HEADING_TAGS:
            should_keep = node.composite >= threshold
        else:
            follows_core = (
                node.parent in path_nodes
                and node.pos > core.pos
                and node.tag in CONTAINER_TAGS
            )
            is_trailing_section = (
                follows_core
                and node not in continuation_nodes
                and region.role != ARTICLE
            )
            should_keep = (
                node.composite * node.prose >= threshold and not is_trailing_section
            )
        if should_keep:
            kept_nodes.add(node)
    return [
        node in kept_nodes
        and (node not in path_nodes or node.own_importance >= threshold)
        for node in nodes
    ]


def _find_article_region(
    nodes: list[_Node], core: _Node, body: _Node, threshold: float
) -> _Node:
    """Find the marked-up article, or else the smallest standalone container of core and title."""
    for node in core.lineage():
        if node.role == ARTICLE:
            return node
    title_candidates = [
        node
        for node in nodes[: core.pos]
        if node.tag in HEADING_TAGS
        and not node.barred
        and node.own_importance >= threshold
    ]
    title = min(title_candidates, key=lambda node: (node.tag, -node.pos), default=core)
    title_ancestors = set(title.lineage())
    sibling_counts = Counter((node.parent, node.tag, node.name) for node in nodes)

    def is_repeated_section(node: _Node) -> bool:
        return sibling_counts[node.parent, node.tag, node.name] > 1 and bool(
            node.name or node.tag != "div"
        )

    return next(
        node
        for node in body.lineage()
        if node in title_ancestors and not is_repeated_section(node)
    )
