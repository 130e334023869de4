"""Extracting the main text of web pages with a style tree for each site.

After Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The pages of a host are
merged into one tree, here a table with a row per node. What looks and reads the same from page to page is template,
and what varies is content. Entropy measures that variety, and branches with little of it are removed.

Entropy alone keeps whatever varies, such as rotating adverts and reader comments, and it says nothing about a host
with one page. So what the markup declares weighs in: furniture has no importance, and neither has anything outside the
article on a page that marks one.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.llm.page_outline import (
    FURNITURE,
    HEADLINE,
    MAIN,
    UNMARKED,
    Outline,
    signed_hash,
)
from lotwise.llm.text import url_host, utf8
from lotwise.operators.joins import lookup_join
from lotwise.sources.scratch import materialize, materialized

# The share of a branch's importance that comes from its presentation; the rest comes from its content.
_PRESENTATION_WEIGHT = 0.1
# A branch that holds this share of a page's important text stays, however much template surrounds that text.
_VITAL_SHARE = 0.25

_NODE_SCHEMA = "key long, parent int, role byte, chars long, link_chars long, style long, features array<long>"
_STRUCTURE_SCHEMA = f"layout long, wording long, nodes array<struct<{_NODE_SCHEMA}>>"
_TEXT_SCHEMA = "layout long, blocks array<struct<node int, text string>>"


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    min_pages: int = 3,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add `text`: the blocks of each page that lie in no branch of an importance below `threshold`, joined by spaces.

    A node seen on fewer than `min_pages` pages counts as fully varied. Copies of a page, repeated rows included, count
    once, so a much copied article is not mistaken for template. Null or empty HTML gives empty text, and pages of any
    length or depth are read whole. Pages whose URL is null or has no host form one site. An importance equal to the
    threshold is enough to stay.

    Pages are parsed twice, which spares storing their text in between. Only hashes and counts are merged per site.
    An empty table gives no rows. Added columns replace input columns of their names, and all others pass through.
    """
    work = to_working_frame(pages, host=url_host(url_column), html=utf8(html_column))
    structures = work.select(
        _extract_from_outline(_extract_structure, _STRUCTURE_SCHEMA).alias("page")
    ).select("page.*")
    distinct = structures.groupBy("layout", "wording").agg(
        count("*").alias("rows"), F.min("nodes").alias("nodes")
    )
    with materialized(distinct.drop("wording"), bulky=True) as distinct:
        nodes = distinct.select(
            "layout", "rows", posexplode("nodes").alias("number", "node")
        )
        nodes = nodes.select("layout", "rows", "number", "node.*")
        with materialized(build_style_tree(nodes, min_pages), bulky=True) as tree:
            noise = materialize(_flag_noise_by_layout(nodes, tree, threshold))

    parsed = (
        work.withColumn(
            "page", _extract_from_outline(_extract_text_blocks, _TEXT_SCHEMA)
        )
        .drop("html")
        .select("*", "page.*")
        .drop("page")
    )
    kept = F.filter("blocks", lambda block: ~col("is_noise")[block["node"]])
    judged = lookup_join(parsed, noise, ["layout"], "left", rows_column="rows")
    return restore_columns(judged, pages, text=array_join(kept["text"], " "))


def build_style_tree(nodes: DataFrame, min_pages: int = 3) -> DataFrame:
    """Merge the nodes of all pages by `key`, and give each its `presentation` and `content` importance, from 0 to 1.

    The first is the entropy of the node's `style`, the sequence of its children. The second is one minus the mean
    entropy with which its `features`, the hashes of its text blocks, spread over the pages. Both take the number of
    pages as the base of the logarithm.
    """
    uses = col("count")
    has_text = col("chars") > 0
    styles = nodes.groupBy("key", "style").agg(
        count("*").alias("count"), count_if(has_text).alias("filled")
    )
    looks = styles.groupBy("key").agg(
        F.sum(uses).alias("pages"),
        F.sum("filled").alias("filled"),
        (F.sum(uses * log(uses)) / F.sum(uses)).alias("style_sameness"),
    )
    features = (
        nodes.select("key", explode("features").alias("feature"))
        .groupBy("key", "feature")
        .count()
    )
    texts = features.groupBy("key").agg(avg(log(uses)).alias("text_sameness"))

    def variety(sameness: str, pages: str) -> Column:
        measured = when(col(pages) >= max(min_pages, 2), 1 - col(sameness) / log(pages))
        return F.round(coalesce(measured, lit(1.0)), 9)

    presentation = variety("style_sameness", "pages")
    content = variety("text_sameness", "filled")
    return looks.join(texts, "key", "left").select(
        "key", presentation.alias("presentation"), content.alias("content")
    )


def _flag_noise_by_layout(
    nodes: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """For each layout, a flag per node that says whether its text goes. A layout has as many nodes as one page."""
    sizes = [F.sum(name).alias(name) for name in ("rows", "chars", "link_chars")]
    layouts = lookup_join(
        nodes.groupBy("layout", "number", "key", "parent", "role").agg(*sizes),
        tree,
        ["key"],
    )
    node = struct(
        "number", "parent", "role", "chars", "link_chars", "presentation", "content"
    )

    @arrow_udf("array<boolean>")
    def find_noise(trees: pa.Array) -> pa.Array:
        return pa.array(
            [_flag_noise_nodes(tree.as_py(), threshold) for tree in trees],
            pa.list_(pa.bool_()),
        )

    in_order = sort_array(collect_list(node)).alias("nodes")
    gathered = layouts.groupBy("layout").agg(F.max("rows").alias("rows"), in_order)
    return gathered.select("layout", "rows", find_noise("nodes").alias("is_noise"))


def _flag_noise_nodes(nodes: Sequence[dict], threshold: float) -> list[bool]:
    """Sum importance up the tree, then walk down and cut the branches that have too little."""
    ruled_out = {FURNITURE}
    if any(node["role"] == MAIN and node["chars"] for node in nodes):
        ruled_out.add(UNMARKED)
    chars = [0 if node["role"] in ruled_out else node["chars"] for node in nodes]
    link_shares = [
        min(node["link_chars"] / max(node["chars"], 1), 1) * (node["role"] == UNMARKED)
        for node in nodes
    ]
    own = [
        node["content"] * (1 - links) if size else 0
        for node, size, links in zip(nodes, chars, link_shares)
    ]

    mass = [size * importance for size, importance in zip(chars, own)]
    branch_chars = list(chars)
    branch_mass = list(mass)
    for node in reversed(nodes[1:]):
        branch_chars[node["parent"]] += branch_chars[node["number"]]
        branch_mass[node["parent"]] += branch_mass[node["number"]]
    vital = _VITAL_SHARE * branch_mass[0]

    is_cut, is_noise = [], []
    for number, node in enumerate(nodes):
        content = branch_mass[number] / max(branch_chars[number], 1)
        is_leaf = branch_chars[number] == chars[number]
        branch = (
            content
            if is_leaf
            else content + _PRESENTATION_WEIGHT * (node["presentation"] - content)
        )
        is_article = node["role"] == MAIN and nodes[node["parent"]]["role"] != MAIN
        in_cut_branch = (
            number > 0 and node["role"] != HEADLINE and is_cut[node["parent"]]
        )
        is_cut.append(
            not is_article
            and (in_cut_branch or branch < threshold and branch_mass[number] <= vital)
        )
        is_noise.append(
            not is_article
            and (is_cut[number] or own[number] < threshold and mass[number] <= vital)
        )
    return is_noise


def _extract_from_outline(describe: Callable[[Outline], tuple], fields: str) -> Column:
    """The page's layout, a hash of its nodes' keys, and what `describe` makes of its outline."""
    kind = DataType.fromDDL(fields)
    arrow_kind = to_arrow_type(kind)

    def read(host: pa.Scalar, html: pa.Scalar) -> tuple:
        outline = Outline(host.as_py(), html.as_py().decode(errors="replace"))
        return signed_hash(
            " ".join(str(node.key) for node in outline.nodes)
        ), *describe(outline)

    @arrow_udf(kind)
    def read_pages(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(list(map(read, hosts, htmls)), arrow_kind)

    return read_pages("host", "html")


def _extract_structure(outline: Outline) -> tuple:
    features = [set() for _ in outline.nodes]
    for number, text in outline.blocks:
        features[number].add(signed_hash(text))
    styles = [signed_hash("/".join(node.children)) for node in outline.nodes]
    nodes = [
        (
            node.key,
            node.parent,
            node.role,
            node.chars,
            node.link_chars,
            style,
            sorted(own),
        )
        for node, style, own in zip(outline.nodes, styles, features)
    ]
    candidates = (
        text
        for number, text in outline.blocks
        if outline.nodes[number].role != FURNITURE
    )
    return signed_hash(b"\n".join(candidates)), nodes


def _extract_text_blocks(outline: Outline) -> tuple:
    return (outline.blocks,)
