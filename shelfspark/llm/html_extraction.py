"""Main text extraction from web pages using a site style tree.

See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The layouts of a host's pages
are merged into one tree. A node is important if its presentation and content vary across pages, both measured by
entropy. Subtrees with no important node are pruned from every page, as are blocks that rarely vary.

Rotating adverts look varied on a small host, so block entropy is also computed across all hosts. Entropy cannot
distinguish reader comments from an article and gives no signal for a single-page host. Node importance is therefore
multiplied by a prior based on the page's markup, or on the node's position relative to the most important subtree.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    least,
    length,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from shelfspark.llm.documents import (
    all_columns,
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
)
from shelfspark.llm.page_layout import PageLayout, Node, find_page_wrappers
from shelfspark.operators.joins import sparse_join, lookup
from shelfspark.scratch import checkpoint, release_checkpoints
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

IMPORTANCE_THRESHOLD = 0.45
PRESENTATION_WEIGHT = 0.2
MIN_TEMPLATE_SHARE = 0.005

# Minimum fraction and number of its node's pages that a block must appear on to become a separate content node.
_STOCK_SHARE, _STOCK_PAGES = 0.9, 6
_PAGES_PER_BATCH = 500
_NODE_KEY = ("host", "path", "parent_path")
_PAGE_KEY = ("host", "page")
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **dict.fromkeys(["page", "path", "parent_path", "feature"], pa.int64()),
        "chars": pa.int32(),
    }
)


class ImportancePriors(NamedTuple):
    """Importance multipliers for, in field order: declared boilerplate, nodes inside a declared article, nodes outside
    a declared or inferred article, link-heavy nodes on a page with no declared article, and article prose that is
    flagged as boilerplate only by an ambiguous keyword.
    """

    furniture: float = 0.0
    in_article: float = 4.0
    beside_article: float = 0.4
    link_list: float = 0.4
    suspect: float = 0.75


MARKUP_PRIORS = ImportancePriors()
NEUTRAL_PRIORS = ImportancePriors(1.0, 1.0, 1.0, 1.0, 1.0)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return nullif(
        lower(
            regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
        ),
        lit(""),
    )


def _page_key_columns() -> list[Column]:
    """Return the page key: `host` and the HTML hash as `page`. A hash collision only makes pages share a node list."""
    return [extract_host("url").alias("host"), xxhash64("html").alias("page")]


def _hash_block(block: str, node: Node, host: str) -> int:
    """Hash a block, ignoring digits and the host name so that dates, counters and signatures do not make it look
    unique. Digits are retained for numeric data in tables.
    """
    block_bytes = block.replace(host, "").encode()
    without_digits = block_bytes.translate(None, b"0123456789")
    is_numeric_cell = node.table is not None and 4 * len(without_digits) <= 3 * len(
        block_bytes
    )
    return xxh3_64_intdigest(block_bytes if is_numeric_cell else without_digits) >> 1


def _iter_occurrence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each node of each page, emit one row for its style (with `chars` = 0) and one per distinct block."""

    def extract_features(node: Node, host: str) -> dict[int, int]:
        block_lengths = {
            _hash_block(block, node, host): len(block) for block in node.blocks
        }
        return {
            **block_lengths,
            xxh3_64_intdigest("\n".join(["", "", *node.style]).encode()) >> 1: 0,
        }

    style_cache = {}
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            rows = [
                (
                    page["host"],
                    page["page"],
                    node.path,
                    node.parent_path,
                    feature,
                    chars,
                )
                for page in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
                for node in PageLayout(page["html"], style_cache).nodes
                for feature, chars in extract_features(node, page["host"]).items()
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_OCCURRENCE_SCHEMA)


def _extract_feature_occurrences(pages: DataFrame) -> DataFrame:
    pages_with_host = pages.select(
        *_page_key_columns(), sanitize_utf8("html").alias("html")
    ).dropna(subset="host")
    return repartition_for_python(pages_with_host).mapInArrow(
        _iter_occurrence_batches, from_arrow_schema(_OCCURRENCE_SCHEMA)
    )


def _count_features(occurrences: DataFrame) -> DataFrame:
    """Count the pages containing each `feature`, per node (`seen`) and, for blocks, across hosts (`seen_anywhere`).

    Pages with the same host and identical HTML are counted once.
    """
    roots = occurrences.where((col("path") == 0) & (col("chars") == 0))
    duplicate_pages = checkpoint(
        roots.groupBy(*_PAGE_KEY)
        .agg(count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    page_count = F.round(F.sum(1 / coalesce("copies", lit(1)))).cast("bigint")
    by_node = lookup(occurrences, duplicate_pages, _PAGE_KEY, "left").groupBy(
        *_NODE_KEY, "feature"
    )
    features = checkpoint(
        by_node.agg(page_count.alias("seen"), F.max("chars").alias("chars"))
    )

    by_block = features.where(col("chars") > 0).groupBy("feature")
    host_hash = xxhash64("host")
    blocks = by_block.agg(
        F.sum("seen").alias("seen_anywhere"),
        (F.min(host_hash) < F.max(host_hash)).alias("is_syndicated"),
    )
    syndicated = checkpoint(blocks.where("is_syndicated").drop("is_syndicated"))
    feature_counts = lookup(features, syndicated, ["feature"], "left")
    return feature_counts.withColumn("seen_anywhere", coalesce("seen_anywhere", "seen"))


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree per `host`, with each node's `path`, `parent_path`, `pages` and three scores from 0 to 1.

    `presentation` is the normalised entropy of the node's styles. A block whose distribution over pages has entropy H
    scores exp(-H), and `content` is the mean score of the node's distinct blocks, weighted by `chars`. `originality` is
    the same measure computed across all hosts. Both are null for a node without text.
    All aggregations are keyed by node or block, so no single task has to process an entire host.
    """
    return _aggregate_style_trees(_count_features(_extract_feature_occurrences(pages)))


def _aggregate_style_trees(features: DataFrame) -> DataFrame:
    frequency, chars = col("seen"), col("chars")

    def mean_block_score(block_entropy: Column) -> Column:
        return try_divide(F.sum(chars * exp(-block_entropy)), F.sum(chars))

    page_count = F.sum(when(chars == 0, frequency))
    style_entropy = (
        log(page_count)
        - F.sum(when(chars == 0, frequency * log(frequency))) / page_count
    )
    return features.groupBy(*_NODE_KEY).agg(
        page_count.alias("pages"),
        coalesce(try_divide(style_entropy, log(page_count)), lit(1.0)).alias(
            "presentation"
        ),
        mean_block_score(log(frequency)).alias("content"),
        mean_block_score(log("seen_anywhere")).alias("originality"),
        F.sum(chars).alias("chars"),
    )


def _find_boilerplate_blocks(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Return blocks found on nearly every page of an otherwise varying node, as content nodes with a `pages` count."""
    frequency = col("seen")
    page_count = col("pages")
    varying_nodes = trees.where(col("content") * page_count * _STOCK_SHARE > 1).select(
        "host", "path", "pages"
    )
    blocks = lookup(
        features.where((col("chars") > 0) & (frequency >= _STOCK_PAGES)),
        varying_nodes,
        ["host", "path"],
    )
    path = col("path").bitwiseXOR(col("feature")).alias("path")
    return blocks.where(frequency >= _STOCK_SHARE * page_count).select(
        "host", path, frequency.alias("pages")
    )


def find_recurring_nodes(
    trees: DataFrame, blocks: DataFrame, template_share: float = MIN_TEMPLATE_SHARE
) -> DataFrame:
    """Return the `host`, `path` and composite `importance` of each node with text that appears on at least two pages,
    along with a score for each of the `blocks`, which are treated as separate nodes.

    Content and originality are normalised by the host's most informative node, so scores are unaffected if every page
    is crawled repeatedly or mirrored elsewhere. The lower of the two is used. A node is `in_template` if it appears on
    at least `template_share` of its host's pages. This bounds the template size at nodes per page / `template_share`,
    regardless of the host's page count. The flag only controls how scores are joined to pages, not the extracted text.
    """
    best_node = max_by(
        struct("content", "originality"), struct(col("content") * col("chars"), "path")
    )
    host_stats = trees.groupBy("host").agg(
        F.max("pages").alias("host_pages"), best_node.alias("best")
    )
    nodes = trees.where((col("pages") > 1) & (col("chars") > 0)).unionByName(
        blocks, allowMissingColumns=True
    )
    recurring = lookup(nodes, checkpoint(host_stats), ["host"])
    content = least(
        lit(1.0),
        *[col(name) / col("best")[name] for name in ("content", "originality")],
    )
    composite = (
        PRESENTATION_WEIGHT * col("presentation") + (1 - PRESENTATION_WEIGHT) * content
    )
    importance = F.round(coalesce(composite, 1 / col("pages")), 6)
    in_template = col("pages") >= template_share * col("host_pages")
    return recurring.select(
        "host", "path", importance.alias("importance"), in_template.alias("in_template")
    )


def _collect_nodes_by_key(
    nodes: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the nodes for each key into a struct `output_col` of sorted `paths` and matching `importances`."""
    node_lists = nodes.groupBy(*keys).agg(
        sort_array(collect_set(struct("path", "importance"))).alias("nodes")
    )
    columns = col("nodes.path").alias("paths"), col("nodes.importance").alias(
        "importances"
    )
    return node_lists.select(*keys, struct(*columns).alias(output_col))


def _collect_rare_nodes_by_page(occurrences: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect each page's recurring nodes that are not in the host's template as `rare`, omitting pages with none."""
    rare_nodes = checkpoint(nodes.where(~col("in_template")).drop("in_template"))
    page_nodes = occurrences.where(col("chars") == 0).select(*_PAGE_KEY, "path")
    return _collect_nodes_by_key(
        lookup(page_nodes, rare_nodes, ["host", "path"]), _PAGE_KEY, "rare"
    )


def _lookup_page_importances(
    page_paths: list[int], paths: pa.ListScalar, importances: pa.ListScalar
) -> dict[int, float]:
    """Look up importances for `page_paths` by binary search in sorted `paths`. A miss returns an adjacent entry."""
    if not paths.is_valid:
        return {}
    paths = paths.values.to_numpy()
    importances = importances.values.to_numpy()
    indices = np.searchsorted(paths[:-1], page_paths)
    return dict(zip(paths[indices].tolist(), importances[indices].tolist()))


def _find_declared_article(
    nodes: list[Node], get_content_score: Callable[[Node], float]
) -> str | None:
    """Return the article region declared in the markup, if it has the headline or at least half the content score.

    Otherwise return None, as the page uses those elements for something else, such as teasers.
    """
    candidates = [node for node in nodes if not node.is_furniture]
    region_scores = Counter()
    for node in candidates:
        region_scores[node.region] += get_content_score(node)
    headline_regions = {node.region for node in candidates if node.has_headline}
    eligible_regions = headline_regions | {
        region
        for region in region_scores
        if 2 * region_scores[region] >= region_scores.total()
    }
    return next(
        (region for region in ("article", "main") if region in eligible_regions), None
    )


def _infer_article_paths(
    nodes: list[Node], get_content_score: Callable[[Node], float]
) -> set[int]:
    """Return the paths in the smallest subtree with a headline and most of the content score, or all paths if none.

    Siblings with the same presentation are included as further article sections, unless they are bare `div` elements.
    """
    article_root = (find_page_wrappers(nodes, get_content_score) or nodes[:1])[-1]
    article_paths = {article_root.path}
    for node in nodes:
        is_matching_sibling = (
            node.parent_path == article_root.parent_path
            and node.presentation == article_root.presentation != "div"
        )
        if is_matching_sibling or node.parent_path in article_paths:
            article_paths.add(node.path)
    return article_paths


def _expand_to_full_tables(
    nodes: list[Node],
    selected_paths: set[int],
    get_content_score: Callable[[Node], float],
) -> set[int]:
    """Expand selected cells to whole tables, including labels, except for layout tables that hold most of the page."""
    table_scores = Counter()
    selected_tables = {node.table for node in nodes if node.path in selected_paths} - {
        None
    }
    for node in nodes if selected_tables else ():
        table_scores[node.table] += get_content_score(node)
    data_tables = {
        table
        for table in selected_tables
        if 2 * table_scores[table] < table_scores.total()
    }
    cells = (
        node
        for node in nodes
        if node.table in (selected_tables if node.region == "article" else data_tables)
    )
    return selected_paths.union(node.path for node in cells if not node.is_furniture)


def _select_content_nodes(
    nodes: list[Node],
    importances: dict[int, float],
    priors: ImportancePriors,
    threshold: float,
) -> set[int]:
    def get_importance(node: Node) -> float:
        return importances.get(node.path, 1.0)

    def get_content_score(node: Node) -> float:
        return 0.0 if node.is_furniture else get_importance(node) * node.prose_chars

    article_region = _find_declared_article(nodes, get_content_score)
    article_paths = (
        {node.path for node in nodes if node.region == article_region}
        if article_region
        else _infer_article_paths(nodes, get_content_score)
    )
    lacks_headline = not any(
        node.has_headline and node.region == article_region for node in nodes
    )

    def get_prior(node: Node) -> float:
        if node.is_furniture:
            is_scored_prose = (
                node.path in importances and node.link_chars < 0.3 * node.chars
            )
            is_ambiguous = (
                is_scored_prose and node.path in article_paths and not node.is_certain
            )
            return priors.suspect if is_ambiguous else priors.furniture
        if article_region and not (lacks_headline and node.has_headline):
            return (
                priors.in_article
                if node.path in article_paths
                else priors.beside_article
            )
        if not article_region and node.path not in article_paths:
            return priors.beside_article
        return priors.link_list if node.link_chars > 0.7 * node.chars else 1.0

    selected_paths = {
        node.path
        for node in nodes
        if get_importance(node) * get_prior(node) >= threshold
    }
    article_nodes = [
        node
        for node in nodes
        if node.path in article_paths and get_content_score(node) > 0
    ]
    if article_nodes and (
        article_region or any(node.has_headline for node in article_nodes)
    ):
        # If a layout only ever contains one article, scale the threshold by the importance of its top-scoring node.
        if (
            top_node := max(article_nodes, key=get_content_score)
        ).path not in selected_paths:
            selected_paths.update(
                node.path
                for node in article_nodes
                if get_importance(node) * get_prior(node)
                >= threshold * get_importance(top_node)
            )
    return _expand_to_full_tables(nodes, selected_paths, get_content_score)


def _build_main_text(
    layout: PageLayout,
    host: str,
    node_lists: Sequence[tuple],
    priors: ImportancePriors,
    threshold: float,
) -> str:
    """Join the selected nodes' blocks. Separately scored blocks must meet `threshold` or be headings or lead-ins."""
    block_paths = [
        node.path ^ _hash_block(block, node, host) for node, block in layout.blocks
    ]
    page_paths, importances = [node.path for node in layout.nodes] + block_paths, {}
    for node_list in node_lists:
        importances |= _lookup_page_importances(page_paths, *node_list)
    selected_paths = _select_content_nodes(layout.nodes, importances, priors, threshold)
    return " ".join(
        block
        for (node, block), path in zip(layout.blocks, block_paths)
        if node.path in selected_paths
        if importances.get(path, 1.0) >= threshold
        or block in layout.headings
        or block.endswith((",", ":"))
    )


def extract_main_text(
    pages: DataFrame,
    priors: ImportancePriors = MARKUP_PRIORS,
    threshold: float = IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Extract the main content from `pages` with `url` and `html` columns, replacing `html` with `text`.

    The text consists of the blocks of nodes whose importance times prior meets `threshold`, in page order, with
    character references decoded and whitespace collapsed. A node unique to one page of its host has importance 1.

    Null or empty HTML gives an empty text, and a page without a host is scored on its markup alone. Pages are parsed in
    full regardless of length. Duplicate rows count as one page, and each gets the text. An existing `text` column is
    replaced, other columns are preserved, and empty input returns no rows. HTML is parsed twice. All HTML is shuffled
    only if the templates are too large to broadcast; pages with rare nodes are shuffled if their node lists are.
    """
    occurrences = checkpoint(_extract_feature_occurrences(pages))
    features = _count_features(occurrences)
    trees = checkpoint(_aggregate_style_trees(features))
    nodes = checkpoint(
        find_recurring_nodes(trees, _find_boilerplate_blocks(features, trees))
    )
    templates = checkpoint(
        _collect_nodes_by_key(nodes.where("in_template"), ["host"], "template")
    )
    rare_nodes = checkpoint(_collect_rare_nodes_by_page(occurrences, nodes))
    release_checkpoints(occurrences)

    @arrow_udf("string")
    def main_text_udf(
        htmls: pa.Array, hosts: pa.Array, *node_arrays: pa.Array
    ) -> pa.Array:
        style_cache, texts = {}, []
        for html, host, *node_lists in zip(
            htmls, hosts.to_pylist(), zip(*node_arrays[:2]), zip(*node_arrays[2:])
        ):
            texts.append(
                _build_main_text(
                    PageLayout(html.as_py(), style_cache),
                    host or "",
                    node_lists,
                    priors,
                    threshold,
                )
            )
        return pa.array(texts, pa.string())

    passthrough = struct(*all_columns(pages.drop("html", "text")))
    keyed_pages = repartition_for_python(
        pages.select(passthrough.alias("row"), *_page_key_columns(), "html")
    )
    joined = lookup(
        sparse_join(keyed_pages, rare_nodes, _PAGE_KEY, "left"),
        templates,
        ["host"],
        "left",
    )
    text = main_text_udf(
        sanitize_utf8("html"),
        "host",
        "template.paths",
        "template.importances",
        "rare.paths",
        "rare.importances",
    )
    return joined.select("row.*", text.alias("text"))


def page_main_texts(
    spark: SparkSession, data_dir: str, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Extract the article text from each web page, removing menus, adverts and comments."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), threshold=threshold
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
