"""Per-node DOM features for separating main text from boilerplate."""

import re

import numpy as np

from tillhouse.llm.dom import HINT_KEYWORDS, TAGS_BY_KIND, DomForest

# Common phrases that label boilerplate, by category.
PHRASES = {
    "legal": "©, copyright, all rights reserved, privacy, cookies, datenschutz, droits réservés, derechos reservados",
    "promotion": "advertisement, sponsor, read more, read also, see also, related, anzeige, publicité, publicidad",
    "discussion": "comment, reply, replies, responses, days ago, hours ago, says:, wrote:, kommentar, comentario",
}
# In a block longer than this, a matching phrase is part of a sentence rather than a label.
_MAX_LABEL_CHARS = 160
_LABEL_PATTERNS = [
    re.compile(phrases.replace(", ", "|")) for phrases in PHRASES.values()
]


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``. Each page's values are independent of other pages.

    *Boilerplate* is anything the markup identifies as not being main text, and *prose* is unlinked text outside
    boilerplate. The *core* of a page is the node whose own paragraphs contain the most prose. The *story* node is the
    lowest common ancestor of the headline and the *lead* (the first paragraph after it), which helps to locate a
    short article above a long comment section.
    """
    nodes = np.arange(len(forest))
    parent = forest.parent
    root = np.maximum.accumulate(np.where(forest.depth == 0, nodes, 0))
    own_chars = np.array([len(text) for text in forest.text], np.int64)
    is_leaf = own_chars > 0
    n_chars = forest.subtree_sum(own_chars)
    n_blocks = forest.subtree_sum(is_leaf)
    element = np.where(is_leaf, parent, nodes)
    masks = {name: forest.kind == kind for kind, name in enumerate(TAGS_BY_KIND)}
    masks |= {
        name: forest.hints >> bit & 1 > 0 for bit, name in enumerate(HINT_KEYWORDS)
    }
    features = [
        is_leaf,
        forest.depth,
        *(mask | mask[element] for mask in masks.values()),
    ]

    n_sentences = forest.subtree_sum(
        [text.endswith((".", "!", "?", "。")) for text in forest.text]
    )
    link_density = _safe_ratio(forest.subtree_sum(forest.linked), n_chars)
    n_tags = forest.subtree_sum(forest.inline + 1)
    features += [
        n_chars,
        n_blocks,
        link_density,
        _safe_ratio(n_chars, n_tags),
        _safe_ratio(n_chars, n_blocks),
        _safe_ratio(n_sentences, n_blocks),
    ]

    n_headlines = forest.subtree_sum(
        masks["headline"] & is_leaf & (forest.linked < own_chars)
    )
    n_articles = forest.subtree_sum(masks["article"] & ~is_leaf)
    is_content = (masks["article"] | masks["content"]) & ~is_leaf
    # A form or a misleading class may wrap most of a page. Detect this from the headline or content it contains.
    has_content = (n_headlines > 0) | (masks["form"] | masks["furniture"]) & (
        forest.subtree_sum(is_content) > 0
    )
    is_wrapper = (
        has_content & (2 * n_chars > n_chars[root])
        | (n_headlines > 0) & (n_articles > 0)
        | (n_chars == n_chars[root])
    )
    boilerplate_kinds = (
        "margin",
        "form",
        "control",
        "comments",
        "advert",
        "notice",
        "furniture",
        "credit",
    )
    is_boilerplate = (
        np.logical_or.reduce([masks[name] for name in boilerplate_kinds])
        & ~is_wrapper
        & ~(is_leaf & (forest.hints == 0))
    )
    nearest_boilerplate = forest.nearest(is_boilerplate)
    nearest_content = forest.nearest(is_content)
    in_boilerplate = is_boilerplate[nearest_boilerplate]
    features += [
        n_headlines > 0,
        n_articles > 0,
        n_articles[root] > 0,
        in_boilerplate,
        is_content[nearest_content],
    ]
    features += [
        _safe_ratio(n_chars[ancestor], n_chars[root])
        for ancestor in (nodes, nearest_boilerplate, nearest_content)
    ]
    features += [
        masks[name][forest.nearest(masks[name])]
        for name in ("article", "header", "list", "inset", "cell")
    ]

    own_prose_chars = (own_chars - forest.linked) * ~in_boilerplate
    prose_chars = forest.subtree_sum(own_prose_chars)
    in_paragraph = (
        masks["paragraph"]
        | masks["heading"]
        | masks["headline"]
        | (n_blocks[parent] == 1)
    )
    core_scores = np.bincount(
        np.where(in_paragraph, parent[parent], parent), own_prose_chars, len(forest)
    )
    core_scores *= 1 + 2 * (n_headlines > 0) + 2 * is_content
    core = np.lexsort((-core_scores, root))[root]
    in_core = (core <= nodes) & (nodes < forest.stop[core])
    contains_core = (nodes <= core) & (core < forest.stop)
    common_ancestor = forest.nearest(contains_core)
    headlines_seen = np.cumsum(masks["headline"] & ~is_leaf & ~in_boilerplate)
    features += [
        _safe_ratio(prose_chars, n_chars),
        _safe_ratio(prose_chars, prose_chars[root]),
        in_core,
        contains_core,
        nodes < core,
    ]
    features += [
        forest.depth[core] - forest.depth[common_ancestor],
        forest.depth - forest.depth[common_ancestor],
    ]
    nearest_core_peer = forest.nearest(
        (forest.look == forest.look[core]) & (parent == parent[core])
    )
    features += [
        forest.depth[nearest_core_peer] > 0,
        n_headlines[common_ancestor] > n_headlines[core],
        n_headlines[core] > 0,
    ]
    for prefix_sums in (
        np.cumsum(forest.linked),
        np.cumsum(own_chars * in_boilerplate),
    ):
        features.append(np.abs(prefix_sums[core] - prefix_sums))
    headline_section = forest.nearest((n_headlines > 0) & (n_blocks > 2))
    features += [
        link_density[headline_section],
        _safe_ratio(n_chars[headline_section], n_chars[root]),
        contains_core[headline_section],
    ]
    features += [
        headlines_seen - headlines_seen[root],
        headlines_seen[forest.stop[root] - 1] - headlines_seen,
        is_content[common_ancestor],
        link_density[common_ancestor],
    ]

    _, sibling_group, group_sizes = np.unique(
        parent * len(forest) + forest.look, return_inverse=True, return_counts=True
    )
    n_siblings = np.bincount(parent, forest.depth > 0)[parent]
    char_offset = np.cumsum(own_chars) - own_chars
    container = forest.nearest(
        masks["box"] & ~is_leaf | masks["article"] & ~is_leaf | masks["list"] & ~is_leaf
    )
    is_repeated = (
        (group_sizes[sibling_group] > 1) & (n_blocks > 1) & ~masks["paragraph"]
    )
    for ancestor in (element, container):
        relative_offset = _safe_ratio(
            char_offset[ancestor] - char_offset[parent[ancestor]],
            n_chars[parent[ancestor]],
        )
        features += [
            n_siblings[ancestor],
            group_sizes[sibling_group][ancestor],
            _safe_ratio(n_chars[ancestor], n_chars[parent[ancestor]]),
            relative_offset,
        ]
    features += [
        is_repeated[forest.nearest(is_repeated)],
        link_density[container],
        _safe_ratio(prose_chars[container], prose_chars[root]),
        n_blocks[container],
    ]

    is_heading = is_leaf & ~in_boilerplate & (masks["headline"] | masks["heading"])
    title_overlap = _compute_title_overlap(forest, root, is_heading)
    heading_scores = (
        4 * title_overlap
        + 1.5 * masks["headline"]
        + is_content[nearest_content]
        - link_density
    )
    headline, lead = _find_headline_and_lead(
        forest,
        root,
        np.where(is_heading, heading_scores, -np.inf),
        own_prose_chars * ~is_heading,
    )
    story = forest.nearest((nodes <= headline) & (headline < forest.stop))[lead]
    features += [
        title_overlap,
        title_overlap[headline],
        is_heading[headline],
        forest.stop <= headline,
        forest.stop <= lead,
    ]
    features += [
        (story <= nodes) & (nodes < forest.stop[story]),
        _safe_ratio(n_chars[story], n_chars[root]),
        in_core[lead],
    ]
    features += [
        (nodes <= target) & (target < forest.stop) for target in (headline, lead)
    ]
    features += [
        forest.look[ancestor] == forest.look[ancestor[lead]]
        for ancestor in (element, container)
    ]
    features += [
        container == container[lead],
        forest.depth - forest.depth[lead],
        link_density[story],
        link_density[element],
    ]
    features += [
        _cumsum_from(is_heading, lead),
        _cumsum_from(own_chars * in_boilerplate, lead),
        _cumsum_from(is_leaf & (link_density > 0.9), lead),
    ]
    for name in ("form", "control"):
        n_matches = forest.subtree_sum(masks[name])
        features += [
            _safe_ratio(n_matches, n_blocks),
            _safe_ratio(n_matches[container], n_blocks[container]),
        ]

    short_texts = [
        text.lower() if len(text) <= _MAX_LABEL_CHARS else "" for text in forest.text
    ]
    for pattern in _LABEL_PATTERNS:
        has_label = np.array(
            [bool(text and pattern.search(text)) for text in short_texts], bool
        )
        label_density = _safe_ratio(forest.subtree_sum(has_label), n_blocks)
        features += [
            label_density,
            label_density[container],
            label_density[parent[container]],
            _cumsum_from(has_label, lead),
        ]
    return np.array(features, np.float32)


def _compute_title_overlap(
    forest: DomForest, root: np.ndarray, is_heading: np.ndarray
) -> np.ndarray:
    """Return the fraction of the page title that each heading covers, or 0 if under a third or not a heading."""
    overlap = np.zeros(len(forest))
    for node in np.flatnonzero(is_heading):
        text = forest.text[node]
        title = forest.titles[root[node]]
        if 3 * len(text) >= len(title) and text in title:
            overlap[node] = len(text) / len(title)
    return overlap


def _find_headline_and_lead(
    forest: DomForest,
    root: np.ndarray,
    heading_scores: np.ndarray,
    prose_chars: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each node, its page's most likely headline and the first paragraph after that headline.

    Headings are ranked by ``heading_scores`` and by the amount of prose immediately after them. The headline falls
    back to the page root if there is no heading, and the lead falls back to the headline if no paragraph follows.
    """
    nodes = np.arange(len(forest))
    page_end = forest.stop[root]
    prefix_sums = np.cumsum(prose_chars)
    following_chars = prefix_sums[np.minimum(nodes + 8, page_end - 1)] - prefix_sums
    headline = np.lexsort(
        (-heading_scores - np.minimum(following_chars / 100, 2), root)
    )[root]
    paragraphs = np.append(np.flatnonzero(prose_chars >= 30), len(forest))
    lead = paragraphs[np.searchsorted(paragraphs, headline)]
    return headline, np.where(lead < page_end, lead, headline)


def _cumsum_from(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return each node's cumulative sum of ``values`` relative to its ``start``; negative for nodes before it."""
    prefix_sums = np.cumsum(values)
    return prefix_sums - prefix_sums[start]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
