"""Parse HTML pages into trees of block elements, whose leaves are the blocks of visible text.

Inline elements are merged into the surrounding text. Like a browser, the parser tolerates malformed HTML: end tags
may be missing or unmatched, and a page may be truncated in the middle of a tag.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# Block elements, grouped by kind of content. Custom elements (tags with a hyphen) also count as "box".
TAGS_BY_KIND = {
    "box": "div section center details summary address hgroup fieldset table thead tbody tfoot tr",
    "article": "article main",
    "margin": "nav aside footer menu dialog",
    "header": "header",
    "form": "form",
    "control": "button label select option legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl",
    "item": "li dt dd",
    "cell": "td th caption",
    "inset": "blockquote pre figure figcaption",
}
# Common keywords in class, id and role attributes, grouped by the type of content they suggest.
HINT_KEYWORDS = {
    "content": "article articlebody artikel body contenido content contenu entry inhalt main post prose story text",
    "comments": (
        "comentario comentarios comment commentaire commentaires commentlist comments discussion disqus kommentar "
        "kommentare replies reply respond responses reviews"
    ),
    "advert": (
        "ad ads adsbygoogle advert advertisement advertising adverts anzeige banner promo promoted publicidad "
        "publicite sponsor sponsored werbung"
    ),
    "notice": "alert consent cookie cookies disclaimer gdpr modal newsletter notice overlay popup signup subscribe",
    "furniture": (
        "breadcrumb breadcrumbs complementary contentinfo copyright foot footer masthead menu nav navbar navigation "
        "pager pagination rail recommended related search share sharing side sidebar social tags toolbar widget"
    ),
    "credit": "author byline date dateline meta",
    "top": "brand head header logo top topbar",
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_HINT_BIT_BY_KEYWORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr", "caption"},
    **dict.fromkeys(TAGS_BY_KIND["control"].split(), {"option"}),
    **dict.fromkeys([*_HEADING_TAGS, "p"], {"p", *_HEADING_TAGS}),
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | svg\b[^>]*/>
           | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-ads, text-center and comments-open describe style or state, not the type of content.
_MODIFIER_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:has|is|no|with|text|tag|category|justify|align)-[\w-]*|[\w-]*-(?:open|closed|enabled)\b)"
)
_TITLE_PATTERN = re.compile(r"<title(?:\s[^<>]*)?>([^<]*)", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """The DOM nodes of a batch of pages, stored page by page in pre-order.

    Attributes have one value per node. ``parent`` is the node itself for a page's root, ``stop`` is the exclusive end
    of its subtree, and ``look`` is an id shared by the nodes of a page with the same tag and class. Leaves inherit
    their parent's ``kind``, and only leaves have ``text`` and counts of ``linked`` characters and ``inline`` tags.
    The exception is ``titles``, which maps each page's root index to its ``<title>``.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.text: list[str] = []
        self.titles: dict[int, str] = {}
        self._nodes: list[list[int]] = []
        self._attributes: dict[str, tuple[int, str, bool]] = {"": (0, "", False)}
        for html in pages:
            self._read(html or "")
        columns = np.array(self._nodes, np.int64).reshape(-1, 8).T.copy()
        (
            self.stop,
            self.parent,
            self.depth,
            self.kind,
            self.hints,
            self.look,
            self.linked,
            self.inline,
        ) = columns

    def __len__(self) -> int:
        return len(self.text)

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(self)), self.parent)
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors

    def _read(self, html: str) -> None:
        nodes, texts = self._nodes, self.text
        tag_stack, node_stack, open_counts, style_ids = (
            [""],
            [len(nodes)],
            Counter(),
            {},
        )
        nodes.append([0, node_stack[0], 0, 0, 0, 0, 0, 0])
        texts.append("")
        self.titles[node_stack[0]] = (
            " ".join(_unescape_html(title_match[1]).split())
            if (title_match := _TITLE_PATTERN.search(html))
            else ""
        )
        tokens = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        text_buffer, link_chars, inline_hints, in_link, hidden_tag, hidden_depth = (
            [_unescape_html(tokens[0])],
            0,
            0,
            False,
            "",
            0,
        )

        def flush_text() -> None:
            nonlocal link_chars, inline_hints
            if text := " ".join("".join(text_buffer).split()):
                leaf_fields = [
                    nodes[node_stack[-1]][3],
                    inline_hints,
                    0,
                    min(link_chars, len(text)),
                    len(text_buffer) - 1,
                ]
                nodes.append(
                    [len(nodes) + 1, node_stack[-1], len(node_stack), *leaf_fields]
                )
                texts.append(text)
            text_buffer.clear()
            link_chars = inline_hints = 0

        def close_element() -> str:
            nodes[node_stack.pop()][0] = len(nodes)
            open_counts[tag_stack[-1]] -= 1
            return tag_stack.pop()

        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5], strict=True
        ):
            tag = tag.lower() if tag else ""
            is_block = tag in _KIND_BY_TAG or "-" in tag and tag_stack[-1] != "p"
            if is_block and not closing:
                flush_text()
                while tag_stack[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    close_element()
                    in_link = False
                hints, classes, is_hidden = self._described(attributes)
                hidden_tag, hidden_depth = "", (
                    hidden_depth if hidden_depth < len(node_stack) else 0
                )
                hidden_depth = hidden_depth or is_hidden * len(node_stack)
                style_id = style_ids.setdefault((tag, classes), len(style_ids) + 1)
                nodes.append(
                    [
                        0,
                        node_stack[-1],
                        len(node_stack),
                        _KIND_BY_TAG.get(tag, 0),
                        hints,
                        style_id,
                        0,
                        0,
                    ]
                )
                texts.append("")
                tag_stack.append(tag)
                node_stack.append(len(nodes) - 1)
                open_counts[tag] += 1
            elif is_block and (open_counts[tag] or tag == "p"):
                flush_text()
                while open_counts[tag] and close_element() != tag:
                    pass
                in_link, hidden_tag, hidden_depth = (
                    False,
                    "",
                    hidden_depth if hidden_depth < len(node_stack) else 0,
                )
            elif tag in ("br", "hr"):
                flush_text()
            elif closing:
                in_link, hidden_tag = in_link and tag != "a", (
                    "" if tag == hidden_tag else hidden_tag
                )
            elif tag == "a":
                in_link = "href" in attributes.lower()
            elif attributes and tag not in _VOID_TAGS and tag not in ("html", "body"):
                hints, _, is_hidden = self._described(attributes)
                hidden_tag = hidden_tag or tag * is_hidden
                inline_hints |= (
                    0 if any(map(str.strip, reversed(text_buffer))) else hints
                )
            if text and not hidden_tag and not hidden_depth:
                text_buffer.append(_unescape_html(text) if "&" in text else text)
                link_chars += in_link * len(text)
        flush_text()
        while node_stack:
            close_element()

    def _described(self, attributes: str) -> tuple[int, str, bool]:
        """Parse a tag's attributes into its hint bitmask, classes and hidden flag. Results are cached."""
        if attributes not in self._attributes:
            values = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            hint_text = " ".join(
                values.get(name, "")
                for name in ("class", "id", "role", "itemprop", "aria-label")
            )
            hints = sum(
                {
                    _HINT_BIT_BY_KEYWORD.get(word.lower(), 0)
                    for word in _NAME_TOKEN_PATTERN.findall(
                        _MODIFIER_PATTERN.sub("", hint_text)
                    )
                }
            )
            is_hidden = "hidden" in values or bool(
                _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
            )
            self._attributes[attributes] = hints, values.get("class", ""), is_hidden
        return self._attributes[attributes]


def _unescape_html(text: str) -> str:
    """Decode HTML character references, leaving any that exceed Python's integer digit limit unchanged."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub(r"&(?=#\d{99})", "&amp;", text))
