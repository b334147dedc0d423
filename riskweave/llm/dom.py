"""Parse HTML pages into trees of block elements and text nodes, and compute features for each node."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# Inline elements, void elements (no end tag), and elements whose content is never rendered as body text.
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark math mi mn mo mrow msub
    msup nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Tag names and attribute tokens that indicate an element's purpose, by category. "furniture" is page boilerplate.
ATTRIBUTE_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "header": "header masthead head",
    "comments": "comment comments commentlist discussion disqus replies reply respond responses reviews thread",
    "furniture": """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form gdpr
        legal login menu modal nav navbar navigation newsletter notice pager pagination popular popup promo rail
        recommended related search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser
        toolbar topbar trending widget""",
}
_KEYWORD_CATEGORIES = {
    word: category
    for category, words in enumerate(ATTRIBUTE_KEYWORDS.values())
    for word in words.split()
}
_ROLE_ATTRIBUTES = ("role", "itemprop", "aria-label")
_TOKEN_BUCKETS = 24
_ATTRIBUTE_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

TEXT_TAG = "#text"


class DomForest:
    """The DOM nodes of several pages in document order. The subtree of node ``i`` ends at ``ends[i]`` (exclusive).

    ``roots`` holds each page's root index. ``texts`` maps each text node to its text, with whitespace collapsed.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, self.texts, self.roots = [], {}, []
        for html in pages:
            self.roots.append(len(nodes))
            _TreeBuilder(nodes, self.texts).read(html)
        tags, *numeric_fields = zip(*nodes, strict=True)
        self.tags = np.array(tags, "U8")
        (
            self.parents,
            self.ends,
            self.n_chars,
            self.n_link_chars,
            self.n_marks,
            *self._markup,
        ) = np.array(numeric_fields)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values)[:-1])

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or its root if there is none."""
        ancestors = np.where(is_marked, np.arange(len(is_marked)), self.parents)
        while (ancestors != (next_ancestors := ancestors[ancestors])).any():
            ancestors = next_ancestors
        return ancestors

    def features(self) -> np.ndarray:
        """Return one feature row per node, covering its type, subtree density, siblings and surrounding markup."""
        nodes = np.arange(len(self.tags))
        parents = self.parents
        roots = np.repeat(self.roots, np.diff([*self.roots, len(nodes)]))
        is_text = self.tags == TEXT_TAG
        is_paragraph = self.tags == "p"
        is_section = self.tags == "section"
        subtree_chars = self.below(self.n_chars)
        n_texts = self.below(is_text)
        page_share = _safe_ratio(subtree_chars, subtree_chars[roots])
        link_density = _safe_ratio(self.below(self.n_link_chars), subtree_chars)
        n_children = np.bincount(parents, minlength=len(nodes))
        paragraph_share = _safe_ratio(
            np.bincount(parents, is_paragraph, len(nodes)), n_children
        )
        packed_strengths, hashed_tokens, tag_class_hashes = self._markup
        _, sibling_group, sibling_group_sizes = np.unique(
            parents << 32 | tag_class_hashes, return_inverse=True, return_counts=True
        )

        # Unpack the match strength of each keyword category in the tag, class and id.
        strengths = (
            packed_strengths >> 2 * np.arange(3 * len(ATTRIBUTE_KEYWORDS))[:, None] & 3
        ).reshape(3, len(ATTRIBUTE_KEYWORDS), -1)
        strengths_by_category = dict(
            zip(ATTRIBUTE_KEYWORDS, strengths.transpose(1, 0, 2), strict=True)
        )
        has_keyword = {
            category: strength.any(axis=0)
            for category, strength in strengths_by_category.items()
        }
        boilerplate_strength = np.maximum(
            strengths_by_category["furniture"], strengths_by_category["comments"]
        ).max(axis=0)

        # A keyword on an element that wraps the title or the main element describes the layout rather than its content.
        is_wrapper = self.below(np.isin(self.tags, ["h1", "main", "body"])) > 0
        is_boilerplate = (boilerplate_strength > 1) | (
            boilerplate_strength > 0
        ) & ~has_keyword["content"] & ~is_section
        in_boilerplate = self.above(is_boilerplate & ~is_wrapper) > 0
        non_link_chars = (self.n_chars - self.n_link_chars) * ~in_boilerplate
        prose_chars = non_link_chars * (
            self.above(np.isin(self.tags, list(_HEADING_TAGS)) | has_keyword["header"])
            == 0
        )
        subtree_prose = self.below(prose_chars)

        # Three heuristics locate the article: content markup, the nearest prose around a title, and most of the prose.
        has_content_markup = (
            has_keyword["content"] & ~in_boilerplate & (subtree_prose > 0)
        )
        has_title = (self.below(non_link_chars * self.above(self.tags == "h1")) > 0) & (
            subtree_prose > 0
        )
        has_most_prose = (2 * subtree_prose > subtree_prose[roots]) & (n_texts > 1)
        regions = (
            has_content_markup,
            has_title & (self.below(has_title) == 1),
            has_most_prose & (self.below(has_most_prose) == 1),
        )
        # Nodes inherit features from two containers: the nearest with a boilerplate keyword, and the nearest with a class or id.
        boilerplate_container = self.nearest((boilerplate_strength > 0) & ~is_wrapper)
        named_container = self.nearest(hashed_tokens > 0)
        has_heading = (
            np.bincount(parents, np.isin(self.tags, list(_HEADING_TAGS)), len(nodes))
            > 0
        )
        own_text_share = _safe_ratio(
            np.bincount(parents, self.n_chars, len(nodes)), subtree_chars
        )
        container_features = (
            *(
                is_section,
                self.tags == "div",
                has_heading,
                paragraph_share,
                own_text_share,
                link_density,
                subtree_chars,
            ),
            *(
                n_texts,
                sibling_group_sizes[sibling_group],
                paragraph_share[parents],
                has_keyword["content"],
                boilerplate_strength,
            ),
        )
        in_article = self.above((self.tags == "article") & ~in_boilerplate) > 0
        columns = [
            *(
                is_text,
                is_paragraph | is_paragraph[parents],
                self.above(self.tags == "h1"),
            ),
            *(
                self.above(np.ones(len(nodes))),
                subtree_chars,
                n_texts,
                _safe_ratio(subtree_chars, self.ends - nodes),
            ),
            *(
                feature[indices]
                for feature in (page_share, link_density)
                for indices in (nodes, parents, parents[parents])
            ),
            *(
                n_children[parents],
                _safe_ratio(subtree_chars, subtree_chars[parents]),
                paragraph_share[parents[parents]],
            ),
            *(
                _safe_ratio(nodes - roots, self.ends[roots] - roots),
                _safe_ratio(subtree_prose, subtree_prose[roots]),
            ),
            *(
                _safe_ratio(self.below(self.n_marks), subtree_chars),
                in_boilerplate,
                in_article,
                subtree_prose[roots] > 0,
            ),
            *(self.above(mask) for mask in has_keyword.values()),
            *(self._relation(region, roots) for region in regions),
            *(
                feature[container]
                for container in (boilerplate_container, named_container)
                for feature in container_features
            ),
            *(
                strength[boilerplate_container]
                for category in ("furniture", "comments")
                for strength in strengths_by_category[category]
            ),
            *(
                hashed_tokens[named_container] >> np.arange(2 * _TOKEN_BUCKETS)[:, None]
                & 1
            ),
        ]
        return np.array(columns, np.float32).T

    def _relation(self, region: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Encode each node as 3 if it is inside a region, 2 if it contains one, 1 if its page has none, and 0 otherwise."""
        n_regions = self.below(region)
        return np.select(
            [self.above(region) > 0, n_regions > 0, n_regions[roots] == 0], [3, 2, 1]
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@lru_cache(maxsize=2**12)
def _markup(
    tag: str, roles: str, classes: str, identifier: str
) -> tuple[int, int, int]:
    """Return an element's packed keyword strengths, a bitmask of its hashed class and id tokens, and a tag/class hash.

    A keyword has strength 3 in a name made up entirely of keywords, such as "share-widget", and 1 in any other, such as
    "market-share".
    """
    packed_strengths = hashed_tokens = 0
    for source, names in enumerate((f"{tag} {roles}", classes, identifier)):
        for name in names.split():
            words = [word.lower() for word in _ATTRIBUTE_TOKEN_PATTERN.findall(name)]
            categories = [
                _KEYWORD_CATEGORIES[word]
                for word in words
                if word in _KEYWORD_CATEGORIES
            ]
            for category in categories:
                packed_strengths |= (3 if len(categories) == len(words) else 1) << 2 * (
                    source * len(ATTRIBUTE_KEYWORDS) + category
                )
            for word in words if source else ():
                hashed_tokens |= (
                    1
                    << (source - 1) * _TOKEN_BUCKETS
                    + zlib.crc32(word.encode()) % _TOKEN_BUCKETS
                )
    return (
        packed_strengths,
        hashed_tokens,
        zlib.crc32(f"{tag} {classes}".encode(errors="replace")),
    )


class _TreeBuilder(HTMLParser):
    """Appends one page's nodes as ``[tag, parent, end, characters, link characters, punctuation marks, *markup]``."""

    def __init__(self, nodes: list[list], texts: dict[int, str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open, self._n_open = [len(nodes)], Counter()
        self._run = []
        self._link_chars = 0
        self._link_depth = 0
        self._hidden_depth, self._hidden_inline = 0, []
        nodes.append(["#page", len(nodes), 0, 0, 0, 0, 0, 0, 0])

    def read(self, html: str) -> None:
        # HTMLParser raises on marked sections and oversized numeric character references. Rewrite them as a comment
        # and the replacement character, which is how browsers treat them.
        html = _OVERSIZED_CHARREF_PATTERN.sub("&#65533", html.replace("<![", "<! ["))
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._end_run()
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if tag == "br":
            self._run.append(" ")
        elif tag in _INLINE_TAGS:
            if tag not in _VOID_TAGS and (is_hidden or tag in self._hidden_inline[-1:]):
                self._hidden_inline.append(tag)
            if tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)
        else:
            if tag not in _NON_TEXT_TAGS:
                self._end_run()
                while (
                    open_tag := self._nodes[self._open[-1]][0]
                ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                    self._pop()
            if tag not in _VOID_TAGS:
                self._push(tag, attributes, bool(is_hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden_inline[-1:]:
            self._hidden_inline.pop()
        if tag == "a":
            self._link_depth = 0
        elif self._n_open[tag]:
            if tag not in _NON_TEXT_TAGS:
                self._end_run()
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hidden_depth and not self._hidden_inline:
            self._run.append(data)
            self._link_chars += len(data) if self._link_depth else 0

    def _push(
        self, tag: str, attributes: dict[str, str | None], is_hidden: bool
    ) -> None:
        relevant_attributes = (
            {}
            if tag in _HEADING_TAGS or tag in ("html", "head", "body")
            else attributes
        )
        roles = (
            " ".join(
                (relevant_attributes.get(name) or "").replace(" ", "-")
                for name in _ROLE_ATTRIBUTES
            )
            if relevant_attributes
            else ""
        )
        class_and_id = (
            relevant_attributes.get("class") or "",
            relevant_attributes.get("id") or "",
        )
        markup = _markup("" if tag in ("head", "body") else tag, roles, *class_and_id)
        self._nodes.append([tag, self._open[-1], 0, 0, 0, 0, *markup])
        self._open.append(len(self._nodes) - 1)
        self._n_open[tag] += 1
        if is_hidden and not self._hidden_depth:
            self._hidden_depth = len(self._open)

    def _pop(self) -> str:
        if self._hidden_depth == len(self._open):
            self._hidden_depth = 0
        if self._link_depth == len(self._open):
            self._link_depth = 0
        node = self._nodes[self._open.pop()]
        node[2] = len(self._nodes)
        self._n_open[node[0]] -= 1
        return node[0]

    def _end_run(self) -> None:
        if self._hidden_depth:
            return
        text = b" ".join("".join(self._run).encode().split()).decode()
        if text.strip():
            self._texts[len(self._nodes)] = text
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                text.count(".") + text.count(","),
            )
            self._nodes.append(
                [TEXT_TAG, self._open[-1], len(self._nodes) + 1, *counts, 0, 0, 0]
            )
        self._run, self._link_chars, self._hidden_inline = [], 0, []
