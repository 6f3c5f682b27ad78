"""Parse web pages into trees of block elements with text-block leaves, and extract node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np

from quartercast.llm.arrays import sizes_to_offsets

# Block elements end a text block, void elements have no end tag, and ignored elements hold no
# readable text. All other elements are treated as inline, as in a browser.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """annotation annotation-xml audio button canvas datalist iframe noscript object script select
    style svg template textarea title video""".split()
)
_FORM_CONTROL_TAGS = frozenset(["button", "input", "select", "textarea"])
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Attributes that describe an element's purpose, and the HTML tag equivalent to each ARIA role.
_NAMING_ATTRIBUTES = "class", "id", "role", "itemprop", "aria-label"
_ARIA_TAGS = {
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "main": "main",
    "navigation": "nav",
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags grouped by layout role. Role 0 is a text block and role 1 is any unlisted element.
_ROLE_TAGS = [
    "p pre blockquote",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "figure figcaption",
    "section",
    "article",
    "main",
    "header",
    "form",
    "nav aside footer menu dialog",
]
_ROLES = {tag: role for role, tags in enumerate(_ROLE_TAGS, 2) for tag in tags.split()}
_TEXT = 0
_OTHER = 1
_N_ROLES = len(_ROLE_TAGS) + 2

# Keywords in a class, id or role that indicate main content or boilerplate, respectively.
_CONTENT_NAMES = re.compile(
    r"\b(article|body|content|entry|main|post|prose|story|text)"
)
_BOILERPLATE_NAMES = re.compile(
    r"\b(ads?|adv|alert|foot|side|tags|top)\b|\b(advert|adsby|banner|breadcrumb|comment(?!ary)"
    r"|complementary|consent|contentinfo|cookie|copyright|dialog|discussion|disqus|feedback|footer"
    r"|gdpr|legal|login|masthead|menu|modal|nav|newsletter|notice|pagination|popup|promo|rail"
    r"|recommend|related|repl(y|ies)|respon(d|ses?\b)|search|shar(e|ing)|sidebar|signup|social"
    r"|sponsor|subscri|teaser|toolbar|topbar|widget)"
)
# Modifier names such as "has-sidebar" or "category-legal" describe an element's contents or topic
# rather than its purpose.
_MODIFIER = re.compile(r"\b(has|no|with|without) .*|^(category|tag|topic) .*")
# Words that accompany boilerplate keywords in layout names. Next to any other word, as in
# "social-impact", a keyword more likely names a topic, as do common academic section titles.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons card container content form global inner item
    items left links list main media page panel posts primary reader right secondary section site
    slot stories thread title unit user wrap wrapper""".split()
)
_SECTION_TITLES = frozenset("consent discussion legal recommendations search".split())
# Wording that is typical of notices, adverts and comment threads.
_BOILERPLATE_WORDING = re.compile(
    r"©|\b(rights reserved|cookies?|privacy|subscribe|newsletter|advertisement|sponsored|sign up"
    r"|log in|reply|comments?|says:|wrote:|share this|read more)"
)
# Boilerplate wording is encoded as cue 2 in blocks up to this many characters, and 3 in longer ones.
_NOTICE_LENGTH = 300
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on character references with thousands of digits. Code points need at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


def _normalize_name(name: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])|[\W\d_]+", " ", name).lower()


@lru_cache(4096)
def _naming(names: str) -> int:
    """Return a bitmask for an element's names: bit 0 indicates content and bit 1 boilerplate."""
    words = " ".join(_MODIFIER.sub("", _normalize_name(name)) for name in names.split())
    return bool(_CONTENT_NAMES.search(words)) + 2 * bool(
        _BOILERPLATE_NAMES.search(words)
    )


@lru_cache(4096)
def _is_topic_name(name: str) -> bool:
    """Return whether a name uses a boilerplate keyword only as part of a topic phrase."""
    matches = [
        bool(_BOILERPLATE_NAMES.search(w))
        for w in set(_normalize_name(name).split()) - _LAYOUT_WORDS
    ]
    return any(matches) and not all(matches)


def _extract_structural_names(tag: str, attributes: dict[str, str]) -> str:
    """Return the names that describe an element's purpose, excluding topic names.

    Heading and section ids are often derived from titles, and article classes from topics.
    """
    names = {
        name: attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
    }
    if element_id := names.get("id"):
        is_title_id = tag == "section" and (
            element_id.lower() in _SECTION_TITLES or _is_topic_name(element_id)
        )
        if tag in _HEADING_TAGS or is_title_id:
            del names["id"]
    joined_names = " ".join([*names.values(), tag] if "-" in tag else names.values())
    if tag in ("article", "main"):
        return " ".join(
            name for name in joined_names.split() if not _is_topic_name(name)
        )
    return joined_names


class Page(HTMLParser):
    """A page parsed into nodes in document order. Tolerates missing or unmatched end tags."""

    def __init__(self, markup: str) -> None:
        super().__init__()
        # Per node: parent, depth, role, name flags, text length, link text length, form control count.
        self.nodes = [[0, 0, _OTHER, 0, 0, 0, 0]]
        self.blocks: dict[int, str] = {}
        self.title = ""
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = self._link_depth = 0
        self._unseen: list[str] = []
        # HTMLParser raises on unknown marked sections; browsers skip them.
        self.feed(_OVERLONG_REFERENCE.sub("\ufffd", markup.replace("<![", "<!-[")))
        self.close()
        self._end_block()

    def _add(
        self, role: int, name_flags: int = 0, text_length: int = 0, link_length: int = 0
    ) -> int:
        self.nodes.append(
            [
                self._open[-1][1],
                len(self._open),
                role,
                name_flags,
                text_length,
                link_length,
                0,
            ]
        )
        return len(self.nodes) - 1

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            boilerplate_match = _BOILERPLATE_WORDING.search(text.lower())
            cue = 2 + (len(text) > _NOTICE_LENGTH) if boilerplate_match else 0
            node = self._add(_TEXT, cue, len(text), min(self._linked, len(text)))
            self.blocks[node] = text
        self._pending, self._linked = [], 0

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            if tag == self._unseen[-1] and (tag == "p" or tag in _IMPLIED_END_TAGS):
                self._unseen.pop()
            if self._unseen:
                self._unseen += [] if tag in _VOID_TAGS else [tag]
                return
        attributes = {name: value or "" for name, value in attrs}
        self.nodes[self._open[-1][1]][-1] += tag in _FORM_CONTROL_TAGS
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        name_flags = _naming(_extract_structural_names(tag, attributes))
        if tag in _DOCUMENT_TAGS:
            self._end_block()
        elif (tag in _IGNORED_TAGS or is_hidden) and tag not in _VOID_TAGS:
            self._unseen = [tag]
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        elif tag in _BLOCK_TAGS or self._stands_apart(tag, name_flags):
            self._end_block()
            if tag not in _VOID_TAGS:
                role = _ROLES.get(_ARIA_TAGS.get(attributes.get("role"), tag), _OTHER)
                self._open_block(tag, role, name_flags)

    def _stands_apart(self, tag: str, name_flags: int) -> bool:
        """Return whether an inline element acts as a block, e.g. an advert outside running text."""
        if self._open_tags[tag]:
            return True
        has_name_cue = name_flags == 2 or (name_flags > 0 and "-" in tag)
        is_block = has_name_cue and self._open[-1][0] not in ("p", "pre", "h1")
        return is_block and not any(map(str.strip, self._pending))

    def _open_block(self, tag: str, role: int, name_flags: int) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_innermost()
        node = self._add(role, name_flags)
        self._open.append(("h1" if tag in _HEADING_TAGS else tag, node))
        self._open_tags[self._open[-1][0]] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif self._open_tags[tag := "h1" if tag in _HEADING_TAGS else tag]:
            self._unseen = []
            self._end_block()
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pending.append(data)
            self._linked += len(data.strip()) if self._link_depth else 0
        elif self._unseen == ["title"]:
            self.title += " ".join(data.split())


class Forest:
    """The nodes of multiple pages stored in flat arrays. Each root is its own parent."""

    def __init__(self, html_docs: Sequence[str]) -> None:
        pages = [Page(markup) for markup in html_docs]
        self.bounds = sizes_to_offsets([len(page.nodes) for page in pages])
        self.page = np.repeat(np.arange(len(pages)), np.diff(self.bounds))
        nodes = np.array(
            [node for page in pages for node in page.nodes], np.int64
        ).reshape(-1, 7)
        parent, self._depth, self._role, self._naming, *self._amounts = nodes.T
        self.parent = parent + self.bounds[self.page]
        self.is_text = self._role == _TEXT
        self.texts = [text for page in pages for text in page.blocks.values()]
        self._in_title = np.zeros(len(nodes), bool)
        self._in_title[self.is_text] = [
            text in page.title for page in pages for text in page.blocks.values()
        ]

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Indices of the non-root nodes, grouped by depth."""
        order = np.argsort(self._depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self._depth[order])) + 1)[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def _within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the flagged nodes and all their descendants."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node of each page, if its score is positive."""
        best_nodes = np.lexsort([-scores, self.page])[self.bounds[:-1]]
        return np.isin(np.arange(len(scores)), best_nodes) & (scores > 0)

    def _relation(self, is_landmark: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to its page's landmark node.

        The codes are: no landmark (0), the landmark itself (1), child (2), deeper descendant (3),
        ancestor (4), preceding (5) and following (6).
        """
        landmark_idx = np.full(len(self.bounds), -1)
        landmark_idx[self.page[is_landmark]] = np.flatnonzero(is_landmark)
        landmark_idx = landmark_idx[self.page]
        cases = [
            landmark_idx < 0,
            is_landmark,
            is_landmark[self.parent],
            self._within(is_landmark),
        ]
        cases += [
            self.subtree_sums(is_landmark) > 0,
            np.arange(len(landmark_idx)) < landmark_idx,
        ]
        return np.select(cases, range(len(cases)), len(cases))

    @cached_property
    def _first_block(self) -> np.ndarray:
        """Index of the first text block at or after each node."""
        text_nodes = np.append(np.flatnonzero(self.is_text), 0)
        return text_nodes[np.cumsum(self.is_text) - self.is_text]

    def _follows(self, mask: np.ndarray) -> np.ndarray:
        """Flag nodes whose first text block directly follows a flagged block on the same page."""
        follows = np.zeros(len(mask), bool)
        first_block = self._first_block
        follows[self.is_text] = np.roll(mask[self.is_text], 1)
        return follows[first_block] & (
            first_block != first_block[self.bounds[self.page[first_block]]]
        )

    def _regions(
        self,
        name_flags: np.ndarray,
        is_boilerplate: np.ndarray,
        is_comment: np.ndarray,
        prose_length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's region and its page's highest-priority content region with prose.

        The regions are: boilerplate (0), inside <article> (1), inside <main> (2), inside an element
        with a content name (3) and none (4). Comment-like <article> elements are ignored.
        """
        is_article = self._role == _ROLES["article"]
        root = self.bounds[self.page]
        in_article_list = (
            np.bincount(self.parent, is_article, len(root))[self.parent] > 1
        )
        region_masks = (
            is_article & ~in_article_list & ~is_comment,
            self._role == _ROLES["main"],
            name_flags == 1,
        )
        region = np.select(
            [is_boilerplate, *map(self._within, region_masks)], range(4), 4
        )
        has_prose = [
            self.subtree_sums(prose_length * (region == code))[root] > 0
            for code in (1, 2, 3)
        ]
        return region, np.select(has_prose, [1, 2, 3], 4)

    def _records(self) -> np.ndarray:
        """Flag comment-like elements: a short label followed by a few text blocks."""
        first_block = self._first_block
        is_label = (self._amounts[0][first_block] < 30) & (
            self._role[self.parent[first_block]] != _ROLES["p"]
        )
        is_label &= self._depth[first_block] <= self._depth + 2
        return is_label & np.isin(self.subtree_sums(self.is_text), [2, 3, 4])

    def _frames(self, text_length: np.ndarray) -> np.ndarray:
        """Flag page-level wrapper elements, regardless of their names.

        A page wrapper contains all of the text, or most of it plus a <main> or an <article> with an <h1>.
        """
        page_length = text_length[self.bounds[self.page]]
        has_h1 = self.subtree_sums(self._role == _ROLES["h1"]) > 0
        is_main = (self._role == _ROLES["main"]) | (
            (self._role == _ROLES["article"]) & has_h1
        )
        wraps_main = (self.subtree_sums(is_main) > is_main) & (
            2 * text_length > page_length
        )
        return ((text_length == page_length) | wraps_main) & (
            self.subtree_sums(self.is_text) > 1
        )

    def _misnamed(self) -> np.ndarray:
        """Flag elements with boilerplate names that contain the headline and most of the text.

        Each block is assigned to its nearest boilerplate ancestor, or else to the page root. Such
        an element and its ancestors are treated as false positives if it is assigned more text than
        the root and a headline that scores at least as high.
        """
        role = self._role
        nodes = np.arange(len(self.parent))
        root = self.bounds[self.page]
        is_navigation = (role == _ROLES["nav"]) | (
            (role == _ROLES["header"]) & (self._naming == 2)
        )
        has_boilerplate_name = (self._naming == 2) & ~self.is_text
        owner = np.where(has_boilerplate_name | is_navigation, nodes, root)
        for level in self.levels:
            owner[level] = np.maximum(owner[level], owner[self.parent[level]])
        text_length, link_length, _ = self._amounts
        owned_length = np.bincount(owner, text_length - link_length, len(nodes))
        parent_role = np.where(self.is_text, role[self.parent], _OTHER)
        is_h1 = parent_role == _ROLES["h1"]
        is_subheading = parent_role == _ROLES["h2"]
        headline_score = np.zeros(len(nodes))
        np.maximum.at(
            headline_score,
            owner,
            is_h1 + 1.5 * ((is_h1 | is_subheading) & self._in_title),
        )
        has_headline = (headline_score > 0) & (headline_score >= headline_score[root])
        is_article = (
            has_boilerplate_name
            & has_headline
            & (owned_length > owned_length[root])
            & ~self._within(is_navigation)
        )
        return (
            self.subtree_sums(self._best(owned_length * is_article)) > 0
        ) & has_boilerplate_name

    def features(self) -> tuple[np.ndarray, int]:
        """Return each node's feature index per feature template, and the total feature count.

        Apart from a few English keywords, the features are structural and language-independent.
        """
        parent = self.parent
        is_text = self.is_text
        root = self.bounds[self.page]
        text_length, link_length, n_controls = map(self.subtree_sums, self._amounts)
        non_link_length = text_length - link_length
        is_page_wrapper = self._frames(text_length)
        name_flags = np.where(is_page_wrapper | self._misnamed(), 0, self._naming)
        role = np.where(
            is_page_wrapper & (self._role == _ROLES["form"]), _OTHER, self._role
        )
        is_heading = np.isin(role[parent], [_ROLES["h1"], _ROLES["h2"]])
        is_boilerplate = self._within(
            ((name_flags == 2) & ~is_text) | (role == _ROLES["nav"])
        )
        prose_length = np.where(is_text & ~is_heading, non_link_length, 0)
        block_count_bin = np.digitize(self.subtree_sums(is_text), [2, 3, 5])
        is_wrapper = (role == _OTHER) & (name_flags == 0) & (block_count_bin == 0)

        # Find three landmark nodes: the headline, the lead (its nearest ancestor that also contains
        # prose) and the core (the element with the most prose in its own paragraphs).
        headline_score = (
            1
            + (role[parent] == _ROLES["h1"])
            + self._in_title
            + 2 * ~is_boilerplate
            + non_link_length / 1e3
        )
        is_headline = self._best(headline_score * (is_text & is_heading))
        has_headline = self.subtree_sums(is_headline) > 0
        content_length = self.subtree_sums(prose_length * ~is_boilerplate)
        lead_relation = self._relation(
            self._best((self._depth + 1) * (has_headline & (content_length > 0)))
        )
        is_comment = self._records() & ~has_headline
        region, best_region = self._regions(
            name_flags, is_boilerplate, is_comment, prose_length
        )
        is_only_child = np.bincount(parent, minlength=len(parent))[parent] == 1
        container = np.where(
            is_only_child | (role[parent] == _ROLES["p"]), parent[parent], parent
        )
        container = np.where(
            is_wrapper[container] & ~is_page_wrapper[parent[container]],
            parent[container],
            container,
        )
        weights = prose_length * np.select(
            [is_boilerplate, region != best_region], [0.01, 0.1], 1
        )
        is_core = self._best(np.bincount(container, weights, len(parent)))
        core_relation = self._relation(is_core)
        sibling_key = parent * _N_ROLES + role
        is_core_sibling = np.isin(sibling_key, sibling_key[is_core]) & ~is_core

        text_share_bin = np.digitize(
            non_link_length / np.maximum(non_link_length[root], 1),
            [0.05, 0.2, 0.5, 0.8],
        )
        link_density_bin = np.digitize(
            link_length / np.maximum(text_length, 1), [0.01, 0.3, 0.6, 0.9]
        )
        length_bin = np.digitize(text_length, [1, 20, 60, 200, 600])
        n_comments = np.minimum(
            np.bincount(parent[is_comment], minlength=len(parent)), 2
        )
        has_boilerplate = (
            self.subtree_sums(is_boilerplate | (link_density_bin == 4)) > 0
        )
        # A non-paragraph element among paragraphs is more likely an embed than body text.
        has_paragraph_sibling = np.isin(parent, parent[role == _ROLES["p"]])
        # Paragraphs appear as siblings with the same structure, whichever tag they use.
        nesting = np.clip(self._depth[self._first_block] - self._depth, 0, 2)
        structure = np.where(block_count_bin == 0, nesting, 3)
        _, group_ids, group_sizes = np.unique(
            sibling_key * 4 + structure, return_inverse=True, return_counts=True
        )
        n_similar_siblings = np.minimum(group_sizes[group_ids], 4) - 1
        in_lead = np.isin(lead_relation, [2, 3])
        n_cues = np.minimum(self.subtree_sums(is_text & (name_flags == 2)), 2)
        is_first_child = np.arange(len(parent)) == parent + 1
        templates = [
            [(role, _N_ROLES), (structure, 4), (n_similar_siblings, 4), (in_lead, 2)],
            [(structure, 4), (is_first_child, 2), (core_relation, 7)],
            [(structure, 4), (self._follows(is_headline), 2), (in_lead, 2)],
            [(block_count_bin, 4), (n_cues, 3), (has_headline, 2)],
            [(role, _N_ROLES), (has_paragraph_sibling, 2), (lead_relation, 7)],
            [(role, _N_ROLES), (is_comment, 2), (n_comments, 3)],
            [(has_boilerplate, 2), (is_boilerplate, 2), (has_headline, 2)],
            [(role, _N_ROLES), (has_headline, 2)],
            [(role, _N_ROLES), (role[parent], _N_ROLES)],
            [(role, _N_ROLES), (core_relation, 7)],
            [(role, _N_ROLES), (region, 5)],
            [(is_text, 2), (region, 5), (best_region, 5)],
            [(role, _N_ROLES), (name_flags, 4)],
            [(role, _N_ROLES), (is_core_sibling, 2), (in_lead, 2)],
            [
                (block_count_bin, 4),
                (self._naming[self._first_block] == 2, 2),
                (has_headline, 2),
            ],
            [
                (is_wrapper, 2),
                (has_paragraph_sibling, 2),
                (region, 5),
                (core_relation, 7),
            ],
            [(is_text, 2), (name_flags, 4), (has_headline, 2)],
            [(is_text, 2), (link_density_bin, 5), (block_count_bin, 4)],
            [(link_density_bin, 5), (lead_relation, 7)],
            [(role, _N_ROLES), (has_boilerplate, 2)],
            [(is_text, 2), (length_bin, 6), (is_boilerplate, 2)],
            [(is_text, 2), (text_share_bin, 5), (n_controls > 0, 2)],
            [(is_text, 2), (core_relation, 7), (lead_relation, 7)],
            [(is_text, 2), (self._relation(is_headline), 7)],
        ]
        features, n_features = [], 0
        for template in templates:
            values, cardinalities = zip(*template)
            features.append(n_features + np.ravel_multi_index(values, cardinalities))
            n_features += int(np.prod(cardinalities))
        return np.array(features), n_features
