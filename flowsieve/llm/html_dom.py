"""Parse web pages into flat arrays of DOM nodes and compute per-node features.

The nodes are block-level elements and other elements between blocks that have a recognised name token. The leaves are
the runs of text between their tags and line breaks.
"""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np

# Bit flags derived from a node's tag and attribute tokens.
FLAG_BITS = [1 << bit for bit in range(13)]
(
    TEXT,
    PARAGRAPH,
    TITLE,
    HEADING,
    LIST,
    TABLE,
    ARTICLE,
    MAIN,
    HEADER,
    FORM,
    CHROME,
    CONTENT_NAME,
    CHROME_NAME,
) = FLAG_BITS


def _build_flag_lookup(names_by_flag: dict[int, str]) -> dict[str, int]:
    return {
        name: flag for flag, names in names_by_flag.items() for name in names.split()
    }


BLOCK_TAGS = _build_flag_lookup(
    {
        0: "address body center details div figcaption figure hgroup html section summary",
        PARAGRAPH: "blockquote p pre",
        TITLE: "h1",
        HEADING: "h2 h3 h4 h5 h6",
        LIST: "dd dl dt li ol ul",
        TABLE: "caption table tbody td tfoot th thead tr",
        ARTICLE: "article",
        MAIN: "main",
        HEADER: "header",
        FORM: "fieldset form legend",
        CHROME: "aside dialog footer menu nav",
    }
)

# Tokens commonly used in class, id and role attributes. "Chrome" is the boilerplate around an article.
NAME_TOKENS = _build_flag_lookup(
    {
        CONTENT_NAME: "article body content entry main post prose story text",
        HEADER: "head header masthead",
        CHROME_NAME: """ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
            comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
            login menu menubar modal nav navbar navigation newsletter notice pagination popup promo recommended
            related replies reply respond responses search share sharing side sidebar signup social sponsor sponsored
            subscribe toolbar topbar widget""",
    }
)

# Names that describe an element's state or topic rather than its role, as in class="post has-comments tag-cookies".
MODIFIERS = re.compile(
    r"(?:(?<!\S)(?:has|with|without)|(?<=\s)(?:category|no|tag))[-_]\S+"
)

# Elements that contain code, a control's label, or fallback content that browsers do not render.
NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Sentinel node index for an inline element that is tracked only so its end tag does not close another element.
_INLINE = -1

# The open elements that each start tag implicitly closes. Any block tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to a list, each ``[parent, end, depth, flags, chars, link_chars, punctuation, tags]``."""

    def __init__(self, nodes: list[list[int]], texts: dict[int, str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        # Stack of open elements as (tag, node index). The index is None for elements that are not rendered.
        self._open: list[tuple[str, int | None]] = [("", len(nodes))]
        self._open_tags: Counter[str] = Counter()
        self._parent, self._link_level = len(nodes), 0
        self._pieces: list[str] = []
        self._link_chars = self._inline_tags = 0
        nodes.append([len(nodes), 0, 0, 0, 0, 0, 0, 1])

    def build(self, html: str) -> None:
        # Sanitise marked sections and overlong character references, which would make HTMLParser raise.
        self.feed(re.sub(r"&#[0-9]{100,};?", "�", html.replace("<![", "<!_")))
        self.close()
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
        in_hidden = self._open[-1][1] is None
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not in_hidden:
                self._end_text()
        elif (
            in_hidden
            or tag in NON_CONTENT_TAGS
            or (attrs and tag not in ("html", "body") and _is_hidden(attrs))
        ):
            self._push(tag, None)
        else:
            self._open_element(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_level = 0
        elif tag in ("p", "br"):
            self._end_text()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._link_chars += len(data) if self._link_level else 0

    def _open_element(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or self._stands_apart(tag, attrs):
            self._end_text()
            self._parent = self._add(
                BLOCK_TAGS.get(tag, 0) | _get_name_flags(tag, attrs), 0, 0, 0, 1
            )
            self._push(tag, self._parent)
        else:
            self._inline_tags += 1
            if self._open_tags[tag]:
                self._push(tag, _INLINE)
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_level = len(self._open)

    def _stands_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether an inline or custom element is a named container between blocks, not part of a sentence."""
        in_block = self._nodes[self._parent][3] & (
            PARAGRAPH | TITLE | HEADING | LIST | TABLE
        )
        flags = 0 if in_block or self._pieces else _get_name_flags(tag, attrs)
        return bool(flags if "-" in tag else flags & CHROME_NAME)

    def _add(self, *fields: int) -> int:
        self._nodes.append(
            [
                self._parent,
                len(self._nodes) + 1,
                self._nodes[self._parent][2] + 1,
                *fields,
            ]
        )
        return len(self._nodes) - 1

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if node not in (None, _INLINE):
            self._end_text()
            self._parent, self._nodes[node][1] = self._nodes[node][0], len(self._nodes)
        if self._link_level > len(self._open):
            self._link_level = 0
        return tag

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            n_punct = text.count(".") + text.count(",")
            self._texts[
                self._add(
                    TEXT,
                    len(text),
                    min(self._link_chars, len(text)),
                    n_punct,
                    self._inline_tags,
                )
            ] = text
        self._pieces, self._link_chars, self._inline_tags = [], 0, 0


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    attr_map = dict(attrs)
    return "hidden" in attr_map or bool(
        re.search(r"(?i)display\s*:\s*none", attr_map.get("style") or "")
    )


def _get_name_flags(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """Return the flags for the name tokens in an element's attributes and, for a custom element, its tag."""
    if tag in ("html", "body") or not (attrs or "-" in tag):
        return 0
    name_attrs = {
        name: value
        for name, value in attrs
        if value and name in ("class", "id", "itemprop", "role")
    }
    # A heading's id is usually just a slug of its text, used as a link target.
    if (
        BLOCK_TAGS.get(tag) in (TITLE, HEADING)
        and name_attrs.get("id") not in NAME_TOKENS
    ):
        name_attrs.pop("id", None)
    names = MODIFIERS.sub(
        "", " ".join([*name_attrs.values(), tag if "-" in tag else ""])
    )
    return sum(
        {
            NAME_TOKENS.get(token.lower(), 0)
            for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)
        }
    )


class Dom:
    """The nodes of a batch of pages in document order, so a subtree is the index range from a node up to its ``end``.

    ``roots`` holds each page's first node, which is its own ``parent``. ``texts`` maps leaf nodes to their text.
    """

    def __init__(self, pages: Sequence[str]):
        nodes: list[list[int]] = []
        self.texts: dict[int, str] = {}
        for html in pages:
            _TreeBuilder(nodes, self.texts).build(html)
        columns = np.ascontiguousarray(np.array(nodes).T)
        (
            self.parent,
            self.end,
            self.depth,
            self.marks,
            self._chars,
            self._link_chars,
            self._stops,
            self._tags,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1

    def __len__(self) -> int:
        return len(self.parent)

    def has(self, flags: int) -> np.ndarray:
        return self.marks & flags != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])

    def in_chrome(self) -> np.ndarray:
        """Return a mask of the nodes in boilerplate elements, ignoring elements that just wrap the page's content."""
        has_title = self.below(self.has(TITLE)) > 0
        has_content = (self.below(self.has(ARTICLE | CONTENT_NAME)) > 0) | (
            self._prose_share() > 0.5
        )
        is_wrapper = (self.below(self.has(MAIN)) > 0) | (has_title & has_content)
        is_page_header = self.has(HEADER) & (
            self.above(self.has(ARTICLE | MAIN | CONTENT_NAME)) == 0
        )
        return (
            self.above(
                (self.has(FORM | CHROME | CHROME_NAME) & ~is_wrapper) | is_page_header
            )
            > 0
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        root = self.roots[self.page]
        is_child = self.depth > 0
        element = np.where(self.has(TEXT), self.parent, np.arange(len(self)))
        container = self.parent[element]

        def sum_over_siblings(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.parent, values * is_child, len(self))[container]

        def sum_preceding_in_page(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[root]

        chars = self.below(self._chars)
        blocks = self.below(self.has(TEXT))
        in_chrome = self.in_chrome()
        link_density = self.below(self._link_chars) / np.maximum(chars, 1)
        share = self._prose_share()
        non_chrome_share = self._prose_share(~in_chrome)
        n_siblings = np.maximum(sum_over_siblings(blocks > 0), 1)
        contents = [
            self.has(flag) & ~in_chrome for flag in (ARTICLE, MAIN, CONTENT_NAME)
        ]
        in_content = self.above(sum(contents))
        titles = self.has(TITLE) & ~in_chrome

        markup = [
            self.has(TEXT),
            *(self.has(flag)[element] for flag in FLAG_BITS[1:]),
            self.has(LIST | TABLE)[container],
        ]
        ancestry = [
            self.depth,
            in_chrome,
            in_content,
            *map(self.above, contents),
            self.above(self.has(HEADER)),
        ]
        subtree = [
            chars,
            blocks,
            link_density,
            share,
            non_chrome_share,
            self.below(sum(contents)),
            self.below(titles),
        ]
        density = [
            chars / np.maximum(self.below(self._tags), 1),
            self.below(self._stops) / np.maximum(blocks, 1),
        ]
        context = [
            values[nodes]
            for values in (link_density, non_chrome_share, self.below(titles))
            for nodes in (container, self.parent[container])
        ]
        sibling_stats = [
            n_siblings,
            sum_over_siblings(self.has(PARAGRAPH)) / n_siblings,
            sum_over_siblings(titles),
            chars[container] / n_siblings,
            self.above(np.bincount(self.parent, titles, len(self)) > 0),
        ]
        page_stats = [
            sum_preceding_in_page(self._chars) / np.maximum(chars[root], 1),
            blocks[root] - sum_preceding_in_page(self.has(TEXT)) - blocks,
            sum_preceding_in_page(titles),
            sum_preceding_in_page(sum(contents)) + sum(contents) > in_content,
            self.below(titles)[root],
            (self.below(sum(contents))[root] > 0)
            & (in_content + self.below(sum(contents)) == 0),
        ]
        return np.array(
            [
                *markup,
                *ancestry,
                *subtree,
                *density,
                *context,
                *sibling_stats,
                *page_stats,
            ],
            np.float32,
        )

    def _prose_share(self, mask: np.ndarray | bool = True) -> np.ndarray:
        """Return each subtree's share of its page's non-link text, counting only the nodes in ``mask``."""
        non_link_chars = self.below((self._chars - self._link_chars) * mask)
        return non_link_chars / np.maximum(non_link_chars[self.roots[self.page]], 1)
