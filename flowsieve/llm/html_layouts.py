"""Generate training examples for the extractor when no labelled pages are available.

A crawl's own markup only provides labels for pages that tag their article, and those are the easy cases. Words from
sampled pages are therefore also placed in random layouts with known main text. These layouts use semantic tags,
descriptive class names or no hints at all.
"""

import random
from collections.abc import Sequence
from html import escape

from flowsieve.llm.html_dom import ARTICLE, MAIN, Dom


def extract_semantic_main_text(html: str) -> str:
    """Return the non-boilerplate text of a page's ``article`` elements, falling back to its ``main`` element."""
    dom = Dom([html])
    for landmark in (ARTICLE, MAIN):
        is_content = (dom.above(dom.has(landmark)) > 0) & ~dom.in_chrome()
        if blocks := [text for node, text in dom.texts.items() if is_content[node]]:
            return "\n".join(blocks)
    return ""


class RandomLayout:
    """A synthetic page built from the given words, with its ``html`` and ground-truth main ``text``."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words = words
        self._chance = rng
        self._main = []
        self._tagged, self._named = rng.choice(
            [(1, 0), (1, 0.5), (0.5, 0.7), (0, 1), (0, 1), (0, 0.6), (0, 0)]
        )
        self._in_cells = not self._tagged and self._happens(0.25)
        noise = rng.choice([0, 0.5, 1, 1, 1, 1])
        top = self._some(
            0.6 * noise, self._notice, self._masthead, self._menu, self._advert
        )
        left = self._some(0.25 * noise, self._sidebar)
        column = self._article() + self._some(
            0.3 * noise, self._advert, self._sidebar, self._comments, self._form
        )
        if self._happens(0.4) and not self._in_cells:
            column = self._box("main", "main", column)
        middle = self._nested(
            left + column + self._some(0.4 * noise, self._sidebar, self._comments)
        )
        page = self._nested(
            top
            + middle
            + self._some(noise, self._footer)
            + self._some(0.2 * noise, self._notice)
        )
        if self._in_cells:
            page = f"<table><tr>{top}<tr>{left}{column}{self._some(0.4, self._sidebar)}<tr>{self._footer()}</table>"
        if self._happens(0.06) and "<h1>" in column:
            page = rng.choice(
                ["<form>{}</form>", '<div class="with-sidebar">{}</div>']
            ).format(page)
        self.html = f"<html><body>{page}</body></html>" if self._happens(0.85) else page
        self.text = "\n".join(self._main)

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._happens(probability))

    def _several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self._chance.randint(1, max_count)))

    def _phrase(self, max_words: int) -> str:
        start = self._chance.randrange(len(self._words))
        count = self._chance.randint(1, max_words)
        return " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )

    def _say(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{escape(self._phrase(max_words))}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{escape(self._phrase(max_words))}</a> '

    def _nested(self, inner_html: str) -> str:
        depth = self._chance.choice([0, 0, 0, 1, 1, 3])
        return "<div>" * depth + inner_html + "</div>" * depth

    def _box(
        self, tag: str, class_name: str, inner_html: str, marked: bool = False
    ) -> str:
        tag = tag if self._happens(self._tagged) else "div"
        use_class_name = self._happens(self._named) or (
            tag == "div" and (marked or self._happens(0.8 * self._tagged))
        )
        if (
            self._in_cells
            and not marked
            and class_name in ("menu", "header", "post", "sidebar", "footer")
        ):
            tag = "td"
        return f'<{tag} class="{class_name if use_class_name else "box"}">{inner_html}</{tag}>'

    def _links(self) -> str:
        if self._happens(0.6):
            return f"<ul>{self._several(6, lambda: f'<li>{self._link(self._chance.choice([2, 9]))}</li>')}</ul>"
        return self._several(8, self._link)

    def _blurb(self, max_words: int) -> str:
        text = escape(self._phrase(max_words)) + " " + self._some(0.4, self._link)
        return self._nested(f"<p>{text}</p>" if self._happens(0.5) else text)

    def _menu(self, marked: bool = False) -> str:
        return self._box("nav", "menu", self._links(), marked)

    def _masthead(self) -> str:
        site_name = self._say(self._chance.choice(["h1", "h2", "div", "p"]), 6)
        return self._box(
            "header",
            "header",
            site_name + self._some(0.4, self._menu, lambda: self._blurb(14)),
        )

    def _notice(self) -> str:
        return self._box("dialog", "notice", self._blurb(50))

    def _advert(self, marked: bool = False) -> str:
        return self._box(
            self._chance.choice(["aside", "div"]), "ad", self._blurb(30), marked
        )

    def _sidebar(self, marked: bool = False) -> str:
        def build_teaser() -> str:
            return self._box(
                "article", "entry", f"<h3>{self._link(8)}</h3>{self._blurb(40)}"
            )

        inner_html = self._some(
            0.6, lambda: self._say("h3", 4), self._links, lambda: self._blurb(70)
        )
        teasers = self._some(0.2, lambda: self._several(3, build_teaser))
        return self._box(
            "aside", "sidebar", inner_html + teasers, marked or bool(teasers)
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.6, lambda: self._blurb(25))}{self._say('label', 4)}<input></form>"

    def _comments(self, marked: bool = False) -> str:
        def build_comment() -> str:
            body = self._several(2, lambda: self._say("p", 90))
            body = (
                self._box("div", "content", body)
                if marked and self._happens(0.4)
                else body
            )
            return self._box("article", class_name, self._some(0.6, self._link) + body)

        marked = marked or (self._tagged + self._named > 0 and self._happens(0.7))
        class_name = "comment" if marked and self._happens(0.7) else "item"
        thread = self._say("h3", 3) + self._several(4, build_comment)
        return (
            self._box("div", "comments", thread, marked)
            if marked
            else f"<section>{thread}</section>"
        )

    def _footer(self, marked: bool = False) -> str:
        return self._box(
            "footer", "footer", self._some(0.4, self._links) + self._blurb(30), marked
        )

    def _keep(self, tag: str, max_words: int) -> str:
        self._main.append(self._phrase(max_words))
        words = escape(self._main[-1]).split(" ")
        if self._happens(0.2) and (len(words) > 6 or self._tagged + self._named >= 1):
            start = self._chance.randrange(len(words))
            words[start : start + 4] = [
                f'<a href="/">{" ".join(words[start : start + 4])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else f"{' '.join(words)}<br>"

    def _article(self) -> str:
        tag = self._chance.choice(["p"] * 8 + ["div", ""])
        max_words = self._chance.choice([4, 30, 80, 150])
        chrome_builders = [self._advert, self._advert, self._sidebar, self._menu]
        weights = {
            lambda: self._keep(tag, max_words): 22,
            lambda: self._keep(tag, 3): 3,
            lambda: self._keep("h2", 8): 3,
            lambda: f"<ul>{self._several(4, lambda: self._keep('li', 12))}</ul>": 2,
            lambda: f"<table><tr>{self._several(4, lambda: self._keep('td', 4))}</tr></table>": 1,
            lambda: f"<blockquote>{self._keep('p', max_words)}</blockquote>": 1,
            lambda: f"<figure><img>{self._keep('figcaption', 12)}</figure>": 1,
            lambda: f"<section>{self._keep('h2', 8)}{self._several(3, lambda: self._keep(tag, max_words))}</section>": 1,
            lambda: self._chance.choice(chrome_builders)(marked=True): 3,
            self._form: 1,
            lambda: f'<p class="ad">{escape(self._phrase(25))}</p>': 1,
        }
        title = self._some(
            0.85, lambda: self._keep(self._chance.choice(["h1", "h1", "h1", "h2"]), 12)
        )
        if self._tagged == 1 and self._happens(0.2):
            title = f"<header>{title}</header>"
        body = self._keep(tag, max_words)
        count = self._chance.choice([0, 1, 3, 5, 8, 14])
        body += "".join(
            builder()
            for builder in self._chance.choices(
                list(weights), list(weights.values()), k=count
            )
        )
        if self._happens(0.25):
            body = self._box("div", "content", body)
        closing = self._some(
            0.15, lambda: self._footer(marked=True), lambda: self._comments(marked=True)
        )
        if self._happens(0.08):
            return title + body + closing
        return self._box(
            self._chance.choice(["article", "article", "main"]),
            "post",
            title + body + closing,
        )
