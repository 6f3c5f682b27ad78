"""Generates synthetic training pages for the extractor, for use until real ones are labelled.

Pages are assembled from common site sections, marked up with semantic elements, descriptive class
names or neither. The extractor relies on structure, so random letters serve as placeholder
text.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from quartercast.llm.frames import create_arrow_dataframe

# Maps each page section to its semantic HTML tag and common CSS class names.
_PAGE_SECTIONS = {
    "header": ("header", "masthead topbar header site-header"),
    "menu": ("nav", "menu navbar breadcrumb main-nav"),
    "sidebar": ("aside", "sidebar widget related-posts"),
    "footer": ("footer", "footer site-footer legal"),
    "notice": ("div", "cookie-notice consent banner alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "form": ("form", "newsletter search signup"),
    "sharing": ("div", "share social tags"),
    "thread": ("section", "comments discussion responses"),
    "comment": ("article", "comment reply item comment-body"),
    "article": ("article", "post entry story article content"),
    "prose": ("div", "entry-content article-body text"),
    "main": ("main", "main content column"),
    "frame": ("div", "page wrapper container layout has-sidebar"),
}

_NOTICES = [
    "We use cookies.",
    "Subscribe!",
    "Advertisement",
    "Sponsored",
    "All rights reserved.",
]


class _PageBuilder:
    """Builds one random HTML page and records its article text in ``lines``."""

    def __init__(self, random: Random) -> None:
        self._random = random
        self._semantic, self._named = random.choice(
            [(1, 1), (1, 0), (0, 1), (0, 0), (0.5, 0.5)]
        )
        self._words = [self._word() for _ in range(50)]
        self._headline = self._text(2, 10)
        self.lines: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(2, 9))
        )

    def _text(self, min_words: int, max_words: int, notice: float = 0) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words + [self._random.choice(_NOTICES)] * self._maybe(notice))

    def _some(
        self, min_count: int, max_count: int, *factories: Callable[[], str]
    ) -> str:
        count = self._random.randint(min_count, max_count)
        return "".join(
            factory() for factory in self._random.choices(factories, k=count)
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        tag = tag if self._maybe(self._semantic) else "div"
        css_class = (
            self._random.choice(classes.split())
            if self._maybe(self._named * 0.9)
            else "c1"
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _loose(self, text: str) -> str:
        return self._random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._maybe(0.4):
            return self._some(2, 6, lambda: self._link(max_words))
        return (
            f"<ul>{self._some(2, 4, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h2", "div", "div"])
        site_name = self._link() if self._maybe(0.5) else self._text(1, 2)
        extras = self._some(
            0, 2, self._menu, self._form, lambda: self._loose(self._text(3, 12))
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def _notice(self) -> str:
        action = self._some(0, 1, self._link, lambda: "<button>OK</button>")
        return self._part("notice", self._loose(self._text(5, 40, notice=0.5)) + action)

    def _advert(self) -> str:
        inner_html = (
            self._link(12) if self._maybe(0.3) else self._text(2, 25, notice=0.3)
        )
        if self._maybe(self._named * 0.25):
            return f'<p class="advert">{inner_html}</p>'
        return self._part("advert", self._loose(inner_html))

    def _form(self) -> str:
        prompt = self._loose(self._text(1, 15, notice=0.3))
        return self._part("form", f"{prompt}<input><button>Send</button>")

    def _sharing(self) -> str:
        return self._part("sharing", self._links())

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return f"<p>{self._some(0, 1, self._link)}{self._text(6, 60)}</p>"

        heading = self._some(0, 1, lambda: f"<h3>{self._text(1, 3)}</h3>")
        return self._part(
            "sidebar", heading + self._some(1, 3, build_teaser, lambda: self._links(8))
        )

    def _footer(self) -> str:
        legal_text = self._loose(
            "&copy; " * self._maybe(0.6) + self._text(3, 30, notice=0.3)
        )
        return self._part("footer", self._some(0, 1, self._links) + legal_text)

    def _thread(self) -> str:
        byline = self._random.choice(
            ["<b>{}</b>", "<div>{} says:</div>", "<h4>{}</h4>", ""]
        )
        reply_link, is_list = '<a href="#">Reply</a>' * self._maybe(0.4), self._maybe(
            0.25
        )

        def build_comment() -> str:
            body = self._some(1, 2, lambda: f"<p>{self._text(3, 70)}</p>")
            inner_html = byline.format(self._word()) + body + reply_link
            return (
                f"<li>{inner_html}</li>"
                if is_list
                else self._part("comment", inner_html)
            )

        title = self._random.choice(
            ["", "<h3>Comments</h3>", f"<h2>{self._word()}</h2>"]
        )
        comments = self._some(1, 4, build_comment)
        thread_html = f"<ol>{comments}</ol>" if is_list else comments
        return self._part("thread", title + thread_html + self._some(0, 1, self._form))

    def _line(self, tag: str, text: str) -> str:
        self.lines.append(text)
        first, space, rest = text.partition(" ")
        inner_html = (
            f'<a href="/">{first}</a>{space}{rest}' if self._maybe(0.15) else text
        )
        return f"{inner_html}<br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"

    def _body(self) -> str:
        tag = self._random.choices(["p", "div", "br"], [8, 1, 1])[0]
        wrapper = "<div>{}</div>" if tag == "p" and self._maybe(0.15) else "{}"

        def build_paragraph() -> str:
            text = self._text(1, self._random.choice([4, 30, 90, 90]), notice=0.05)
            return wrapper.format(self._line(tag, text))

        def build_table_row() -> str:
            return f"<tr>{self._some(2, 3, lambda: self._line('td', self._text(1, 6)))}</tr>"

        extra_factories = [
            lambda: self._line("h2", self._text(1, 8)),
            lambda: f"<ul>{self._some(1, 4, lambda: self._line('li', self._text(1, 30)))}</ul>",
            lambda: f"<blockquote>{self._line('p', self._text(5, 40))}</blockquote>",
            lambda: f"<table>{self._some(1, 2, build_table_row)}</table>",
            lambda: f"<figure><img>{self._line('figcaption', self._text(3, 12))}</figure>",
            lambda: self._some(
                1, 1, self._advert, self._advert, self._sidebar, self._form
            ),
        ]

        def build_section() -> str:
            return build_paragraph() + self._some(
                0, max_extra_blocks, *[build_paragraph] * 20, *extra_factories
            )

        max_extra_blocks = self._random.choice([0, 1, 4, 10])
        if self._maybe(0.15):
            return self._some(2, 3, lambda: f"<section>{build_section()}</section>")
        return build_section()

    def _article(self) -> str:
        headline = ""
        if self._maybe(0.7):
            headline = self._line("h1" if self._maybe(0.8) else "h2", self._headline)
            headline = f"<header>{headline}</header>" if self._maybe(0.15) else headline
        body = self._part("prose", self._body()) if self._maybe(0.35) else self._body()
        footer = self._some(
            1, 2, self._sharing, self._thread, self._footer
        ) * self._maybe(0.25)
        if self._maybe(0.1):
            return headline + self._part("article", body + footer)
        if self._maybe(0.12):
            return self._random.choice(["{}", "<main>{}</main>"]).format(
                headline + body + footer
            )
        return self._part("article", headline + body + footer)

    def page(self) -> str:
        """Generate the page's HTML. About 5% of pages have no article."""
        main = self._article() if self._maybe(0.95) else ""
        main += self._some(
            0, 1, self._thread, self._thread, self._advert, self._sharing
        )
        main = self._part("main", main) if self._maybe(0.4) else main
        is_table_layout = self._maybe(0.15)
        sidebar = self._some(
            is_table_layout, 1, self._sidebar, self._sidebar, self._links
        )
        columns = self._random.sample([main, sidebar], 2)
        if is_table_layout:
            columns = [
                "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
            ]
        header = self._some(0, 1, self._header)
        header += self._some(0, 2, self._menu, self._advert, self._notice)
        footer = self._some(0, 1, self._form, self._advert, self._notice)
        footer += self._footer() * self._maybe(0.8)
        if is_table_layout and self._maybe(0.5):
            footer_cell = f"&copy; {self._text(3, 20)}" if self._maybe(0.5) else footer
            rows = columns[0].removeprefix("<table>").removesuffix("</table>")
            header = f"<table><tr><td>{header}"
            columns = [rows]
            footer = f"<tr><td>{footer_cell}</table>"
        body = "".join([header, *columns, footer]) if self._maybe(0.95) else main
        body = self._part("frame", body) if self._maybe(0.3) else body
        title = self._headline if self._maybe(0.7) else self._word()
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and article text, with varied layouts."""
    random = Random(seed)
    builders = (_PageBuilder(random) for _ in range(count))
    return [(builder.page(), "\n".join(builder.lines)) for builder in builders]


def build_example_table(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Return :func:`generate_example_pages` output as a DataFrame of ``html`` and ``text``."""
    return create_arrow_dataframe(
        spark, generate_example_pages(count), "html string, text string"
    )
