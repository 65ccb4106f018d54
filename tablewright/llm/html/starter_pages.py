"""Synthetic pages in common web layouts, with their main text, for training without manual labels.

The model uses structure rather than wording, so the words are random letters. Each page uses
semantic tags, descriptive class names, generated class names, no class names, or a layout table.
"""

import random
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

LAYOUT_STYLES = ("semantic", "named", "opaque", "bare", "table")


class LabelledPage(NamedTuple):
    """A page's HTML and its main text, with text blocks separated by a blank line."""

    html: str
    text: str


def generate_synthetic_pages(count: int, seed: int = 0) -> list[LabelledPage]:
    """Generate ``count`` labelled pages, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=2 + n % 8)) for n in range(2000)
    ]
    return [
        _PageGenerator(rng, words, LAYOUT_STYLES[n % len(LAYOUT_STYLES)]).page()
        for n in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str], style: str):
        self._chance = rng
        self._words = words
        self._style = style
        self._main_text: list[str] = []

    def page(self) -> LabelledPage:
        top = self._some((0.3, self._notice), (0.7, self._masthead), (0.8, self._menu))
        top += self._some((0.3, self._advert))
        # Inside the article, comments without authors would be indistinguishable from its sections.
        comments = partial(self._comments, is_signed=self._happens(0.7))
        middle = self._article() + self._some((0.5, comments), (0.3, self._related))
        if self._happens(0.6):
            middle = self._region("main", "main content primary", middle)
        columns = [middle, self._some((0.6, self._sidebar))]
        self._chance.shuffle(columns)
        bottom = self._some(
            (0.2, self._advert), (0.9, self._footer), (0.2, self._notice)
        )
        if self._style == "table":
            rows = [
                "<td>".join(["<tr>", *cells]) for cells in ([top], columns, [bottom])
            ]
            body = f"<table>{''.join(rows)}</table>"
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return LabelledPage(
            f"<html><body>{body}</body></html>", "\n\n".join(self._main_text)
        )

    def _article(self) -> str:
        title_tag = self._chance.choices(["h1", "h2", ""], [7, 1, 2])[0]
        title = self._kept(title_tag, self._phrase(3, 10)) if title_tag else ""
        if title and self._happens(0.25):
            title = self._region("header", "entry-header title", title)
        # Without a title, only length distinguishes an article from a notice.
        body = "".join(
            self._article_blocks([1, 1, 2, 3, 4, 6, 9] if title else [5, 7, 9])
        )
        if title_tag == "h1" and self._style != "bare" and self._happens(0.06):
            open_tag = f"<div{self._names('text')}>"
            advert = self._advert()
            rest = "".join(self._article_blocks([1, 2, 4]))
            return f"{open_tag}{title}{body}</div>{advert}{open_tag}{rest}</div>"
        if self._happens(0.4):
            body = self._region("div", "entry-content article-body text", body)
        extras = self._some(
            (0.15, self._related), (0.1, self._form), (0.15, self._comments)
        )
        return self._region(
            "article", "article post story entry", title + body + extras
        )

    def _article_blocks(self, block_counts: list[int]) -> Iterator[str]:
        markup = self._chance.choices(
            ["p", "div", "br", "section", "box"], [12, 2, 2, 2, 2]
        )[0]
        inner_tag = self._chance.choice(["p", "span"])
        for index in range(self._chance.choice(block_counts)):
            if index:
                yield self._some(
                    (0.08, self._advert), (0.03, self._related), (0.02, self._form)
                )
                yield self._some((0.3, self._article_extra))
            if markup == "br":
                yield self._kept("span", self._prose()) + "<br><br>"
            elif markup == "box":
                yield f"<div{self._names('block')}>{self._kept(inner_tag, self._prose())}</div>"
            elif markup == "section":
                heading = (
                    self._kept("h2", self._phrase(1, 6)) if self._happens(0.6) else ""
                )
                paragraphs = self._several(1, 3, lambda: self._kept("p", self._prose()))
                yield f"<section>{heading}{paragraphs}</section>"
            else:
                text = (
                    self._phrase(1, 8)
                    if index and self._happens(0.15)
                    else self._prose()
                )
                yield self._kept(markup, text)

    def _article_extra(self) -> str:
        def render_element(tag: str) -> str:
            return self._kept(
                tag, self._phrase(1, 9) if self._happens(0.7) else self._prose()
            )

        def render_row() -> str:
            return f"<tr>{render_element('td')}{render_element('td')}</tr>"

        return self._chance.choice(
            [
                lambda: render_element("h2"),
                lambda: render_element("pre"),
                lambda: f"<ul>{self._several(2, 4, lambda: render_element('li'))}</ul>",
                lambda: f"<blockquote>{self._kept('p', self._prose())}</blockquote>",
                lambda: f"<figure><img>{render_element('figcaption')}</figure>",
                lambda: f"<table>{self._several(1, 3, render_row)}</table>",
            ]
        )()

    def _kept(self, tag: str, text: str) -> str:
        self._main_text.append(text)
        words = text.split()
        if tag in ("p", "span") and self._happens(0.25):
            words[:2] = [f'<a href="/">{" ".join(words[:2])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _masthead(self) -> str:
        name = self._link(2) if self._happens(0.5) else self._phrase(1, 2)
        tag = self._chance.choice(["div", "h1"])
        rest = self._some(
            (0.5, lambda: self._line(self._phrase(3, 8))), (0.4, self._menu)
        )
        return self._region(
            "header", "header masthead top", f"<{tag}>{name}</{tag}>{rest}"
        )

    def _menu(self) -> str:
        return self._region("nav", "menu nav breadcrumbs", self._links(2))

    def _related(self) -> str:
        return self._region(
            "aside", "related share tags", self._label() + self._links(8)
        )

    def _sidebar(self) -> str:
        def render_widget() -> str:
            blurb = self._several(1, 2, lambda: self._line(self._prose()))
            inner = self._links(6) if self._happens(0.5) else blurb
            return self._wrapped(self._label() + inner)

        return self._region(
            "aside", "sidebar side widget", self._several(1, 3, render_widget)
        )

    def _advert(self) -> str:
        text = self._prose(2) + self._some((0.6, lambda: " " + self._link(4)))
        if self._style in ("semantic", "named") and self._happens(0.3):
            return f'<p class="advert">{text}</p>'
        return self._region("div", "ad advert promo sponsored", self._line(text))

    def _notice(self) -> str:
        text = self._prose(3) + self._some((0.5, lambda: " " + self._link(2)))
        return self._region("div", "cookie-banner notice consent", self._line(text))

    def _form(self) -> str:
        fields = f"<label>{self._phrase(1, 3)}</label><input>"
        return f"<form>{self._label()}{self._line(self._prose(2))}{fields}</form>"

    def _comments(self, is_signed: bool = True) -> str:
        tag = self._chance.choice(["div", "div", "li", "article"])
        class_attr = self._names("comment reply item")

        def render_comment() -> str:
            author = self._link(2) if self._happens(0.4) else self._phrase(1, 3)
            body = self._several(1, 2, lambda: f"<p>{self._prose()}</p>")
            return (
                f"<{tag}{class_attr}>{f'<div>{author}</div>' * is_signed}{body}</{tag}>"
            )

        thread = self._several(1, 4, render_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._region(
            "section", "comments discussion responses", self._label() + thread
        )

    def _footer(self) -> str:
        text = self._line(self._prose(2) if self._happens(0.5) else self._phrase(3, 9))
        return self._region(
            "footer", "footer legal", self._some((0.5, self._menu)) + text
        )

    def _region(self, tag: str, class_names: str, inner: str) -> str:
        if self._style != "semantic":
            return f"<div{self._names(class_names)}>{inner}</div>"
        has_class = tag in ("div", "section") or self._happens(0.3)
        return f"<{tag}{self._names(class_names) if has_class else ''}>{inner}</{tag}>"

    def _names(self, class_names: str) -> str:
        if self._style == "bare":
            return ""
        if self._style in ("semantic", "named") and self._happens(0.9):
            return f' class="{self._chance.choice(class_names.split())}"'
        return f' class="c{self._chance.randrange(10_000)}"'

    def _wrapped(self, inner: str) -> str:
        return (
            f"<div{self._names('wrap row')}>{inner}</div>"
            if self._happens(0.4)
            else inner
        )

    def _links(self, max_words: int) -> str:
        if self._happens(0.3):
            return self._line(
                self._several(2, 5, lambda: f"{self._link(max_words)} | ")
            )
        return f"<ul>{self._several(2, 5, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._phrase(1, max_words)}</a>'

    def _label(self) -> str:
        return self._some((0.6, lambda: f"<h3>{self._phrase(1, 3)}</h3>"))

    def _line(self, text: str) -> str:
        return f"<p>{text}</p>" if self._happens(0.5) else text

    def _prose(self, max_sentences: int = 5) -> str:
        return self._several(
            1, max_sentences, lambda: f"{self._phrase(1, 18)}. "
        ).strip()

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        )

    def _several(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _some(self, *options) -> str:
        return "".join(
            render() for probability, render in options if self._happens(probability)
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
