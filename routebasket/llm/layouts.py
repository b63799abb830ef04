"""Synthetic training pages with known main text, generated by filling common web layouts with corpus words.

A page marks its sections with semantic tags, descriptive class names, both, or neither.
This teaches the classifier to use the markup when it is informative, and the page structure otherwise.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence
from html import escape

# The semantic tag, if there is one, and the usual class names of each part of a web page.
LAYOUT_PARTS = {
    "wrapper": (
        "div",
        "container wrapper page site row column layout inner wrap outer grid has-sidebar content",
    ),
    "main": ("main", "main content primary site-main main-content page-content"),
    "article": (
        "article",
        "article post story entry content hentry blog-post news-item",
    ),
    "body": (
        "section",
        "article-body entry-content post-content story-body text body prose rich-text",
    ),
    "masthead": (
        "header",
        "header masthead site-header top topbar branding logo banner head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu topnav breadcrumb crumbs pagination pager links toc",
    ),
    "notice": (
        "dialog",
        "cookie consent notice gdpr alert popup modal banner cookie-banner paywall disclaimer",
    ),
    "advert": (
        "aside",
        "ad ads advert sponsor promo ad-slot adsbygoogle banner-ad promoted",
    ),
    "sidebar": ("aside", "sidebar side widget rail secondary complementary aside"),
    "related": (
        "aside",
        "related recommended popular trending more teaser read-more related-posts",
    ),
    "tools": ("footer", "share social tags tools sharing post-tags article-footer"),
    "byline": ("div", "byline meta author date dateline post-meta published"),
    "comments": (
        "section",
        "comments discussion responses replies comment-list thread feedback reviews",
    ),
    "comment": (
        "article",
        "comment reply response comment-body comment-content review",
    ),
    "form": ("form", "newsletter subscribe signup search login form respond"),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}

# Main content other than paragraphs: (wrapper template, item tag, max items, max words per item).
CONTENT_TEMPLATES = (
    ("{}", "h2", 1, 9),
    ("{}", "h2", 1, 9),
    ("{}", "h3", 1, 9),
    ("{}", "h4", 1, 9),
    ("{}", "pre", 1, 40),
    ("{}", "blockquote", 1, 50),
    ("<blockquote>{}</blockquote>", "p", 2, 50),
    ("<dl>{}</dl>", "dd", 4, 20),
    ("<ul>{}</ul>", "li", 5, 20),
    ("<ol>{}</ol>", "li", 5, 20),
    ("<table><tr>{}</table>", "td", 6, 4),
    ("<table><tbody><tr>{}</table>", "th", 4, 3),
    ("<figure>{}</figure>", "figcaption", 1, 15),
    ("<div>{}</div>", "p", 3, 60),
    ("<section>{}</section>", "p", 3, 60),
)


class SyntheticPageGenerator:
    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.chance = random.Random(seed)
        self.words = list(words) or [self._letters() for _ in range(100)]

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        self.main_text: list[str] = []
        self.semantic, self.telling = self.chance.choice(
            [(1, 0), (1, 1), (0, 1), (0.5, 0.7), (0, 0), (0, 0), (0, 0)]
        )
        self.paragraph_words = self.chance.choice([12, 40, 80, 150])
        self.paragraph_form = self.chance.choice(
            ["<p>{}</p>"] * 9 + ["<div>{}</div>", "<div><p>{}</div>", "{}<br>"]
        )
        if self._sometimes(0.05):
            return self._maybe_in(
                "article", self._several(1, 4, self._paragraph)
            ), "\n".join(self.main_text)

        def sample_parts(*parts: tuple[float, Callable[[], str]]) -> list[str]:
            ordered_parts = (
                self.chance.sample(parts, len(parts)) if self._sometimes(0.4) else parts
            )
            return [
                build()
                for probability, build in ordered_parts
                if self._sometimes(probability)
            ]

        top = sample_parts(
            (0.3, self._notice),
            (0.6, self._masthead),
            (0.7, self._menu),
            (0.4, self._advert),
        )
        before = sample_parts(
            (0.25, self._sidebar), (0.15, self._menu), (0.15, self._advert)
        )
        after = sample_parts(
            *((0.3, build) for build in (self._tools, self._related, self._advert)),
            (0.55, self._comments),
        )
        aside = sample_parts((0.15, self._form), (0.4, self._sidebar))
        bottom = sample_parts((0.85, self._footer), (0.2, self._notice))
        if not self.semantic and self._sometimes(0.2):
            html = self._table(
                [*top, *before, self._article(), *after, *aside, *bottom]
            )
        else:
            middle = "".join(
                [
                    *before,
                    self._maybe_in("main", self._article() + "".join(after)),
                    *aside,
                ]
            )
            html = self._maybe_in(
                "wrapper", "".join([*top, self._maybe_in("wrapper", middle), *bottom])
            )
        return html, "\n".join(self.main_text)

    def _table(self, parts: list[str]) -> str:
        """Render the parts as table cells. Each part must be a single ``div``."""
        cells = (
            f"<td{part.removeprefix('<div').removesuffix('</div>')}</td>"
            for part in parts
        )
        return f"<table><tr>{''.join(cell + '</tr><tr>' * self._sometimes(0.5) for cell in cells)}</tr></table>"

    def _sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._sometimes(probability))

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self.chance.randint(min_count, max_count))
        )

    def _letters(self) -> str:
        return "".join(
            self.chance.choices(string.ascii_lowercase, k=self.chance.randint(1, 7))
        )

    def _text(self, min_words: int, max_words: int, is_main: bool = False) -> str:
        text = " ".join(
            self.chance.choices(self.words, k=self.chance.randint(min_words, max_words))
        )
        if is_main:
            self.main_text.append(text)
        return escape(text)

    def _part(self, kind: str, content: str, always_telling: bool = False) -> str:
        tag, class_names = LAYOUT_PARTS[kind]
        tag = (
            tag
            if self._sometimes(
                self.semantic * (0.4 if kind in ("advert", "notice", "comment") else 1)
            )
            else "div"
        )
        class_name = (
            self.chance.choice(class_names.split())
            if always_telling or self._sometimes(self.telling)
            else ""
        )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _maybe_in(self, kind: str, content: str) -> str:
        return self._part(kind, content) if self._sometimes(0.4) else content

    def _line(self, min_words: int, max_words: int) -> str:
        line = self._text(min_words, max_words) + self._some(
            0.25, lambda: self._link(3)
        )
        return f"<p>{line}</p>" if self._sometimes(0.6) else f"{line}<br>"

    def _link(self, max_words: int) -> str:
        return f' <a href="/">{self._text(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        if self._sometimes(0.3):
            return self._several(2, 7, lambda: self._link(max_words)) + "<br>"
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _heading(self) -> str:
        level = self.chance.randint(2, 4)
        return f"<h{level}>{self._text(1, 4)}</h{level}>" * self._sometimes(0.6)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _masthead(self) -> str:
        tag = self.chance.choice(["h1", "div", "div"])
        site_name = self._link(3) if self._sometimes(0.6) else self._text(1, 3)
        return self._part(
            "masthead",
            f"<{tag}>{site_name}</{tag}>"
            + self._some(0.4, lambda: self._line(2, 12), self._menu),
        )

    def _notice(self) -> str:
        return self._part("notice", self._line(6, 50))

    def _advert(self) -> str:
        return self._part("advert", self._line(1, 30))

    def _form(self) -> str:
        return self._part(
            "form",
            f"{self._some(0.6, lambda: self._line(4, 25))}<label>{self._text(1, 4)}</label>",
        )

    def _related(self) -> str:
        def build_teaser() -> str:
            return self._part("article", f"<h3>{self._link(9)}</h3>{self._line(6, 30)}")

        entries = (
            self._links(10)
            if self._sometimes(0.7)
            else self._several(2, 4, build_teaser)
        )
        return self._part("related", self._heading() + entries)

    def _tools(self) -> str:
        return self._part("tools", self._links(2))

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return self._heading() + (
                self._links(6) if self._sometimes(0.6) else self._line(8, 60)
            )

        return self._part(
            "sidebar",
            self._several(1, 3, build_widget)
            + self._some(0.2, self._advert, self._form),
        )

    def _comments(self, always_telling: bool = False) -> str:
        author_templates = [
            "",
            "<b>{}</b>",
            "<span>{}</span>",
            '<a href="/">{}</a>',
            "<div>{}</div>",
            "<h4>{}</h4>",
        ]
        author_template = self.chance.choice(author_templates)
        max_words = self.chance.choice([25, 70, 150])
        body_template = self.chance.choice(
            ["<p>{}</p>", "<p>{}</p>", " {}<br>", "<div>{}</div>"]
        )
        layout = self.chance.choice(["boxed", "boxed", "listed", "bare"])

        def build_comment() -> str:
            content = author_template.format(self._text(1, 4)) + body_template.format(
                self._text(3, max_words)
            )
            return {
                "boxed": self._part("comment", content),
                "listed": f"<li>{content}</li>",
                "bare": content,
            }[layout]

        thread = self._several(1, self.chance.choice([3, 10]), build_comment)
        thread = f"<ol>{thread}</ol>" if layout == "listed" else thread
        return self._part(
            "comments",
            self._heading() + thread + self._some(0.3, self._form),
            always_telling,
        )

    def _footer(self) -> str:
        lines = self._several(1, 2, lambda: self._line(3, 35))
        return self._part("footer", self._some(0.4, lambda: self._links(3)) + lines)

    def _paragraph(self) -> str:
        words = self._text(1, self.paragraph_words, is_main=True).split(" ")
        if len(words) > 5 and self._sometimes(0.25):
            link_start = self.chance.randrange(len(words))
            words[link_start : link_start + 3] = [
                f'<a href="/">{" ".join(words[link_start : link_start + 3])}</a>'
            ]
        text = " ".join(words)
        inline_tag = self.chance.choice(["b", "i", "em", "strong", "span", "font"])
        text = f"<{inline_tag}>{text}</{inline_tag}>" if self._sometimes(0.15) else text
        return self.paragraph_form.format(text)

    def _feature(self) -> str:
        template, tag, max_items, max_words = self.chance.choice(CONTENT_TEMPLATES)
        return template.format(
            self._several(
                1, max_items, lambda: f"<{tag}>{self._text(1, max_words, True)}</{tag}>"
            )
        )

    def _interruption(self) -> str:
        """Generate in-article boilerplate that can only be identified by its markup or links."""
        kind = self.chance.choice(
            [
                "advert",
                "advert",
                "advert",
                "form",
                "notice",
                "related",
                "tools",
                "sidebar",
            ]
        )
        if self._sometimes(0.3) or not (self.telling or self.semantic):
            return self._part(
                kind, self._links(6) if self._sometimes(0.5) else self._link(12)
            )
        return self._part(kind, self._line(1, 30), always_telling=True)

    def _article(self) -> str:
        def build_passage() -> str:
            return (
                self._paragraph()
                + self._some(0.2, self._feature)
                + self._some(0.12, self._interruption)
            )

        level = self.chance.choice([1, 1, 1, 2])
        title = self._some(
            0.9, lambda: f"<h{level}>{self._text(1, 14, is_main=True)}</h{level}>"
        )
        title += self._some(
            0.3 * self.telling,
            lambda: self._part("byline", self._line(2, 8), always_telling=True),
        )
        title = (
            f"<header>{title}</header>"
            if self._sometimes(0.3 * self.semantic)
            else title
        )
        if self._sometimes(0.15):
            body = self._several(
                2, 4, lambda: self._part("body", self._several(1, 5, build_passage))
            )
        else:
            body = self._maybe_in(
                "body", self._several(1, self.chance.choice([3, 8, 16]), build_passage)
            )
        trailer = self._some(0.2, self._tools) + self._some(
            0.2 * self.telling, lambda: self._comments(always_telling=True)
        )
        return self._part(
            "article",
            title
            + body
            + trailer
            + self._some(0.15 * (self.semantic == 1), self._footer),
        )
