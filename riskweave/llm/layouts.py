"""Synthetic labelled HTML pages for training content extraction when no labelled data is available.

Each page surrounds an article with typical boilerplate, marked up with semantic tags, descriptive class names or
neither. Class names and ids can also be meaningless or misleading, as when a section's id is derived from its heading.
The extraction features never depend on the words in the text, so the words are random.
"""

from __future__ import annotations

import random
import re

from riskweave.llm.dom import ATTRIBUTE_KEYWORDS

_MARKUP_STYLES = ("semantic", "semantic", "named", "named", "bare")
_ARTICLE_PLACEHOLDER = "\0"


def generate_labelled_page(seed: int) -> dict[str, str]:
    """Generate a page's ``html`` and the ``text`` that should be extracted from it."""
    annotated_html = _LayoutGenerator(seed).page()
    blocks = (
        re.sub("<[^>]*>", "", block)
        for block in annotated_html.split(_ARTICLE_PLACEHOLDER)[1::2]
    )
    return {
        "html": annotated_html.replace(_ARTICLE_PLACEHOLDER, ""),
        "text": "\n".join(blocks),
    }


class _LayoutGenerator(random.Random):
    def page(self) -> str:
        self.style = self.choice(_MARKUP_STYLES)
        main_column = (
            self.maybe(0.2, self.menu())
            + self.article()
            + self.maybe(0.2, self.teasers())
        )
        main_column += self.maybe(0.5, self.comments())
        middle = self.sample(
            [self.wrapper(main_column, 0.3), self.maybe(0.6, self.sidebar())], 2
        )
        top = [
            self.maybe(0.6, self.site_header()),
            self.maybe(0.7, self.menu()),
            self.maybe(0.6, self.notice()),
        ]
        bottom = (
            self.maybe(0.2, self.form())
            + self.maybe(0.9, self.footer())
            + self.maybe(0.2, self.notice())
        )
        body = (
            "".join(self.sample(top, 3)) + self.wrapper("".join(middle), 0.3) + bottom
        )
        return f"<html><head><title>{self.words(6)}</title></head><body>{self.wrapper(body, 0.1)}</body></html>"

    def article(self) -> str:
        title = f"<h1>{self.content(self.words(12))}</h1>"
        title = self.choice(
            [
                title,
                title,
                title,
                self.box("header", "header", title),
                title.replace("h1>", "h2>"),
                "",
            ]
        )
        max_words = self.choice([4, 40, 80, 160])
        paragraph_tags = ["p", f"p {self.unknown_name()}", f"div {self.unknown_name()}"]
        self.paragraph_tag = self.choices(paragraph_tags, [16, 3, 1])[0]
        blocks = [self.article_paragraph(max_words)]
        max_blocks = self.choices([1, 6, 20, 200], [10, 20, 6, 0.5])[0]
        blocks += [
            self.article_block(max_words) for _ in range(self.randint(0, max_blocks))
        ]
        blocks += [
            self.section(max_words) for _ in range(self.choice([0, 0, 0, 1, 2, 3]))
        ]
        boilerplate_builders = [self.unnamed_advert] * 2 + [
            self.notice,
            self.menu,
            self.teasers,
            self.form,
        ] * (self.style != "bare")
        for build_boilerplate in self.sample(
            boilerplate_builders, self.choice([0, 0, 1, 2])
        ):
            blocks.insert(self.randint(0, len(blocks)), build_boilerplate())
        blocks.append(self.maybe(0.15 * (self.style != "bare"), self.comments()))
        article = self.box(
            "article", "content", title + self.wrapper("".join(blocks), 0.4)
        )
        topic_attribute = f'class="post {self.choice(["category", "tag", "topic"])}-{self.misleading_word()}"'
        return (
            re.sub(r"^(<\w+)[^>]*", rf"\1 {topic_attribute}", article)
            if self.random() < 0.2
            else article
        )

    def article_paragraph(self, max_words: int) -> str:
        return f"<{self.paragraph_tag}>{self.content(self.prose(max_words))}</{self.paragraph_tag.split()[0]}>"

    def article_block(self, max_words: int) -> str:
        kind = self.choices(
            ["p", "link", "h2", "blockquote", "pre", "div", "ul", "tr"],
            [28, 3, 3, 1, 1, 2, 2, 1],
        )[0]
        if kind == "p":
            return self.article_paragraph(max_words)
        if kind == "link":
            return f"<p>{self.content(self.link(14))}</p>"
        if item_tag := {"ul": "li", "tr": "td"}.get(kind):
            items = "".join(
                f"<{item_tag}>{self.content(self.prose(12))}</{item_tag}>"
                for _ in range(self.randint(2, 5))
            )
            block = (
                f"<ul>{items}</ul>"
                if kind == "ul"
                else f"<table><tr>{items}</tr></table>"
            )
        else:
            block = f"<{kind}>{self.content(self.words(8) if kind == 'h2' else self.prose(max_words))}</{kind}>"
        is_wrapped = kind in ("blockquote", "pre", "tr") and self.random() < 0.5
        return f"<div {self.unknown_name()}>{block}</div>" if is_wrapped else block

    def section(self, max_words: int) -> str:
        id_words = [
            *self.words(2).split(),
            self.misleading_word() if self.random() < 0.7 else self.words(1),
        ]
        tag = self.choice(["section", "section", "div"])
        heading_tag = self.choice(["h2", "h2", "h3"])
        heading = self.maybe(
            0.8 if tag == "section" else 1,
            f"<{heading_tag}>{self.content(self.words(4))}</{heading_tag}>",
        )
        blocks = self.article_paragraph(max_words) + "".join(
            self.article_block(max_words) for _ in range(self.randint(0, 2))
        )
        return f'<{tag} id="{"-".join(self.sample(id_words, len(id_words)))}">{heading}{blocks}</{tag}>'

    def unnamed_advert(self) -> str:
        ad_text = self.choice(
            [
                self.prose(22),
                self.prose(22),
                self.link(10),
                f"<p>{self.prose(12)} {self.link(3)}</p>",
            ]
        )
        return f"<div {self.unknown_name()}>{self.choice([ad_text, ad_text, self.paragraph(12)])}</div>"

    def site_header(self) -> str:
        site_name = self.choice(
            [
                self.link(3),
                f"<h1>{self.link(3)}</h1>",
                f"<h1>{self.words(3)}</h1>",
                self.words(3),
            ]
        )
        return self.box(
            "header",
            "header",
            site_name
            + self.maybe(0.4, self.paragraph(12))
            + self.maybe(0.5, self.menu()),
        )

    def menu(self) -> str:
        links = [self.link(2) for _ in range(self.randint(1, 8))]
        link_list = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.box(
            "nav", "furniture", self.choice([link_list, link_list, " | ".join(links)])
        )

    def notice(self) -> str:
        return self.box(
            "div",
            "furniture",
            self.choice([self.prose(30), self.paragraph(50), self.link(10)]),
        )

    def teasers(self) -> str:
        items = "".join(
            f"<li>{self.link(9)}{self.maybe(0.3, self.paragraph(25))}</li>"
            for _ in range(3)
        )
        return self.box(
            "aside",
            "furniture",
            self.maybe(0.7, f"<h3>{self.words(3)}</h3>") + f"<ul>{items}</ul>",
        )

    def sidebar(self) -> str:
        about = (
            self.box("article", "content", self.paragraph(40))
            if self.random() < 0.3
            else self.paragraph(90)
        )
        about = self.maybe(0.6, f"<h3>{self.words(3)}</h3>") + about
        parts = self.sample(
            [self.teasers(), self.menu(), self.notice(), about], self.randint(1, 3)
        )
        return self.box(
            "aside", "furniture", self.choice(["".join(parts), "".join(parts), about])
        )

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.maybe(
                0.7, f"<div>{self.choice([self.link(2), self.words(4)])}</div>"
            )
            body = self.wrapper(self.paragraph(self.choice([15, 60, 150])), 0.2)
            tag = self.choice(
                ["div", "div", "li", "article" if self.style == "semantic" else "div"]
            )
            return f"<{tag}>{author}{body}{self.maybe(0.4, self.link(1))}</{tag}>"

        heading = self.maybe(0.6, f"<h3>{self.words(2)}</h3>")
        return self.box(
            "div",
            "comments",
            heading + "".join(build_comment() for _ in range(self.randint(1, 6))),
        )

    def form(self) -> str:
        return f"<form>{self.paragraph(15)}<label>{self.words(2)}</label><input><button>go</button></form>"

    def footer(self) -> str:
        text = self.choice([self.prose(30), self.paragraph(40)])
        return self.box("footer", "furniture", text + self.maybe(0.4, self.menu()))

    def box(self, tag: str, keyword_category: str, inner_html: str) -> str:
        if self.style == "semantic" and tag != "div":
            return f"<{tag} {self.maybe(0.2, self.unknown_name())}>{inner_html}</{tag}>"
        if self.style == "bare":
            return f"<div {self.maybe(0.6, self.unknown_name())}>{inner_html}</div>"
        keyword = self.choice(ATTRIBUTE_KEYWORDS[keyword_category].split())
        filler = self.words(1)
        name = self.choices(
            [
                keyword,
                f"{keyword}-{filler}",
                f"{filler}-{keyword}",
                f"{filler} {keyword}",
            ],
            [6, 2, 1, 1],
        )[0]
        tag = "section" if name == keyword and self.random() < 0.2 else "div"
        return f'<{tag} {self.choice(["class", "class", "id"])}="{name}">{inner_html}</{tag}>'

    def unknown_name(self) -> str:
        return f'{self.choice(["class", "class", "class", "id"])}="{self.words(2).replace(" ", "-")}"'

    def misleading_word(self) -> str:
        return self.choice(
            f"{ATTRIBUTE_KEYWORDS['furniture']} {ATTRIBUTE_KEYWORDS['comments']}".split()
        )

    def wrapper(self, inner_html: str, content_markup_probability: float) -> str:
        if self.random() < content_markup_probability:
            return self.box("main", "content", inner_html)
        is_misleading = (
            "<h1>" + _ARTICLE_PLACEHOLDER in inner_html and self.random() < 0.3
        )
        attribute = 'class="has-sidebar"' if is_misleading else self.unknown_name()
        return self.choice([inner_html, f"<div {attribute}>{inner_html}</div>"])

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random() < probability else ""

    def content(self, html: str) -> str:
        return f"{_ARTICLE_PLACEHOLDER}{html}{_ARTICLE_PLACEHOLDER}"

    def paragraph(self, max_words: int) -> str:
        return f"<p>{self.prose(max_words)}</p>"

    def prose(self, max_words: int) -> str:
        punctuation = ["", "", "", "", "", "", ",", "."][: self.choice([1, 8, 8, 8])]
        text = " ".join(
            word + self.choice(punctuation) for word in self.words(max_words).split()
        )
        return text + self.maybe(0.15, f" {self.link(4)}") + self.maybe(0.8, ".")

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def words(self, max_words: int) -> str:
        return " ".join(
            "".join(self.choices("aeinorst", k=self.randint(2, 9)))
            for _ in range(self.randint(1, max_words))
        )
