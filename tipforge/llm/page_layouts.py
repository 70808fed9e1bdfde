"""Generate the default labelled training set for the main-text extractor.

Each synthetic page surrounds an article with a random combination of common boilerplate. Pages use
one of four markup styles: semantic tags, descriptive class names, generic ``div``s, or flat. Flat
pages have no wrapper element around the article, so word counts and links are the only signals.
The words are placeholders because the decision tree does not use them as features.
"""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.bounded import create_local_df

MARKUP_STYLES = ("semantic", "named", "bare", "flat")


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 240, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` pages with their markup ``style``, ``html`` and ``main_text``."""
    rng = random.Random(seed)
    pages = [
        _PageGenerator(MARKUP_STYLES[i % len(MARKUP_STYLES)], rng)
        for i in range(num_pages)
    ]
    rows = [(page.style, page.html(), "\n".join(page.article_lines)) for page in pages]
    return create_local_df(
        spark, rows, "style string, html string, main_text string"
    ).coalesce(1)


class _PageGenerator:
    def __init__(self, style: str, rng: random.Random):
        self.style, self.chance = style, rng
        self.has_hints = style in ("semantic", "named")
        self.article_lines = []
        self.numbers = itertools.count()

    def html(self) -> str:
        top_html = self.some(
            self.notice, self.masthead, self.menu, self.menu, self.advert
        )
        main_html = self.article() + self.some(self.advert, self.comments, self.form)
        if self.chance.random() < 0.4:
            main_html = self.part("main", "content", main_html)
        bottom_html = self.some(
            self.sidebar, self.advert, self.menu, self.footer, self.notice
        )
        return f"<html><body>{top_html}{main_html}{bottom_html}</body></html>"

    def article(self) -> str:
        title = f"<h1>{self.line(1, 14)}</h1>"
        if self.has_hints and self.chance.random() < 0.3:
            title = self.part("header", "header", f"{title}<p>{self.words(2, 6)}</p>")
        tag = "p" if self.chance.random() < 0.85 else "div"
        max_words = self.chance.choice(
            [4, 15, 60, 120] if self.has_hints else [60, 120]
        )
        body = []
        for _ in range(self.chance.randint(1 if self.has_hints else 3, 12)):
            body.append(f"<{tag}>{self.line(1, max_words, may_link=True)}</{tag}>")
            if self.chance.random() < 0.25:
                body.append(
                    self.chance.choice(
                        [self.heading, self.bullets, self.interruption]
                    )()
                )
        content = title + "".join(body)
        return (
            content if self.style == "flat" else self.part("article", "post", content)
        )

    def heading(self) -> str:
        return f"<h2>{self.line(1, 8)}</h2>"

    def bullets(self) -> str:
        return f"<ul>{self.several(2, 5, lambda: f'<li>{self.line(1, 20)}</li>')}</ul>"

    def interruption(self) -> str:
        return self.some(self.advert, self.menu) if self.has_hints else self.links(2, 4)

    def notice(self) -> str:
        return self.part("dialog", "notice", f"{self.words(5, 45)} {self.link(1, 3)}")

    def masthead(self) -> str:
        site_name = self.chance.choice([self.link, self.words])(1, 3)
        tag = self.chance.choice(["h1", "div"])
        return self.part(
            "header", "header", f"<{tag}>{site_name}</{tag}><p>{self.words(2, 9)}</p>"
        )

    def menu(self) -> str:
        return self.part("nav", "menu", self.links(2, 7))

    def advert(self) -> str:
        text = self.chance.choice([self.link, self.words, self.words])(1, 40)
        return self.part("aside", "ad", self.chance.choice([text, f"<p>{text}</p>"]))

    def comments(self) -> str:
        def render_comment() -> str:
            byline = f"<div>{self.link(1, 2)} {self.words(2, 4)}</div>"
            return f"<div>{byline}<p>{self.words(2, 60)}</p></div>"

        thread = f"<h3>{self.words(1, 3)}</h3>{self.several(1, 4, render_comment)}"
        return self.part("aside", "comments", thread)

    def form(self) -> str:
        return f"<form><p>{self.words(2, 25)}</p><label>{self.words(1, 3)}</label><input></form>"

    def sidebar(self) -> str:
        teaser = f"<h3>{self.words(1, 3)}</h3><p>{self.words(5, 40)}</p>"
        return self.part("aside", "sidebar", teaser + self.links(2, 5))

    def footer(self) -> str:
        return self.part("footer", "footer", self.some(self.menu) + self.words(3, 30))

    def part(self, tag: str, css_class: str, content: str) -> str:
        if self.style == "semantic":
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{css_class if self.style == "named" else "box"}">{content}</div>'

    def links(self, min_links: int, max_links: int) -> str:
        if self.chance.random() < 0.3:
            return f"<div>{self.several(min_links, max_links, lambda: f'{self.link(1, 3)} | ')}</div>"
        return f"<ul>{self.several(min_links, max_links, lambda: f'<li>{self.link(1, 6)}</li>')}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def line(self, min_words: int, max_words: int, may_link: bool = False) -> str:
        """Generate one article block and record its plain text in ``article_lines``."""
        words = self.words(min_words, max_words).split()
        self.article_lines.append(" ".join(words))
        if may_link and len(words) > 2 and self.chance.random() < 0.3:
            num_link_words = self.chance.randint(1, min(len(words) // 2, 8))
            words[:num_link_words] = [
                '<a href="/">' + " ".join(words[:num_link_words]) + "</a>"
            ]
        return " ".join(words)

    def words(self, min_words: int, max_words: int) -> str:
        return self.several(
            min_words, max_words, lambda: f"w{next(self.numbers)} "
        ).strip()

    def several(self, min_count: int, max_count: int, render) -> str:
        return "".join(
            render() for _ in range(self.chance.randint(min_count, max_count))
        )

    def some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self.chance.random() < 0.55)
