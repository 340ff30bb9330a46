"""Synthetic labelled pages with common layouts, for bootstrapping the main text extractor.

The extractor uses only structure and text lengths, so the pages contain placeholder text. They
come in three styles: with semantic tags, with descriptive class names, and with neither.
"""

import random
from collections.abc import Iterator

# Maps each page section to its semantic tag, followed by its typical class names.
PAGE_SECTIONS = {
    "menu": ("nav", "menu", "navbar", "main-nav", "breadcrumbs"),
    "header": ("header", "header", "masthead", "site-header"),
    "footer": ("footer", "footer", "site-footer", "copyright"),
    "sidebar": ("aside", "sidebar", "side-column", "rail"),
    "widget": ("aside", "widget", "related-posts", "sidebar"),
    "insert": ("div", "ad", "cookie-notice", "promo", "share", "sponsored-content"),
    "form": ("form", "newsletter", "search", "comment-form"),
    "comments": ("section", "comments", "discussion", "responses"),
    "comment": ("article", "comment", "comment-body", "reply", "item"),
    "teasers": ("section", "related", "more", ""),
    "teaser": ("article", "card", "post", ""),
    "article": ("article", "content", "post", "story", "main"),
    "headline": ("header", "entry-header", "title"),
    "body": ("section", "entry-content", "article-body", "text", "", "", ""),
    "column": ("main", "main", "content", "column"),
    "wrapper": ("div", "page", "container", "layout has-sidebar", "row"),
}


def generate_example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` for ``count`` synthetic pages."""
    for page_index in range(count):
        generator = _LayoutGenerator(random.Random(f"{seed}:{page_index}"))
        yield generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.draw = rng
        self.style = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self.paragraph_tag = rng.choice(["p", "p", "p", "p", "div", "br"])
        self.is_table = rng.random() < 0.12
        self.main_blocks: list[str] = []
        self.n_texts = 0

    def page(self) -> str:
        def maybe_include(probability: float, html: str) -> str:
            return html if self.draw.random() < probability else ""

        site_name = self.tag(self.draw.choice(["h1", "div", "p", "p"]), self.text(15))
        header = self.part("header", site_name + maybe_include(0.5, self.links("menu")))
        top = (
            maybe_include(0.3, self.insert())
            + maybe_include(0.6, header)
            + maybe_include(0.7, self.links("menu"))
        )
        # Comments nested in the article need a descriptive class, or they look like article text.
        comments = maybe_include(0.5, self.comments())
        has_class_name = not comments.partition(">")[0].endswith('""')
        nested_comments, trailing_comments = (
            (comments, "")
            if has_class_name and self.draw.random() < 0.3
            else ("", comments)
        )
        main_column = maybe_include(0.3, self.insert()) + self.article(nested_comments)
        main_column += (
            maybe_include(0.3, self.insert())
            + maybe_include(0.25, self.teasers())
            + trailing_comments
        )
        columns = [
            self.wrap(0.5, "column", main_column),
            maybe_include(0.6, self.sidebar()),
        ]
        self.draw.shuffle(columns)
        footer = self.part(
            "footer", maybe_include(0.5, self.links("menu")) + self.loose(60)
        )
        footer = maybe_include(0.8, self.draw.choice([footer, self.note("footer")]))
        if self.is_table:
            cells = "".join(self.tag("td", column) for column in columns)
            top, footer = (
                self.draw.choice([row, self.loose(40)]) for row in (top, footer)
            )
            body = self.tag("table", f"<tr><td>{top}<tr>{cells}<tr><td>{footer}")
        else:
            body = top + self.wrap(0.5, "wrapper", "".join(columns)) + footer
        body = self.wrap(0.3, "wrapper", body + maybe_include(0.2, self.insert()))
        return maybe_include(0.9, "<html><body>") + self.wrap(0.05, "form", body)

    def article(self, trailing_html: str) -> str:
        heading_tag = self.draw.choice(["h1"] * 6 + ["h2", "h2", ""])
        title = heading_tag and self.tag(heading_tag, self.main(45))
        sections = []
        max_blocks = self.draw.choice([1, 2, 4, 8, 20])
        section_probability = self.draw.choice([0, 0, 0.4, 1])
        for _ in range(self.draw.choice([1, 1, 2, 4])):
            blocks = "".join(
                self.block() for _ in range(self.draw.randint(1, max_blocks))
            )
            sections.append(self.wrap(section_probability, "body", blocks))
        title = self.wrap(0.2, "headline", title)
        outer_title, inner_title = (
            (title, "") if self.draw.random() < 0.1 else ("", title)
        )
        wrap_probability = 0.4 if self.is_table else 0.88
        return outer_title + self.wrap(
            wrap_probability, "article", inner_title + "".join(sections) + trailing_html
        )

    def block(self) -> str:
        def generate_elements(tag: str, median_chars: int) -> str:
            return "".join(
                self.tag(tag, self.main(median_chars))
                for _ in range(self.draw.randint(2, 4))
            )

        match self.draw.randrange(24):
            case 0 | 1:
                return self.tag("h2", self.main(30))
            case 2:
                return self.tag("ul", generate_elements("li", 50))
            case 3:
                return self.tag(
                    "table",
                    "".join(self.tag("tr", generate_elements("td", 12)) for _ in "ab"),
                )
            case 4:
                return self.tag("blockquote", generate_elements("p", 100))
            case 5:
                return self.tag("figure", self.tag("figcaption", self.main(50)))
            case 6 | 7 if self.style != "bare":
                return self.insert()
            case 8:
                return self.links("widget")
        text = self.main(170)
        return (
            f"{text}<br>"
            if self.paragraph_tag == "br"
            else self.tag(self.paragraph_tag, text)
        )

    def comments(self) -> str:
        def generate_comment() -> str:
            author = author_template.format(self.text(10))
            body = author + self.loose(130)
            return self.tag(item_tag, body) if item_tag else self.part("comment", body)

        author_template = self.draw.choice(
            ["<div><a>{}</a></div>", "<b>{}</b> ", "<h4>{}</h4>", ""]
        )
        item_tag = self.draw.choice(["", "", "", "li"])
        thread = "".join(
            generate_comment() for _ in range(self.draw.choice([1, 2, 4, 9]))
        )
        heading = self.draw.choice(["", self.tag("h3", self.text(12))])
        return self.part(
            "comments", heading + (self.tag("ol", thread) if item_tag else thread)
        )

    def teasers(self) -> str:
        def generate_teaser() -> str:
            heading = self.tag("h3", self.tag("a", self.text(30)))
            return self.part("teaser", heading + self.loose(120))

        heading = self.draw.choice(["", self.tag("h2", self.text(12))])
        cards = "".join(generate_teaser() for _ in range(self.draw.randint(1, 5)))
        return self.part("teasers", heading + cards)

    def sidebar(self) -> str:
        fragments = [self.tag("h3", self.text(15)), self.links("wrapper")]
        fragments += [self.loose(120), self.loose(120)]
        return self.part(
            "sidebar", "".join(self.draw.sample(fragments, self.draw.randint(1, 4)))
        )

    def insert(self) -> str:
        section = self.draw.choice(
            ["insert", "insert", "insert", "form", "widget", "footer"]
        )
        return self.note(section)

    def note(self, section: str) -> str:
        if self.style != "bare" and self.draw.random() < 0.25:
            return f'<p class="{self.draw.choice(PAGE_SECTIONS[section][1:])}">{self.text(80)}</p>'
        return self.part(section, self.loose(80))

    def links(self, section: str) -> str:
        links = [self.tag("a", self.text(14)) for _ in range(self.draw.randint(2, 6))]
        list_html = self.tag("ul", "".join(self.tag("li", link) for link in links))
        if self.draw.random() < 0.3:
            return self.draw.choice(
                [list_html, list_html, self.tag("p", " | ".join(links))]
            )
        return self.part(
            section, self.draw.choice([list_html, list_html, " | ".join(links)])
        )

    def part(self, section: str, inner_html: str) -> str:
        tag, *classes = PAGE_SECTIONS[section]
        use_semantic_tag = section == "form" or (
            self.style == "semantic" and self.draw.random() < 0.85
        )
        needs_class = (
            not use_semantic_tag
            or tag in ("div", "section")
            or self.draw.random() < 0.3
        )
        class_name = (
            self.draw.choice(classes) if needs_class and self.style != "bare" else ""
        )
        # Many sites use custom class names that carry no signal.
        is_region = section in ("menu", "header", "comments", "sidebar", "article")
        if is_region and self.draw.random() < 0.2:
            class_name = ""
        tag = tag if use_semantic_tag else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrap(self, probability: float, section: str, inner_html: str) -> str:
        return (
            self.part(section, inner_html)
            if self.draw.random() < probability
            else inner_html
        )

    def loose(self, median_chars: int) -> str:
        return self.draw.choice(["{}", "<p>{}</p>"]).format(self.text(median_chars))

    def main(self, median_chars: int) -> str:
        self.main_blocks.append(text := self.text(median_chars))
        link_chars = (
            int(len(text) * self.draw.random() ** 2) if self.draw.random() < 0.25 else 0
        )
        return self.tag("a", text[:link_chars]) + text[link_chars:]

    def text(self, median_chars: int) -> str:
        self.n_texts += 1
        return str(self.n_texts).ljust(
            int(median_chars * self.draw.lognormvariate(0, 0.9)), "x"
        )

    @staticmethod
    def tag(name: str, inner_html: str) -> str:
        return f"<{name}>{inner_html}</{name}>"
