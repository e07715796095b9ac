"""Synthetic pages with known main text, used to train the extractor when no labelled pages are available.

Apart from a few boilerplate phrases, the text is filler. Layouts vary as they do on the web: sections differ in
position, nesting and length, and may be marked by semantic tags, descriptive class names, labels or nothing at all.
"""

from random import Random

from tillhouse.llm.dom import HINT_KEYWORDS
from tillhouse.llm.dom_features import PHRASES

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
_SEMANTIC_TAGS = {
    "content": "article",
    "comments": "section",
    "advert": "aside",
    "notice": "div",
    "credit": "p",
}


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and the ground-truth main text of a synthetic page."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n".join(generator.main)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random, self.main = Random(seed), []
        self.semantic, self.named = self.random.choice([0, 0.6, 1]), self.random.choice(
            [0, 0.7, 1, 1]
        )
        self.looks, self.unmarked_content = self.random.choice(
            [1, 99, 99]
        ), self.chance(0.4)
        self.wordiness = self.random.choice([6, 25, 40, 60, 60, 90, 150, 500])
        self.labelled, self.link_rate = self.random.choice(
            [0, 0.7, 1]
        ), self.random.choice([0] * 8 + [0.2, 0.4])
        self.site, self.headline, self.above_columns, self.flat = (
            self.words(1, 3),
            "",
            "",
            self.chance(0.25),
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, generate) -> str:
        return generate() if self.chance(probability) else ""

    def words(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        return " ".join(
            self.random.choices(
                _FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        ) + "." * self.chance(period_prob)

    def phrase(self, category: str) -> str:
        return self.random.choice(PHRASES[category].split(", "))

    def label(self, category: str, template: str = "{} ") -> str:
        return self.maybe(self.labelled, lambda: template.format(self.phrase(category)))

    def kept(self, min_words: int, max_words: int, period_prob: float = 0.0) -> str:
        """Record a new main-text block and return its HTML. It is capitalised so it never equals a boilerplate block."""
        prefix = self.maybe(
            0.04,
            lambda: f"{self.words(1, 2)} {self.phrase(self.random.choice(list(PHRASES)))} ",
        )
        self.main.append(
            (prefix + self.words(min_words, max_words, period_prob)).capitalize()
        )
        words = [
            f'<a href="/x">{word}</a>' if self.chance(self.link_rate) else word
            for word in self.main[-1].split()
        ]
        for _ in range(self.random.choice([0, 0, 0, 1, 3]) * (len(words) > 4)):
            index = self.random.randrange(len(words))
            words[index] = self.random.choice(
                ["<b>{}</b>", "<em>{}</em>", '<a href="/x">{}</a>']
            ).format(words[index])
        return " ".join(words)

    def box(self, hint: str, inner_html: str, tag: str | None = None) -> str:
        tag = (tag or _SEMANTIC_TAGS[hint]) if self.chance(self.semantic) else "div"
        css_class = (
            self.random.choice(HINT_KEYWORDS[hint].split())
            if hint and self.chance(self.named)
            else self.opaque()
        )
        if hint == "content" and self.unmarked_content:
            tag, css_class = "div", self.opaque()
        return f'<{tag} class="{css_class}">{self.nested(inner_html, 0.15) if tag != "p" else inner_html}</{tag}>'

    def opaque(self) -> str:
        return f"x{self.random.randrange(self.looks)}"

    def nested(self, inner_html: str, probability: float) -> str:
        while self.chance(probability):
            inner_html = f'<div class="{self.opaque()}">{inner_html}</div>'
        return inner_html

    def links(self, max_words: int = 2) -> str:
        templates = [("<li>{}</li>", "<ul>{}</ul>")] * 2 + [
            ("{} | ", "{}"),
            ("<p>{}</p>", "{}"),
            ("{}<br>", "{}"),
        ]
        item_template, list_template = self.random.choice(templates)
        return list_template.format(
            self.some(
                lambda: item_template.format(
                    f'<a href="/x">{self.words(1, max_words)}</a>'
                ),
                2,
                7,
            )
        )

    def title(self) -> str:
        return self.maybe(
            0.7,
            lambda: "<h{0}>{1}</h{0}>".format(
                self.random.randint(2, 4), self.words(1, 3)
            ),
        )

    def blurb(self, max_words: int = 30, label: str = "") -> str:
        link = self.maybe(0.4, lambda: f' <a href="/x">{self.words(1, 3)}</a>')
        return self.random.choice(["<p>{}</p>", "{}"]).format(
            label + self.words(3, max_words, 0.8) + link
        )

    def inner_box(self) -> str:
        """Return a template for a panel or comment body, whose class name often resembles that of an article."""
        return self.random.choice(
            ["{}", "{}", f'<div class="{self.opaque()}-body">{{}}</div>']
        )

    def plug(self) -> str:
        """Generate an advert or related-article promotion that is identifiable only by its label and link."""
        templates = (
            "<p><b>{}:</b> {}</p>",
            '<div class="x"><span>{}</span> {}</div>',
            "<div><p>{}</p><p>{}</p></div>",
        )
        return self.random.choice(templates).format(
            self.phrase("promotion"), f'<a href="/x">{self.words(3, 12)}</a>'
        )

    def teasers(self) -> str:
        templates = (
            '<h3><a href="/x">{}</a></h3><p>{}</p>',
            '<a href="/x"><h3>{}</h3><p>{}</p></a>',
        )
        template = self.box("", self.random.choice(templates), "article")
        items = self.some(
            lambda: template.format(self.words(3, 9), self.words(6, 35, 0.8)), 2, 5
        )
        return self.box(
            self.random.choice(["", "furniture"]), self.title() + items, "section"
        )

    def advert(self) -> str:
        return self.box(
            "advert", self.blurb(18), self.random.choice(["aside", "div", "div"])
        )

    def notice(self) -> str:
        buttons = self.some(lambda: f"<button>{self.words(1, 2)}</button>", 0, 2)
        return self.box("notice", self.blurb(45, self.label("legal")) + buttons)

    def form(self) -> str:
        fields = self.some(lambda: f"<label>{self.words(1, 3)}</label><input>", 0, 2)
        template = self.random.choice(
            ["<form>{}{}</form>", self.box("", "{}<form>{}</form>", "section")]
        )
        return template.format(
            self.title() + self.maybe(0.6, self.blurb),
            f"{fields}<button>{self.words(1, 2)}</button>",
        )

    def related(self) -> str:
        caption = self.title() if self.chance(0.7) else f"{self.words(1, 2)}: "
        inner_html = caption + self.links(self.random.choice([1, 2, 9, 9]))
        return self.box(
            "furniture" * self.chance(0.7),
            inner_html,
            self.random.choice(["aside", "nav", "div", "div"]),
        )

    def sidebar(self) -> str:
        def generate_panel() -> str:
            inner_html = self.inner_box().format(
                self.links(6) if self.chance(0.6) else self.blurb(70)
            )
            return self.nested(self.title() + inner_html, 0.4)

        return self.box(
            "furniture",
            self.some(generate_panel, 1, 3) + self.maybe(0.3, self.advert),
            "aside",
        )

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "dl", "article" if self.semantic else "div"]
        )
        css_class = "comment" if self.chance(0.7 * self.named) else self.opaque()
        byline_tag = (
            "dt"
            if tag == "dl"
            else self.random.choice(["span", "span", "div", "h4", "p", "header"])
        )
        byline_template = f"<{byline_tag}>{{}}</{byline_tag}>".format(
            self.random.choice(["<b>{}</b> {}", '<a href="/x">{}</a> {}'])
        )
        max_words = self.random.choice([20, 60, 150])
        paragraph_template = self.random.choice(["<p>{}</p>", "<p>{}</p>", " {}"])
        byline_suffix = self.random.choice(
            ["", self.label("discussion"), self.words(1, 4, 0.3)]
        )
        comment_template = self.inner_box() + self.maybe(
            0.3, lambda: self.label("discussion", '<a href="#x">{}</a>')
        )

        def generate_comment() -> str:
            body = self.some(
                lambda: paragraph_template.format(self.words(3, max_words, 0.8)), 1, 2
            )
            byline = byline_template.format(self.words(1, 3), byline_suffix)
            if tag == "dl":
                return f"{byline}<dd>{body}</dd>"
            return f'<{tag} class="{css_class}">{comment_template.format(byline + body)}{self.maybe(0.1, generate_comment)}</{tag}>'

        list_template = {"li": "<ol>{}</ol>", "dl": "<dl>{}</dl>"}.get(tag, "{}")
        list_html = list_template.format(
            self.some(generate_comment, 1, self.random.choice([4, 4, 12]))
        )
        heading = (
            self.label(
                "discussion", self.random.choice(["<h2>3 {}</h2>", "<h4>{}</h4>"])
            )
            or self.title()
        )
        section = (
            self.nested(heading + self.maybe(0.2, self.form), 0.2)
            + list_html
            + self.maybe(0.2, self.form)
        )
        return (
            section
            if self.chance(0.15)
            else self.box("comments" * self.chance(0.7), section, "section")
        )

    def block(self, paragraph_template: str) -> str:
        kind = self.random.choices(
            ["text", "heading", "list", "inset", "table", "clutter"],
            [24, 3, 1, 1.5, 0.6, 2],
        )[0]
        if kind == "text":
            lines = [
                self.kept(1, self.wordiness, 0.85) for _ in range(1 + self.chance(0.1))
            ]
            return paragraph_template.format("<br>".join(lines))
        if kind == "heading":
            section = f"<h2>{self.kept(1, 8, 0.1)}</h2>" + paragraph_template.format(
                self.kept(1, self.wordiness, 0.85)
            )
            return f"<section>{section}</section>" if self.chance(0.3) else section
        if kind == "list":
            return (
                "<ul>"
                + self.some(lambda: f"<li>{self.kept(1, 18, 0.4)}</li>", 2, 5)
                + "</ul>"
            )
        if kind == "inset":
            templates = (
                "<blockquote><p>{}</p></blockquote>",
                "<blockquote>{}</blockquote>",
                "<pre>{}</pre>",
            )
            figure_template = "<figure><img><figcaption>{}</figcaption></figure>"
            return self.random.choice([*templates, figure_template]).format(
                self.kept(3, 50, 0.6)
            )
        if kind == "table":
            rows = self.some(
                lambda: "<tr>" + self.some(lambda: f"<td>{self.kept(1, 6)}</td>", 2, 3),
                1,
                3,
            )
            return f"<table>{rows}</table>"
        # An unmarked advert would be indistinguishable from the surrounding paragraphs.
        marked_generators = [self.advert, self.notice] * 2 * (self.named == 1)
        return self.random.choice(
            [self.related, self.form, self.plug, self.plug, *marked_generators]
        )()

    def article(self) -> str:
        level = self.random.choice([1, 1, 1, 2])
        header = self.maybe(
            0.8, lambda: f"<h{level}>{self.kept(1, 14, 0.2)}</h{level}>"
        )
        self.headline = "".join(self.main)
        header += self.maybe(
            0.4 * (self.named == 1), lambda: self.box("credit", self.words(2, 8))
        )
        header = (
            self.box(self.random.choice(["", "top"]), header, "header")
            if self.chance(0.25)
            else header
        )
        nested_template = self.nested(self.box("", "<p>{}</p>", "div"), 0.5)
        paragraph_template = self.random.choice(
            ["<p>{}</p>"] * 6
            + ["<p>{}", "<div>{}</div>", "{}<br><br>", nested_template]
        )

        def generate_blocks(max_extra_blocks: int) -> str:
            first_paragraph = paragraph_template.format(
                self.kept(1, self.wordiness, 0.85)
            )
            return first_paragraph + self.some(
                lambda: self.block(paragraph_template), 0, max_extra_blocks
            )

        if self.chance(0.25):
            section_template = self.box("", "{}", "section")
            separator = self.maybe(0.6 * (self.named == 1), self.advert)
            body = self.maybe(0.4, lambda: generate_blocks(0))
            body += separator.join(
                section_template.format(generate_blocks(5))
                for _ in range(self.random.randint(2, 4))
            )
        else:
            body = generate_blocks(self.random.choice([0, 1, 3, 5, 12, 30]))
        body += self.maybe(0.2, self.related)
        body = self.box("content", body, "div") if self.chance(0.35) else body
        body += self.maybe(0.25, self.related) + self.maybe(0.2, self.comments)
        body += self.maybe(
            0.2 * (self.semantic == 1), lambda: f"<footer>{self.blurb()}</footer>"
        )
        if self.unmarked_content and self.flat:
            return f"<br>{header}{body}<hr>"
        tag = self.random.choice(["article", "article", "article", "main"])
        if self.chance(0.12):
            self.above_columns, header = self.box("", header, "section"), ""
        return (
            header + self.box("content", body, tag)
            if self.chance(0.1)
            else self.box("content", header + body, tag)
        )

    def html(self) -> str:
        logo_template = self.random.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                '<a href="/">{}</a>',
                "<div>{}</div>",
                "<h1>{}</h1>",
            ]
        )
        menu = (
            self.box("furniture", self.links(), "nav")
            if self.chance(0.9)
            else self.links() + "<hr>"
        )
        brand = logo_template.format(self.site) + self.maybe(
            0.3, lambda: self.blurb(14)
        )
        header_variants = (
            self.box("top", brand + menu, "header"),
            self.box("top", brand, "header") + menu,
            menu,
        )
        header = self.maybe(0.95, lambda: self.random.choice(header_variants))
        header = self.maybe(0.25, self.notice) + header + self.maybe(0.4, self.advert)

        article = self.maybe(0.96, self.article)
        main_column = self.maybe(0.15, self.related) + article
        main_column += (
            self.maybe(0.2, self.advert)
            + self.maybe(0.4, self.comments)
            + self.maybe(0.25, self.related)
        )
        main_column += self.maybe(0.15, self.teasers)
        main_column = (
            self.box("content", main_column, "main")
            if self.chance(0.4)
            else main_column
        )
        columns = [
            self.maybe(0.2, self.sidebar),
            main_column,
            self.maybe(0.45, self.sidebar),
        ]
        if self.chance(0.05 if self.semantic else 0.3):
            filled_columns = (
                column
                or f"{self.maybe(0.5, self.blurb)}<br>{self.maybe(0.5, self.links)}"
                for column in columns
            )
            cells = (f"<td>{column}</td>" for column in filled_columns)
            top_row, bottom_row = (
                self.maybe(0.5, lambda: f"<tr><td>{self.blurb(15)}</td></tr>")
                for _ in range(2)
            )
            columns = [f"<table>{top_row}<tr>", *cells, f"</tr>{bottom_row}</table>"]
        elif self.chance(0.1):
            columns = ['<div class="layout with-sidebar">', *columns, "</div>"]

        footer_content = self.maybe(0.5, self.links) + self.blurb(
            self.random.choice([12, 30, 70]), self.label("legal")
        )
        plain_footer = f'<hr><p>{self.phrase("legal")} {self.words(1, 6, 0.5)} <a href="/x">{self.words(1, 2)}</a></p>'
        footer = self.maybe(
            0.9,
            lambda: (
                self.box("furniture", footer_content, "footer")
                if self.chance(0.85)
                else plain_footer
            ),
        )
        body = (
            header
            + self.above_columns
            + self.nested("".join(columns), 0.35)
            + self.maybe(0.08, self.comments)
        )
        body = (
            f"<form>{body}</form>"
            if self.chance(0.06)
            else body + self.maybe(0.15, self.form)
        ) + footer
        body = self.nested(body + self.maybe(0.2, self.notice), 0.3)
        body = (
            menu + article + plain_footer
            if self.unmarked_content and self.flat and self.chance(0.4)
            else body
        )
        if self.chance(0.05):
            self.main.clear()
            body = self.some(
                lambda: self.random.choice(["<p>{}</p>", "{}<br>"]).format(
                    self.kept(1, 40, 0.6)
                ),
                1,
                3,
            )
        titles = [self.headline, f"{self.headline} - {self.site}"] * 2 + [
            self.site,
            self.words(2, 8),
        ]
        return f"<html><head><title>{self.random.choice(titles)}</title></head><body>{body}</body></html>"
