"""Synthetic labelled pages for training the default model: common layouts with filler text.

The model uses structure and a few stock phrases but no vocabulary, so the filler can be nonsense.
Page sections are marked by semantic tags, by class names, or not at all.
"""

import random

_SYLLABLES = "ka lo mi nu ra se ti vo an el is or".split()
# Placeholder text for boilerplate notices.
_NOTICES = (
    "We use cookies.",
    "Subscribe now.",
    "Advertisement",
    "© All rights reserved.",
    "",
    "",
)


def generate_labelled_page(seed: int) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    generator = _PageGenerator(random.Random(seed))
    return generator.html(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, draw: random.Random):
        self.draw, self.main_blocks = draw, []
        self.markings = draw.choice(
            [["tag"], ["name"], ["none"], ["tag", "name", "none"]]
        )
        self.title = self.words(2, 12)
        self.paragraph_words = draw.choice([8, 30, 80, 150])

    def html(self) -> str:
        if self.chance(0.05):
            return self.article()
        if self.chance(0.03):
            return self.part(self.main("p", self.prose(1, 40)), "article", "post")
        if self.chance(0.03):
            return self.draw.choice([self.menu, self.footer, self.form, self.notice])()
        before = self.some(
            0.5, self.header, self.menu, self.notice, self.advert, self.form
        )
        after = self.some(0.4, self.comments, self.related, self.form, self.advert)
        content = (
            self.article() + after
            if "none" in self.markings or self.chance(0.9)
            else ""
        )
        if self.chance(0.5):
            content = self.part(content, "main", "content")
        columns = [content, self.sidebar() if content and self.chance(0.6) else ""]
        self.draw.shuffle(columns)
        row_template = self.draw.choice(
            ["{}{}", "{}{}", "<div>{}{}</div>", "<table><td>{}<td>{}</table>"]
        )
        body = (
            before
            + row_template.format(*columns)
            + self.some(0.6, self.footer, self.notice)
        )
        if self.chance(0.08):
            rows = before, "<td>".join(columns), self.small_print()
            body = f"<table>{''.join(f'<tr><td>{cells}' for cells in rows)}</table>"
        template = self.draw.choice(
            ["{}"] * 6 + ["<div id=page>{}</div>", "<form>{}</form>"]
        )
        return f"<title>{self.title if self.chance(0.7) else ''} - Site</title>{template.format(body)}"

    def article(self) -> str:
        heading_tag = self.draw.choice(["h1"] * 7 + ["h2", "", ""])
        header = self.main(heading_tag, self.title) if heading_tag else ""
        if header and self.chance(0.3):
            header += self.some(0.5, self.byline)
            header = (
                f"<header>{header}</header>"
                if self.markings == ["tag"]
                else f"<div>{header}</div>"
            )
        tag = self.draw.choice(["p"] * 8 + ["div", ""])
        if self.chance(0.2):
            section_tag = self.draw.choice(["section", "div"])
            sections = range(self.draw.randint(2, 5))
            body = "".join(
                f"<{section_tag}>{self.subheading()}{self.body(tag)}</{section_tag}>"
                for _ in sections
            )
        elif self.chance(0.15):
            body = self.inset().join(
                f"<div class=x>{self.body(tag)}</div>" for _ in range(2)
            )
        else:
            body = self.body(tag)
        if self.chance(0.35):
            body = self.part(body, "div", "entry-content")
        boilerplate = self.some(
            0.15, self.byline, self.menu, lambda: self.comments(marked=True)
        )
        if self.chance(0.07):
            return header + body
        return self.part(
            header + body + boilerplate, "article", self.draw.choice(["post", "story"])
        )

    def body(self, tag: str) -> str:
        blocks = []
        for _ in range(self.draw.choice([1, 2, 3, 5, 9])):
            text = self.prose(1, self.paragraph_words)
            if self.chance(0.08):
                text = self.draw.choice(
                    [self.words(1, 6), f"{text} said", f"{text} {_NOTICES[3]}"]
                )
            blocks.append(self.main(tag, text))
            blocks.append(
                self.some(0.06, self.subheading, self.listing, self.quote, self.inset)
            )
        return "".join(blocks)

    def main(self, tag: str, text: str) -> str:
        """Record a block as main text and render it, occasionally adding a link."""
        self.main_blocks.append(text)
        words = text.split(" ")
        if len(words) > 4 and self.chance(0.2):
            num_linked = self.draw.randint(1, min(len(words) - 1, 8))
            text = f"<a href=/>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}"
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<br><br>"

    def subheading(self) -> str:
        return self.main("h2", self.words(1, 7))

    def listing(self) -> str:
        count = self.draw.randint(2, 6)
        max_words = self.draw.choice([3, 12])

        def render_items(tag: str, num_items: int) -> str:
            return "".join(
                self.main(tag, self.words(1, max_words)) for _ in range(num_items)
            )

        if self.chance(0.5):
            return f"<ul>{render_items('li', count)}</ul>"
        num_columns = self.draw.randint(2, 4)
        return f"<table>{''.join('<tr>' + render_items('td', num_columns) for _ in range(count))}</table>"

    def quote(self) -> str:
        return self.main(
            self.draw.choice(["blockquote", "pre", "figcaption"]), self.prose(3, 40)
        )

    def inset(self) -> str:
        aside = self.part(f"<p>{self.prose(3, 50)}</p>", "aside", "promo", marked=True)
        return self.draw.choice(
            [aside, self.advert(marked=True), self.related(), self.form()]
        )

    def byline(self) -> str:
        tag = self.draw.choice(["p", "div"])
        return f"<{tag} class=byline>{self.words(2, 6)}</{tag}>"

    def header(self) -> str:
        name_template = self.draw.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<a href=/>{}</a>"]
        )
        extra = self.some(0.5, self.menu, lambda: f"<p>{self.prose(3, 14)}</p>")
        return self.part(
            name_template.format(self.words(1, 3)) + extra, "header", "site-header"
        )

    def menu(self) -> str:
        return self.part(self.links(2), "nav", "main-menu")

    def related(self) -> str:
        return self.part(
            f"<h3>{self.words(1, 3)}</h3>{self.links(9)}", "aside", "related-posts"
        )

    def sidebar(self) -> str:
        def render_blurb() -> str:
            return f"<h3>{self.words(1, 3)}</h3><p>{self.prose(5, 60)}</p>"

        return self.part(
            self.some(0.6, render_blurb, self.related, self.advert), "aside", "sidebar"
        )

    def notice(self) -> str:
        text = f"{self.prose(3, 25)} {self.draw.choice(_NOTICES[:2])}"
        template = self.draw.choice(["{}", "<p>{}</p>", "<p>{}</p><button>OK</button>"])
        return self.part(template.format(text), "div class=notice", "cookie-text")

    def advert(self, marked: bool = False) -> str:
        template = self.draw.choice(["{}", "<p>{}</p>", "<a href=/>{}</a>"])
        return self.part(
            template.format(self.prose(2, 30)), "div class=ad", "sponsored", marked
        )

    def form(self) -> str:
        return f"<form><p>{self.prose(2, 25)}</p><input><button>Go</button></form>"

    def footer(self) -> str:
        return self.part(
            f"{self.some(0.5, self.menu)}<p>{self.small_print()}", "footer", "footer"
        )

    def small_print(self) -> str:
        return f"{self.draw.choice(_NOTICES[3:])} {self.prose(2, 25)}"

    def comments(self, marked: bool = False) -> str:
        tag = self.draw.choice(["div", "div", "li", "article"])
        class_attr = (
            self.draw.choice(["", " class=comment-body"])
            if "none" not in self.markings
            else ""
        )
        author_template = self.draw.choice(
            ["<div>{} wrote:</div>", "<a href=/>{}</a>", "<b>{}</b>", ""]
        )
        comments_html = "".join(
            f"<{tag}{class_attr}>{author_template.format(self.words(1, 2))}<p>{self.prose(2, 70)}</p></{tag}>"
            for _ in range(self.draw.choice([1, 2, 4, 10]))
        )
        heading = self.draw.choice(
            ["<h3>Comments</h3>", f"<h2>{self.words(1, 2)}</h2>", ""]
        )
        return self.part(
            heading + comments_html, "section id=comments", "comments", marked
        )

    def links(self, max_words: int) -> str:
        item_template, list_template = self.draw.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "{}")]
        )
        count = self.draw.randint(2, 6)
        anchors = (f"<a href=/>{self.words(1, max_words)}</a>" for _ in range(count))
        return list_template.format("".join(map(item_template.format, anchors)))

    def part(
        self, inner_html: str, tag: str, class_name: str, marked: bool = False
    ) -> str:
        """Wrap a page section in a semantic tag, a div with a descriptive class, or a generic div."""
        markup_style = self.draw.choice(["tag", "name"] if marked else self.markings)
        generic_tag = self.draw.choice(
            ["div", f"div class=x{self.draw.randrange(999)}"]
        )
        start_tag = {
            "tag": tag,
            "name": f"div class={class_name}",
            "none": generic_tag,
        }[markup_style]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + "." * self.chance(0.85)

    def words(self, min_words: int, max_words: int) -> str:
        count = self.draw.randint(min_words, max_words)
        return " ".join(
            map("".join, zip(*(self.draw.choices(_SYLLABLES, k=count) for _ in "abc")))
        )
