"""Generate random web pages with known article text. All sites, adverts and reader comments are synthetic."""

from __future__ import annotations

import random

from tests.llm.corpus import random_text

# How page sections are marked up: semantic elements, descriptive class names, opaque class names, or no labels.
MARKUP_STYLES = ("elements", "names", "codes", "none")
_ELEMENTS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


def random_page(seed: int, markup_style: str) -> tuple[str, str]:
    """Return a random HTML page and its expected article text."""
    generator = _SiteGenerator(random.Random(seed), markup_style)
    return generator.page(), "\n".join(generator.told)


class _SiteGenerator:
    def __init__(self, rng: random.Random, markup_style: str):
        self.draw = rng
        self.marking = markup_style
        self.told = []
        self.codes = {}
        self.logo, self.headline = rng.choice(
            [("div", "h1"), ("div", "h1"), ("h1", "h1"), ("h1", "h2"), ("p", "h2")]
        )

    def page(self) -> str:
        header = self.part(
            "header",
            f"<{self.logo}>{self.link()}</{self.logo}><p>{self.words(3, 8)}</p>",
        )
        notice = self.part(
            "cookie-notice",
            f"<p>{self.words(15, 40)} {self.link()}</p><button>OK</button>",
        )
        footer = self.part(
            "footer", f"{self.maybe(self.menu())}<p>&copy; 2020 {self.words(4, 30)}</p>"
        )
        columns = [self.main(), self.maybe(self.sidebar())]
        self.draw.shuffle(columns)
        content = self.draw.choice(
            ["{}{}", "<div>{}{}</div>", "<table><tr><td>{}<td>{}</table>"]
        ).format(*columns)
        sections = [header, self.menu(), self.maybe(self.advert()), content, footer]
        sections.insert(self.draw.choice([0, 2, 5]), self.maybe(notice))
        return f"<html><head><title>{self.words(2, 5)}</title></head><body>{''.join(sections)}</body></html>"

    def main(self) -> str:
        headline = self.block(self.headline, 2, 9)
        blocks = [
            self.block("p", 25, 90),
            *(self.passage() for _ in range(self.draw.choice([0, 1, 3, 8, 20]))),
        ]
        blocks.insert(self.draw.randint(1, len(blocks)), self.maybe(self.advert(), 0.3))
        body = self.draw.choice(["{}", "{}", self.part("post-body", "{}")]).format(
            "".join(blocks)
        )
        comments = self.maybe(self.comments())
        if self.draw.random() < 0.25:
            return self.part("post", headline + body + comments)
        return self.draw.choice(["{}", "<div>{}</div>"]).format(
            self.part("post", headline + body) + comments
        )

    def passage(self) -> str:
        kind = self.draw.choices(
            ["long", "short", "section", "list", "quote"], [10, 3, 2, 1, 1]
        )[0]
        if kind == "section":
            return self.block("h2", 1, 6) + self.block("p", 10, 90)
        if kind == "list":
            return f"<ul>{''.join(self.block('li', 1, 12) for _ in range(3))}</ul>"
        if kind == "quote":
            return f"<blockquote>{self.block('p', 5, 40)}</blockquote>"
        return self.block("p", 15, 120) if kind == "long" else self.block("p", 1, 6)

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        self.told.append(self.words(min_words, max_words))
        styles = self.draw.choices(
            ["{}", "<b>{}</b>", "<a href=/x>{}</a>"], [40, 1, tag == "p"], k=max_words
        )
        return (
            f"<{tag}>{' '.join(map(str.format, styles, self.told[-1].split()))}</{tag}>"
        )

    def comments(self) -> str:
        author = self.draw.choice(
            [
                "<a href=/u>{}</a> 3 May",
                "<b>{}</b>",
                "<p><b>{}</b> said:</p>",
                "<h4>{}</h4>",
            ]
        )
        template = f"{author}<p>{{}}</p>{self.maybe(self.link())}"
        comments = [
            template.format(self.words(1, 2), self.words(5, 70))
            for _ in range(self.draw.choice([1, 2, 4, 12]))
        ]
        heading = self.maybe(f"<h3>{self.words(1, 2)}</h3>")
        return self.part(
            "comments",
            heading + "".join(self.part("comment", comment) for comment in comments),
        )

    def sidebar(self) -> str:
        teasers = "".join(
            f"<div><h4>{self.link()}</h4><p>{self.words(8, 30)}</p></div>"
            for _ in range(3)
        )
        about = f"<h3>{self.words(1, 2)}</h3><p>{self.words(10, 60)}</p>"
        return self.part(
            "sidebar", self.maybe(about) + self.menu() + self.maybe(teasers)
        )

    def advert(self) -> str:
        return self.part(
            "ad", f"{self.maybe('<img src=a.png>')}{self.words(4, 20)} {self.link()}"
        )

    def menu(self) -> str:
        entries = "".join(
            f"<li>{self.link()}</li>" for _ in range(self.draw.randint(3, 9))
        )
        return self.part("menu", f"<ul>{entries}</ul>")

    def part(self, name: str, content: str) -> str:
        if self.marking == "elements" and name in _ELEMENTS:
            return f"<{_ELEMENTS[name]}>{content}</{_ELEMENTS[name]}>"
        css_class = {
            "codes": f"c{self.codes.setdefault(name, len(self.codes))}",
            "none": "",
        }.get(self.marking, name)
        return f'<div class="{css_class}">{content}</div>'

    def link(self) -> str:
        return f"<a href=/x>{self.words(1, 3)}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        return random_text(self.draw, self.draw.randint(min_words, max_words))

    def maybe(self, markup: str, probability: float = 0.6) -> str:
        return markup if self.draw.random() < probability else ""
