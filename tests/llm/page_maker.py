"""Generate synthetic web pages in varied layouts, each paired with its expected article text."""

from __future__ import annotations

from random import Random

from tests.llm.helpers import prose

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "story": "article",
}


class PageBuilder(Random):
    """Random page generator. `style` sets the markup: `semantic` tags, `named` or `cryptic` classes, or `bare` divs."""

    def __init__(self, seed: int, style: str):
        super().__init__(seed)
        self.style = style

    def page(self) -> tuple[str, str]:
        article_html, text = self.story()
        sections = [
            article_html + self.maybe(self.comments()),
            self.maybe(self.sidebar()),
        ]
        self.shuffle(sections)
        columns = self.choice(["{}", "<div>{}</div>"]).format("".join(sections))
        header = self.part(
            "header",
            self.choice(["<h1>Site</h1>", '<a href="/">Site</a>'])
            + self.maybe(self.text(6)),
        )
        notice = self.part(
            "cookie-notice",
            f"<p>{self.text(35)} <a href=/more>More</a></p><button>OK</button>",
        )
        footer = self.part(
            "footer", self.maybe(self.links()) + f"<p>&copy; {self.text(25)}</p>"
        )
        top = (
            self.maybe(notice)
            + header
            + self.part("menu", self.links())
            + self.maybe(self.part("ad", self.text(20)))
        )
        return (
            f"<html><head><title>Title</title></head><body>{top}{columns}{footer}</body></html>",
            text,
        )

    def story(self) -> tuple[str, str]:
        paragraph = self.choice(
            ["<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        extras = [
            "<h2>{}</h2>",
            "<blockquote><p>{}</p></blockquote>",
            "<ul><li>{}</li></ul>",
        ]
        blocks = [
            (self.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>"]), self.text(8))
        ]
        for _ in range(self.randint(1, 9)):
            blocks += [(self.choice(extras), self.text(10))] * (self.random() < 0.3) + [
                (paragraph, self.text(120))
            ]
        headline, *body = (template.format(text) for template, text in blocks)
        body_html = self.choice(["{}", "{}", "<div>{}</div>"]).format("\n".join(body))
        return self.part("story", headline + body_html), "\n\n".join(
            text for _, text in blocks
        )

    def comments(self) -> str:
        template = self.choice(
            [
                "<div><b>Name</b><p>{}</p><a href=/r>Reply</a></div>",
                "<div><p>{}</p></div>",
                "<p>{}</p>",
            ]
        )
        comments_html = "".join(
            template.format(self.text(60)) for _ in range(self.randint(1, 8))
        )
        return self.part("comments", self.maybe("<h3>Remarks</h3>") + comments_html)

    def sidebar(self) -> str:
        return self.part(
            "sidebar",
            f"<h3>More</h3>{self.maybe(f'<p>{self.text(40)}</p>')}{self.links()}",
        )

    def links(self) -> str:
        outer, inner = self.choice([("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | ")])
        return outer.format(
            "".join(
                inner.format(f"<a href=/x>{self.text(4)}</a>")
                for _ in range(self.randint(3, 9))
            )
        )

    def part(self, section: str, content: str) -> str:
        if self.style == "semantic" and (tag := _SEMANTIC_TAGS.get(section)):
            return f"<{tag}>{content}</{tag}>"
        class_attr = {"cryptic": f' class="x{self.randrange(999)}"', "bare": ""}.get(
            self.style, f' class="{section}"'
        )
        return f"<div{class_attr}>{content}</div>"

    def text(self, max_words: int) -> str:
        return prose(self.randrange(10**9), self.randint(max_words // 4, max_words))

    def maybe(self, html: str) -> str:
        return self.choice([html, html, ""])
