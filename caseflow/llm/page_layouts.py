"""Labelled pages to train the text extraction on, put together from usual page parts.

``data-content="1"`` marks an element whose text belongs to the main text, and
``data-content="0"`` one inside it that does not. Words are made up; what the
pages teach is how sites mark and nest their parts, and how much text and how
many links these hold. Names are left out now and then, so that the amount of
text and links counts too.
"""

from __future__ import annotations

import random

#: Tags and names that sites give to the parts around the main text.
AROUND = {
    "menu": ["nav", "nav main-nav", "ul menu", "div navbar", "div navigation", "div top-menu", "ol breadcrumb", "div breadcrumbs", "div nav-links"],
    "header": ["header", "header site-header", "div header", "div masthead", "div branding", "div top-bar"],
    "notice": ["div cookie-notice", "div cookie-banner", "div alert", "div gdpr consent", "div notice", "div paywall message", "div popup modal", "aside notice",
               "div disclaimer", "section cookie-consent", "div privacy-notice"],
    "advert": ["div ad", "div ads", "div advert", "aside advertisement", "div sponsored", "div promo", "div banner", "section promotion", "div ad-slot", "ins adsbygoogle"],
    "sidebar": ["aside", "aside sidebar", "div sidebar", "div widget-area", "div right-column side", "section secondary", "div widget"],
    "related": ["div related-posts", "section more-stories", "div recommended", "div teaser-list", "aside related", "div popular trending", "div read-more"],
    "share": ["div share-buttons", "ul social-links", "div sharing social", "div tags", "div author-bio", "div post-navigation"],
    "form": ["form", "form search-form", "form newsletter", "div subscribe newsletter", "form login", "form contact"],
    "comments": ["section comments", "div comment-list", "ol commentlist", "div disqus_thread comments", "div responses", "div reader-comments", "div discussion replies"],
    "footer": ["footer", "footer site-footer", "div footer", "div site-info", "div copyright", "div colophon", "div legal bottom"],
}
MAIN = ["article", "article post", "main", "main content", "div content", "div post-content", "div entry-content", "div article-body", "section story",
        "div text", "div main", "div article", "div post body", "td content", "div story-body"]
WRAPPERS = ["div wrapper", "div container", "div page", "div row", "div layout", "div", "section", "div site", "div inner"]


class _Maker:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        d = self.draw
        text = [("".join(d.choices("aeioulnrst", k=d.randint(1, 9)))) + d.choices(["", ",", "."], [12, 1, 1])[0] for _ in range(d.randint(low, high))]
        return " ".join(text).capitalize() + d.choice([".", ".", ".", "!", ""])

    def element(self, kind: str, inside: str, mark: str = "") -> str:
        tag, *names = kind.split(" ")
        named = ""
        if names and self.draw.random() < 0.9:
            named = f' {self.draw.choice(["class", "class", "id"])}="{" ".join(names)}"'
        return f"<{tag}{named}{mark}>{inside}</{tag}>"

    def links(self, low: int, high: int) -> str:
        wrap = self.draw.choice(["<li>{}</li>", "{} ", "<span>{}</span> | ", "<p>{}</p>"])
        return "".join(wrap.format(f'<a href="#">{self.words(1, 6)}</a>') for _ in range(self.draw.randint(low, high)))

    def part(self, name: str) -> str:
        d = self.draw
        inside = {
            "menu": lambda: d.choice(["<ul>{}</ul>", "{}"]).format(self.links(3, 12)),
            "header": lambda: f'<a href="/">{self.words(1, 3)}</a>' + d.choice(["", f"<p>{self.words(3, 9)}</p>", self.links(2, 6), f"<h1>{self.words(1, 3)}</h1>"]),
            "notice": lambda: d.choice(["{}", "<p>{}</p>"]).format(self.words(5, 45)) + d.choice(["", "<button>Ok</button>", '<a href="#">More</a>']),
            "advert": lambda: d.choice(["{}", "<p>{}</p>", '<a href="#">{}</a>']).format(self.words(3, 30)),
            "sidebar": lambda: f"<h3>{self.words(1, 3)}</h3>" + d.choice([self.links(3, 9), f"<p>{self.words(5, 50)}</p>", f"<p>{self.words(5, 30)}</p>{self.links(1, 5)}"]),
            "related": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<article><h4><a href="#">{self.words(3, 9)}</a></h4><p>{self.words(4, 25)}</p></article>' for _ in range(d.randint(1, 5))),
            "share": lambda: d.choice([self.links(2, 6), f"<p>{self.words(4, 30)}</p>{self.links(1, 3)}"]),
            "form": lambda: f"<label>{self.words(1, 6)}</label><input>" + d.choice(["", f"<p>{self.words(4, 20)}</p>", "<select><option>a<option>b</select>"]) + "<button>Send</button>",
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                self.element(d.choice(["div comment", "li comment", "article comment", "div reply"]), f"<b>{self.words(1, 2)}</b><p>{self.words(3, 70)}</p>")
                for _ in range(d.randint(1, 6))),
            "footer": lambda: d.choice(["&copy; ", "", "<p>"]) + self.words(3, 25) + d.choice(["", self.links(2, 8)]),
        }[name]()
        return self.element(d.choice(AROUND[name]), inside, ' data-content="0"')

    def story(self) -> str:
        d = self.draw
        title = f"<h1>{self.words(2, 14)}</h1>"
        blocks = [d.choice(["{}", "{}", "<header>{}</header>"]).format(title)] if d.random() < 0.85 else []
        for _ in range(d.choice([1, 2, 4, 6, 9])):
            blocks.append(d.choices(
                [f"<p>{self.words(20, 120)}</p>", f"<p>{self.words(1, 20)}</p>", f"<h2>{self.words(1, 8)}</h2>",
                 "<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(d.randint(2, 6))) + "</ul>", f"<blockquote>{self.words(5, 40)}</blockquote>",
                 f'<p>{self.words(5, 50)} <a href="#">{self.words(1, 5)}</a> {self.words(5, 30)}</p>', f"<div>{self.words(10, 90)}</div>",
                 "<table>" + "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" for _ in range(3)) + "</table>",
                 f"<figure><img><figcaption>{self.words(3, 15)}</figcaption></figure>", f"<pre>{self.words(5, 40)}</pre>", f"{self.words(10, 60)}<br><br>"],
                [9, 4, 2, 1, 1, 2, 1, 0.5, 0.5, 0.3, 1])[0])
        if d.random() < 0.25:  # lists, verses and dialogues: many short lines
            blocks += [f"<p>{self.words(1, 7)}</p>" for _ in range(d.randint(5, 50))]
        for name in d.sample(["advert", "related", "share", "form", "comments", "notice", "menu"], d.choice([0, 0, 1, 2])):
            blocks.insert(len(blocks) if name == "comments" else d.randint(0, len(blocks)), self.part(name))
        return self.element(d.choice(MAIN), "".join(blocks), ' data-content="1"')

    def page(self) -> str:
        d = self.draw
        some = [n for n in ("notice", "header", "menu", "advert") if d.random() < 0.5]
        more = [n for n in ("related", "share", "comments", "form", "advert", "notice") if d.random() < 0.35]
        middle = [self.story(), *([self.part("sidebar")] if d.random() < 0.4 else [])]
        d.shuffle(middle)
        body = "".join(middle) + "".join(map(self.part, more))
        for _ in range(d.randint(0, 2)):
            body = self.element(d.choice(WRAPPERS), body)
        body = "".join(map(self.part, some)) + body + (self.part("footer") if d.random() < 0.8 else "")
        if d.random() < 0.3:
            body = self.element(d.choice(WRAPPERS), body)
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 600, seed: int = 1) -> list[str]:
    """``count`` labelled pages; the same ones for the same seed."""
    maker = _Maker(seed)
    return [maker.page() for _ in range(count)]
