"""Generate labelled synthetic training pages by rendering corpus text in random layouts.

Crawled pages are unlabelled, and those whose markup identifies the article are the easy cases.
These layouts range from semantic tags and descriptive class names to generic containers and tables,
so that a block classifier also learns from the structure and order of blocks.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from creditloom.llm.html_blocks import HINT_WORDS

# Prefix for each article block. It is a Unicode noncharacter, so real text has no use for it.
MAIN_TEXT_MARK = "\ufdd0"

# Tags used for each section of a page with semantic markup.
SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "masthead": ("header",),
    "colophon": ("footer",),
    "sidebar": ("aside",),
    "prompt": ("form",),
}

# Typical boilerplate text for the sections around an article.
STOCK_PHRASES = {
    "colophon": (
        "© 2024 All rights reserved.",
        "Copyright © · Privacy policy · Terms of use",
    ),
    "notice": (
        "We use cookies. By continuing you accept them.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored: buy now and save!"),
    "prompt": (
        "Subscribe to our newsletter",
        "Share this article",
        "Sign in",
        "Search",
    ),
    "sidebar": ("Related articles", "Most read", "About the author", "Read more"),
    "comments": ("Comments", "Leave a reply", "Reply", "said:", "wrote 2 days ago"),
}

# Placeholder text used when the corpus has too little prose.
FILLER = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor incididunt ut "
    "labore et dolore magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation ullamco."
)


class Layout:
    """A random page built from spans of ``words``. Article blocks start with ``MAIN_TEXT_MARK``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        choice = self._random.choice
        self._semantic = choice([0, 0, 0.5, 1, 1])
        self._telling = choice([0, 0.7, 1, 1])
        self._paragraph = choice(
            ["<p>{}</p>"] * 5 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        self._starts: dict[str, tuple[str, str]] = {}

    def html(self) -> str:
        """Render the full page as HTML."""
        headline = self._phrase(1, 12)
        comments = self._comments() if self._chance(0.5) else ""
        inline_comments = comments if self._chance(0.25) else ""
        main_column = self._article(headline) + inline_comments
        is_table = self._chance(0.15)
        if not self._chance(0.5 if is_table else 0.05):
            main_column = self._box("content", main_column)
        main_column += self._some(0.2, self._prompt, self._advert, self._sidebar)
        main_column += "" if inline_comments else comments
        side_columns = self._some(0.5, self._sidebar), self._some(0.1, self._menu)
        columns = [self._wrapped(main_column), *side_columns][
            :: -1 if self._chance(0.4) else 1
        ]
        header = self._some(0.6, self._masthead, self._menu)
        header += self._some(0.3, self._notice, self._advert)
        footer = self._some(0.2, self._advert, self._prompt) + self._some(
            0.8, self._colophon
        )
        if is_table:
            last_row = self._random.choice([footer, *[self._saying("colophon")] * 3])
            rows = "<tr><td>".join([header, "<td>".join(columns), last_row])
            body = f"<table><tr><td>{rows}</table>"
        else:
            templates = ["{}"] * 5 + [
                "<div>{}</div>",
                '<div class="sidebar-left">{}</div>',
            ]
            body = (
                header
                + self._random.choice(templates).format("".join(columns))
                + footer
            )
        body += self._some(0.15, self._notice)
        if self._chance(0.05):
            body = self._paragraphs()
        title = self._random.choice(
            [headline, f"{headline} | {self._phrase(1, 2)}", "Home", ""]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self, headline: str) -> str:
        tag = self._random.choice(["h1"] * 6 + ["h2", "h2", "div"])
        heading = (
            f"<{tag}>{MAIN_TEXT_MARK}{headline}</{tag}>" if self._chance(0.8) else ""
        )
        if self._chance(0.15) and self._box("content", "").startswith("<article"):
            heading = f"<header>{heading}</header>"
        sections = [
            self._paragraphs() for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        ]
        if self._chance(0.3):
            templates = [
                "<section>{}</section>",
                "<div>{}</div>",
                '<div class="entry-body">{}</div>',
            ]
            sections = map(self._random.choice(templates).format, sections)
        boilerplate = (
            self._advert,
            self._advert,
            self._prompt,
            self._sidebar,
            self._notice,
            self._menu,
        )
        return heading + "".join(
            section + self._some(0.06, *boilerplate) for section in sections
        )

    def _paragraphs(self) -> str:
        def render_marked(template: str, max_words: int, count: int = 1) -> str:
            texts = (MAIN_TEXT_MARK + self._phrase(1, max_words) for _ in range(count))
            return "".join(map(template.format, texts))

        quote_templates = "<blockquote><p>{}</blockquote>", "<pre>{}</pre>"
        extra_renderers = (
            lambda: render_marked("<h2>{}</h2>", 8),
            lambda: f"<ul>{render_marked('<li>{}</li>', 25, self._random.randint(2, 5))}</ul>",
            lambda: render_marked(self._random.choice(quote_templates), 60),
            lambda: f"<table><tr>{render_marked('<td>{}', 5, 2)}<tr>{render_marked('<td>{}', 5, 2)}</table>",
            lambda: render_marked(
                "<figure><img><figcaption>{}</figcaption></figure>", 15
            ),
            self._advert,
        )
        blocks = []
        for _ in range(1 + int(self._random.expovariate(0.25))):
            text = MAIN_TEXT_MARK + self._prose(
                self._random.choice([12, 60, 150, 150, 400])
            )
            if self._chance(0.15):
                text += f" {self._link()} {self._prose(20)}"
            blocks.append(
                self._paragraph.format(text) + self._some(0.03, *extra_renderers)
            )
        return "".join(blocks)

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _masthead(self) -> str:
        templates = ["<h1>{}</h1>", "<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>"]
        site_name = self._random.choice(templates).format(self._phrase(1, 3))
        tagline = f"<p>{self._prose(20)}</p>" if self._chance(0.4) else ""
        return self._box(
            "masthead", site_name + tagline + self._some(0.4, self._menu, self._prompt)
        )

    def _colophon(self) -> str:
        return self._box(
            "colophon", self._saying("colophon") + self._some(0.4, self._links)
        )

    def _notice(self) -> str:
        return self._box("notice", self._saying("notice") + self._some(0.4, self._link))

    def _advert(self) -> str:
        return self._box("advert", self._saying("advert") + self._some(0.5, self._link))

    def _prompt(self) -> str:
        field = (
            f"<label>{self._phrase(1, 4)}</label><input>" if self._chance(0.7) else ""
        )
        return self._box("prompt", self._saying("prompt") + field)

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            tag = "article" if self._chance(0.3 * self._semantic) else "div"
            return f"<{tag}><h3>{self._link()}</h3><p>{self._prose(40)}</p></{tag}>"

        heading = f"<h3>{self._label('sidebar')}</h3>" if self._chance(0.7) else ""
        body = self._some(
            0.5,
            self._links,
            render_teaser,
            render_teaser,
            lambda: f"<p>{self._prose(70)}</p>",
        )
        return self._box("sidebar", heading + (body or self._links()))

    def _comments(self) -> str:
        choice = self._random.choice
        author_template = choice(
            ["<div>{}</div>", "<b>{}</b> ", "<h4>{}</h4>", "<p><a>{}</a></p>", ""]
        )
        text_template = choice(
            ["<p>{}</p>", "<p>{}</p>", '<div class="text"><p>{}</p></div>', "{}"]
        )
        tag = choice(["div", "div", "li", "article"])
        reply_link = choice(["", "<div><a>Reply</a></div>"])
        css_class = "comment" if self._chance(0.7 * self._telling) else "c"
        thread = f"<h3>{self._label('comments')}</h3>" if self._chance(0.6) else ""
        for _ in range(self._random.randint(1, 7)):
            comment = author_template.format(self._label("comments"))
            comment += text_template.format(self._prose(choice([30, 120])))
            thread += f'<{tag} class="{css_class}">{comment}{reply_link}</{tag}>'
        if css_class == "comment" and self._chance(0.15):
            return thread[thread.index(f"<{tag} class") :]
        return self._box("comments", thread + self._some(0.3, self._prompt))

    def _box(self, section: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in the element this page uses for all sections of the given type."""
        if section not in self._starts:
            is_semantic = section in SEMANTIC_TAGS and self._chance(self._semantic)
            generic_tags = ("div", "div", "div", "section")
            tag = self._random.choice(
                SEMANTIC_TAGS[section] if is_semantic else generic_tags
            )
            is_descriptive = self._chance(self._telling * (0.3 if is_semantic else 1))
            css_class = self._random.choice(HINT_WORDS[section].split())
            css_class = self._random.choice(
                [css_class] * 4 + [f"post-{css_class}", f"{css_class}-content"]
            )
            if tag == "article" and self._chance(0.2):
                css_class += " " + self._random.choice(
                    ["comments-open", "popular", "social"]
                )
            self._starts[section] = tag, (
                css_class if is_descriptive else f"x{len(self._starts)}"
            )
        tag, css_class = self._starts[section]
        if (
            "<" not in inner_html
            and not css_class.startswith("x")
            and self._chance(0.2)
        ):
            tag = "p"
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.4 * self._semantic):
            return f"<main>{inner_html}</main>"
        element_id = "content" if self._chance(0.5 * self._telling) else "column"
        return (
            f'<div id="{element_id}">{inner_html}</div>'
            if self._chance(0.4)
            else inner_html
        )

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 7))]
        if self._chance(0.35):
            return f"<div>{self._random.choice([' ', ' | ']).join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self) -> str:
        return f" <a>{self._phrase(1, self._random.choice([1, 2, 8]))}</a>"

    def _saying(self, section: str) -> str:
        stock_phrase = self._random.choice(STOCK_PHRASES[section])
        text = self._random.choice(
            [stock_phrase, self._prose(50), f"{stock_phrase} {self._prose(30)}"]
        )
        return f"<p>{text}</p>" if self._chance(0.4) else text

    def _label(self, section: str) -> str:
        return self._random.choice([*STOCK_PHRASES[section], *[self._phrase(1, 4)] * 3])

    def _prose(self, max_words: int) -> str:
        return self._phrase(1, max_words).rstrip(".,") + (
            "." if self._chance(0.85) else ""
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(max(1, len(self._words) - max_words))
        return escape(
            " ".join(
                self._words[start : start + self._random.randint(min_words, max_words)]
            )
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        """Call each renderer with the given ``probability`` and join the output in random order."""
        selected = [render for render in renderers if self._chance(probability)]
        return "".join(
            render() for render in self._random.sample(selected, len(selected))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
