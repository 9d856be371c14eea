"""Synthetic labelled pages for an unlabelled crawl, generated by placing its own text in random layouts.

Each example is assembled from blocks designated as either article content or boilerplate, so its label is known by
construction. The markup is deliberately as noisy as on the web. Boilerplate may have a semantic tag, an explicit name,
an ambiguous name or no marker at all, and parts of the article may have names that look like boilerplate.
"""

from html import escape
from random import Random

from tarmac.llm.page_trees import BOILERPLATE_NAMES, AMBIGUOUS_NAMES

_MAX_BLOCK_LENGTH = 2000


class ExamplePage:
    """A synthetic page built from text ``blocks``, exposing ``html`` and ``main_text``. Deterministic for a given seed."""

    def __init__(self, blocks: list[str], seed: int):
        self._dice, self._article = Random(seed), []
        self._blocks = [
            block[:_MAX_BLOCK_LENGTH].strip()
            for block in self._dice.choices(blocks, k=30)
        ]
        self._words = [word[:12] for block in self._blocks for word in block.split()]
        self._care = self._dice.choice([0, 0.7, 1, 1])

        article = self._story()
        if self._chance(0.7 * self._care):
            article = self._wrap(
                article, self._dice.choice(["article", "article", "main"])
            )
        elif self._chance(0.9) or self._care < 1:
            article = self._wrap(
                article, "div class=content" if self._chance(self._care) else "div"
            )
        sidebar = "".join(
            self._surrounding(part)
            for part in (self._replies(), self._box())
            if self._chance(0.4)
        )
        body = (
            self._wrap(article + sidebar, "div")
            if self._chance(0.4)
            else article + sidebar
        )
        header = self._surrounding(self._links()) + self._surrounding(
            self._text(3, 25)
        ) * self._chance(0.6)
        self.html = (
            header
            + body
            + self._surrounding(self._dice.choice([self._text(3, 30), self._box()]))
        )
        self.main_text = "\n".join(self._article)

    def _story(self) -> str:
        paragraph_tag = "div" if self._chance(0.1) else "p"
        headline = self._wrap(self._keep(self._phrase(1, 10)), "h1")
        if self._chance(0.2):
            headline = self._wrap(headline, "div")
        leading_boilerplate = self._inserted(
            self._dice.choice([self._links(), self._text(2, 12)]), 0.35
        )

        body = self._paragraphs(paragraph_tag, 40 if self._chance(0.05) else 6)
        for _ in range(self._dice.choice([0, 0, 1, 2])):
            body += self._inserted(self._box(), 0.5) + self._section(paragraph_tag)
        if self._chance(0.35):
            body = self._wrap(
                body, f"div class={self._half_name()}" if self._chance(0.5) else "div"
            )
        for _ in range(self._dice.randrange(6) * self._chance(0.1)):
            body = self._wrap(body, "div")
        return (
            headline
            + leading_boilerplate
            + body
            + self._inserted(self._box(), 0.3)
            + self._inserted(self._replies(), 0.2)
        )

    def _section(self, paragraph_tag: str) -> str:
        """Generate an article section, often with a topic id that resembles boilerplate (markets, cookies, forms)."""
        heading = self._keep(self._phrase(1, 4))
        anchor = f" id={self._half_name()}" * self._chance(0.6)
        if self._chance(0.4):
            return self._wrap(heading, f"h2{anchor}") + self._paragraphs(
                paragraph_tag, 3
            )
        wrapper = self._dice.choice(["section", "section", "div"])
        return self._wrap(
            self._wrap(heading, "h2") + self._paragraphs(paragraph_tag, 3),
            wrapper + anchor,
        )

    def _paragraphs(self, tag: str, max_paragraphs: int) -> str:
        texts = [
            self._phrase(25, 90),
            *self._dice.choices(self._blocks, k=self._dice.randrange(max_paragraphs)),
        ]
        markup = "".join(
            self._wrap(self._keep(text), tag)
            for text in self._dice.sample(texts, len(texts))
        )
        if self._chance(0.3):
            markup += self._wrap(self._keep(self._phrase(1, 2)), tag)
        if self._chance(0.15):
            markup += self._wrap(
                "".join(
                    self._wrap(self._keep(self._phrase(1, 12)), "li") for _ in range(3)
                ),
                "ul",
            )
        return markup

    def _inserted(self, boilerplate: str, probability: float) -> str:
        """Randomly emit in-article boilerplate. It always has a tag or class marker, since the site has to style it."""
        return self._wrap(boilerplate, self._clutter_tag(0.7)) * self._chance(
            probability
        )

    def _surrounding(self, boilerplate: str) -> str:
        return self._wrap(
            boilerplate, self._clutter_tag(0.25) if self._chance(self._care) else "div"
        )

    def _clutter_tag(self, ambiguous_probability: float) -> str:
        if self._chance(ambiguous_probability):
            return f"div class={self._half_name()}"
        return self._dice.choice(
            ["aside", f"div class={self._dice.choice(sorted(BOILERPLATE_NAMES))}"]
        )

    def _half_name(self) -> str:
        return f"{self._dice.choice(sorted(AMBIGUOUS_NAMES))}-part"

    def _box(self) -> str:
        """Generate an advert, a notice or a list of teasers."""
        content = self._dice.choice(
            [self._links(), self._text(2, 35), self._wrap(self._text(4, 35), "p")]
        )
        if self._chance(0.15):
            return self._wrap(
                self._wrap(self._text(1, 3), "h2") + self._links(),
                f"section id={self._half_name()}",
            )
        return self._wrap(self._text(1, 3), "h4") * self._chance(0.25) + content

    def _links(self) -> str:
        links = (
            self._wrap(self._text(1, self._dice.choice([2, 9])), "a")
            for _ in range(self._dice.randint(2, 6))
        )
        return self._wrap("".join(self._wrap(link, "li") for link in links), "ul")

    def _replies(self) -> str:
        tag = self._dice.choice(["li", "div"])
        has_author = self._chance(0.6)
        count = self._dice.choice([1, 2, 3, 8])
        replies = (
            self._text(1, 4) * has_author + self._wrap(self._text(3, 50), "p")
            for _ in range(count)
        )
        return "".join(self._wrap(reply, tag) for reply in replies)

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._dice.choices(self._words, k=self._dice.randint(min_words, max_words))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(self._phrase(min_words, max_words))

    def _keep(self, block: str) -> str:
        self._article.append(block)
        return escape(block)

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

    @staticmethod
    def _wrap(content: str, tag: str) -> str:
        return f"<{tag}>{content}</{tag.split()[0]}>"
