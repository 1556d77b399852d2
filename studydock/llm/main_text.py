"""Extract the main content of a web page by scoring its DOM tree.

Elements whose tag, role, class or heading marks them as boilerplate are excluded. Each remaining
paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. An element's score is then discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to continue the article.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from studydock.llm.batches import with_text_columns
from studydock.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, and words in a class, id or role, that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer form header label menu nav object search
    select svg template video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer discussion disqus foot footer gdpr header login masthead menu menubar modal
    nav navbar navigation newsletter notice overlay pager pagination popup promo recommended related
    replies reply respond responses share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar trending widget""".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)

# Words that form compounds with boilerplate words, as in `topnav` and `commentlist`.
LAYOUT_WORDS = frozenset(
    """area bar block bottom box container form global item left links list main page panel reader
    right section side site slot sub top unit user wrap wrapper""".split()
)

# Elements that contain paragraphs but are never article candidates themselves.
ARTICLE_PART_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre tbody tr ul".split()
)

# Weights for propagating a paragraph's score to its container and successive ancestors.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25

# A sibling needs this fraction of the top score or, for a plain paragraph, this many characters.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_CHARS = 80

MAX_LINK_DENSITY = 0.5

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER = re.compile(r"(?:has|with|without|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_NAME = re.compile(
    "(?:{0})?(?:{1}){{1,2}}(?:{0})?".format(
        "|".join(LAYOUT_WORDS), "|".join(BOILERPLATE_WORDS)
    )
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)"
)


class _Paragraph(NamedTuple):
    element: int
    text: str
    linked: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or overwrite a `text` column with the main content of each page's `html`.

    Character references are decoded, whitespace within each block is collapsed, and blocks are
    joined with a space in document order. Each row is parsed independently and in full, even if
    long, deeply nested or malformed. Null, empty and boilerplate-only pages yield an empty string.
    """

    def extract_batch(sources: list[bytes]) -> list[list[str]]:
        return [[main_text(source.decode(errors="replace")) for source in sources]]

    return with_text_columns(
        pages, "html", extract_batch, pa.schema({"text": pa.string()})
    )


def main_text(source: str) -> str:
    return " ".join(paragraph.text for paragraph in _ScoredPage(Page(source)).article())


class _ScoredPage:
    def __init__(self, page: Page):
        self.tags = [element.tag for element in page.elements]
        self.parents = [element.parent for element in page.elements]
        self.looks = [(element.tag, element.attributes) for element in page.elements]
        self.hints = [_score_markup(element) for element in page.elements]
        self.paragraphs = list(self._paragraphs(page))
        self.chars = self._totals(
            (para.element, len(para.text)) for para in self.paragraphs
        )
        self.linked = self._totals(
            (para.element, para.linked) for para in self.paragraphs
        )
        self.scores = self._scores()

    def article(self) -> list[_Paragraph]:
        if not self.scores:
            return []
        selected = self._with_siblings(self._best())
        is_content = []
        for element, parent in enumerate(self.parents):
            in_content = (
                parent >= 0 and is_content[parent] and not self._is_link_list(element)
            )
            is_content.append(element in selected or in_content)
        return [
            paragraph for paragraph in self.paragraphs if is_content[paragraph.element]
        ]

    def _paragraphs(self, page: Page) -> Iterator[_Paragraph]:
        """Yield the page's non-empty text blocks with boilerplate removed."""
        is_boilerplate = self._furniture(page)
        in_link = [False]
        for tag, parent in zip(self.tags[1:], self.parents[1:], strict=True):
            in_link.append(tag == "a" or in_link[parent])
        for block in page.blocks:
            pieces = [piece for piece in block.pieces if not is_boilerplate[piece[0]]]
            if text := " ".join("".join(piece for _, piece in pieces).split()):
                link_chars = sum(
                    len(piece.strip()) for i, piece in pieces if in_link[i]
                )
                yield _Paragraph(block.element, text, min(link_chars, len(text)))

    def _furniture(self, page: Page) -> list[bool]:
        """Flag each element that is marked as boilerplate or has a boilerplate ancestor.

        An `article` containing the title is exempt, as is its header. So is a wrapper, such as a
        form or `sidebar-layout`, that contains the title and most of the page, or the whole page.
        """
        chars = self._totals(
            (i, len(text)) for block in page.blocks for i, text in block.pieces
        )
        titles = self._totals(
            (i, tag in ("h1", "main")) for i, tag in enumerate(self.tags)
        )
        headings = self._totals(
            (i, tag in HEADING_TAGS) for i, tag in enumerate(self.tags)
        )
        landmarks = self._totals(
            (i, tag in ("nav", "footer")) for i, tag in enumerate(self.tags)
        )
        comment_starts = self._comment_starts(page, chars)
        is_boilerplate, in_article = [False], [False]
        for element in range(1, len(self.tags)):
            tag, parent = self.tags[element], self.parents[element]
            if is_marked := self.hints[element] < 0:
                has_most = titles[element] and (
                    tag == "article" or 2 * chars[element] > chars[0]
                )
                has_all = landmarks[element] and chars[element] == chars[0]
                is_wrapper = tag in ("article", "div", "form", "section") and (
                    has_most or has_all
                )
                has_heading = in_article[parent] and headings[element]
                is_marked = not (
                    is_wrapper or (has_heading and _is_header(*self.looks[element]))
                )
            is_comment = parent in comment_starts and element >= comment_starts[parent]
            is_boilerplate.append(is_boilerplate[parent] or is_marked or is_comment)
            in_article.append(in_article[parent] or tag in ARTICLE_TAGS)
        return is_boilerplate

    def _comment_starts(self, page: Page, chars: list[int]) -> dict[int, int]:
        """Map each container with a heading like '3 comments' to the child where comments start.

        A bare 'Comments' followed by another heading of the same level counts as article content.
        """
        starts, later_heading_tags = {}, set()
        for block in reversed(page.blocks[1:]):
            element = block.element
            tag = self.tags[block.element]
            if tag not in HEADING_TAGS or tag == "h1":
                continue
            words = (
                "".join(piece for _, piece in block.pieces)
                .lower()
                .replace(":", " ")
                .split()
            )
            if not _COMMENTS_HEADING.fullmatch(" ".join(words)):
                later_heading_tags.add(tag)
            elif len(words) > 1 or tag not in later_heading_tags:
                while chars[self.parents[element]] == chars[element] < chars[0]:
                    element = self.parents[element]
                starts[self.parents[element]] = element
        return starts

    def _scores(self) -> dict[int, float]:
        """Propagate paragraph scores to ancestor containers, skipping wrappers that add no text."""
        containers, outer = [0], [-1]
        for element, parent in enumerate(self.parents[1:], 1):
            ancestor = containers[parent]
            containers.append(
                ancestor if self.tags[element] in ARTICLE_PART_TAGS else element
            )
            outer.append(
                ancestor
                if self.chars[ancestor] > self.chars[element]
                else outer[ancestor]
            )
        raw_scores = defaultdict(float)
        for element, text, _ in self.paragraphs:
            paragraph_score = (
                min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(",")
            )
            node = containers[element]
            # Treat an unmarked container that holds only this text as the paragraph itself.
            if (
                node == element
                and self.chars[node] == len(text)
                and self.hints[node] <= 0
            ):
                node = node if outer[node] < 0 else outer[node]
            for weight in ANCESTOR_WEIGHTS:
                raw_scores[node] += paragraph_score * weight
                if (node := outer[node]) < 0:
                    break
        return {
            element: (total + ARTICLE_BONUS * max(self.hints[element], 0))
            * (1 - self._link_density(element))
            for element, total in raw_scores.items()
            if self.linked[element] < self.chars[element]
        }

    def _best(self) -> int:
        """Return the highest-scoring container, or its enclosing `article` if it has one."""
        best = ancestor = max(self.scores, key=self.scores.get)
        while ancestor >= 0 and self.tags[ancestor] != "article":
            ancestor = self.parents[ancestor]
        return best if ancestor < 0 else ancestor

    def _with_siblings(self, best: int) -> set[int]:
        """Return the container and its qualifying sibling headings, paragraphs and containers."""
        min_score = SIBLING_SCORE_RATIO * max(self.scores.values())
        original_best = best
        while best and self.chars[self.parents[best]] == self.chars[best]:
            best = self.parents[best]
        subtree_max = [self.scores.get(element, 0) for element in range(len(self.tags))]
        for element in range(len(self.tags) - 1, 0, -1):
            parent = self.parents[element]
            subtree_max[parent] = max(subtree_max[parent], subtree_max[element])

        def should_include(sibling: int) -> bool:
            tag, attributes = self.looks[sibling]
            if self._link_density(sibling) > MAX_LINK_DENSITY / 2:
                return False
            if self.tags[original_best] in ARTICLE_TAGS:
                return tag == "article" and subtree_max[sibling] >= 2 * min_score
            if tag in ARTICLE_PART_TAGS:
                return (
                    sibling < best
                    if tag in HEADING_TAGS
                    else self.chars[sibling] >= MIN_SIBLING_CHARS
                )
            same_markup = self.looks[sibling] == self.looks[best] and (
                attributes or tag == "section"
            )
            return bool(same_markup) or subtree_max[sibling] >= min_score

        siblings = (
            i for i, parent in enumerate(self.parents) if parent == self.parents[best]
        )
        return {best, original_best, *filter(should_include, siblings)}

    def _is_link_list(self, element: int) -> bool:
        is_container = self.tags[element] in ("div", "ol", "section", "table", "ul")
        return is_container and self._link_density(element) > MAX_LINK_DENSITY

    def _link_density(self, element: int) -> float:
        return self.linked[element] / max(self.chars[element], 1)

    def _totals(self, counts: Iterable[tuple[int, int]]) -> list[int]:
        """Sum the (element, count) pairs over each element's subtree."""
        totals = [0] * len(self.tags)
        for element, count in counts:
            totals[element] += count
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals


def _score_markup(element: Element) -> int:
    """Return -1 if the markup indicates boilerplate, 1 for article content, and 0 otherwise."""
    if element.tag in BOILERPLATE_TAGS or _is_hidden(element.attributes):
        return -1
    if element.tag in ("main", "h1"):
        return 1
    words = _extract_name_words(element.attributes)
    if any(map(_BOILERPLATE_NAME.fullmatch, words)):
        return -1
    return int(element.tag == "article" or bool(words & ARTICLE_WORDS))


def _is_header(tag: str, attributes: str) -> bool:
    """Return whether the element is visible and `header` is its only boilerplate marker."""
    markers = set(filter(_BOILERPLATE_NAME.fullmatch, _extract_name_words(attributes)))
    return markers | ({tag} & BOILERPLATE_TAGS) == {"header"} and not _is_hidden(
        attributes
    )


def _is_hidden(attributes: str) -> bool:
    return any(
        name == "hidden"
        or (name, value) == ("aria-hidden", "true")
        or (name == "style" and _HIDDEN_STYLE.search(value))
        for name, value in _parse_attributes(attributes)
    )


def _extract_name_words(attributes: str) -> set[str]:
    """Tokenize class, id, role and itemprop values, skipping modifiers such as `has-sidebar`."""
    values = (
        value
        for name, value in _parse_attributes(attributes)
        if name in _NAMING_ATTRIBUTES
    )
    names = (
        name for value in values for name in value.split() if not _MODIFIER.match(name)
    )
    return {word.lower() for name in names for word in _NAME_WORD.findall(name)}


def _parse_attributes(attributes: str) -> list[tuple[str, str]]:
    return [
        (name.lower(), value.strip("\"'"))
        for name, value in _ATTRIBUTE.findall(attributes)
    ]
