"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing weight.
A container's score is discounted by its link density. The top-scoring container is kept, along with any siblings
that also score well or are plain paragraphs.

Elements marked as boilerplate by their tag, ARIA role or a class or id such as "share-buttons" are not scored and
are always dropped. An ambiguous name that could also be a topic, such as "side-effects", only incurs a penalty: the
element is kept if its own paragraphs score enough to offset it.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from leadsieve.functions.expressions import with_columns, project
from leadsieve.llm.html_roles import COMMENTS_HEADING, Role, is_heading_anchor, role_of
from leadsieve.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Page
from leadsieve.llm.tasks import Columns, map_slices
from leadsieve.llm.text import decode_strings

# Elements that are part of the article text rather than candidate containers.
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
    "address",
}
TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | {
    "ul",
    "ol",
    "dl",
    "figure",
    "table",
    "thead",
    "tbody",
    "tfoot",
    "tr",
}

# Classes and ids on or inside these tags denote anchors, highlighting or emphasis. In data tables, they name columns.
LITERAL_TEXT_TAGS = HEADING_TAGS | {"code", "em", "kbd", "pre", "samp"}
TABLE_PART_TAGS = {"thead", "tbody", "tfoot", "tr", "td", "th"}

# Weights applied to a paragraph's score for its container and each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
TYPICAL_PARAGRAPH_SCORE = 3.75

# Container bonuses: for a name such as "article" (or "content", unless it is only a wrapper), and for having its own
# headline followed by at least a paragraph of text.
NAME_POINTS, HEADLINE_POINTS = 25, 15

# The penalty for a DOUBTFUL name (halved for a section or a container with a heading), the penalty for a SUSPECT
# section whose id does not match its heading, and the weight of their paragraphs when selecting the best container.
DOUBT_POINTS = 3
SUSPICION_POINTS = 10
DOUBTED_SHARE = 0.25
LIKELY_BOILERPLATE_ROLES = (Role.DOUBTFUL, Role.SUSPECT)

# A sibling must reach both this fraction of the top score and this absolute score.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
MENU_LINK_DENSITY = 0.5

# The fraction of page text above which an element with a boilerplate name is treated as a page wrapper: the first
# applies if it is an article or contains a headline, the second if it contains an article or content element.
HEADLINED_WRAPPER, NAMED_WRAPPER = 0.5, 0.9


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every row, without a shuffle. Other columns are ignored.

    The entire ``html`` is parsed, however long, deeply nested or malformed. Null pages and pages without an article
    yield empty text. Ids and URLs pass through unchanged, including nulls and duplicates. Score ties go to the first
    container. Empty input returns no rows.
    """

    def extract(batch: pa.RecordBatch) -> Columns:
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": list(map(main_text, decode_strings(batch["html"]))),
        }

    rows = project(pages, page_id="bigint(page_id)", url="url", html="html")
    extracted = map_slices(
        rows, extract, "page_id bigint, url string, text string", "html"
    )
    return with_columns(extracted, n_chars="bigint(length(text))")


def main_text(html: str) -> str:
    """Return the article text, one block per line, with character references decoded and whitespace collapsed."""
    page = Page(html.removeprefix("\N{BYTE ORDER MARK}"))
    keep_mask = _ScoredPage(page).kept_elements()
    lines = (
        " ".join("".join(text for element, text in block if keep_mask[element]).split())
        for block in page.blocks
    )
    return "\n".join(filter(None, lines))


def _points(paragraph: str) -> float:
    commas = sum(map(paragraph.count, ",，、"))
    return (
        min(len(paragraph) / FULL_PARAGRAPH_CHARS, 1)
        + commas
        + min(len(paragraph) / 100, 3)
    )


class _ScoredPage:
    """Content scores for a parsed page. Lists are indexed by element, with parents ordered before their children."""

    def __init__(self, page: Page):
        self.blocks = page.blocks
        self.elements = page.elements
        self.tags = [element.tag for element in self.elements]
        self.roles = [
            role_of(el.tag, el.attributes, use_names)
            for el, use_names in zip(self.elements, self._names_count())
        ]
        self.in_link = self._passed_down(
            el.tag == "a" and "href" in el.attributes.lower() for el in self.elements
        )
        self.dropped = self._outweighed(self._furniture())
        self.chars, self.link_chars = self._text_sizes(self.dropped)
        self.containers = self._containers()
        self.headlined = {
            self.containers[i]
            for i, tag in enumerate(self.tags)
            if tag == "h1" and self.chars[i]
        }
        direct_scores, self.prose = self._paragraph_points()
        self.scores = self._scores(direct_scores)

    def kept_elements(self) -> list[bool]:
        top = max(
            self.scores, key=lambda index: (self.scores[index], -index), default=0
        )
        best = self._whole_article(top)
        min_score = max(SIBLING_POINTS, SIBLING_SHARE * self.scores.get(top, 0))
        in_article = [best == 0]
        contains_top = self._summed_up(index == top for index in range(len(self.tags)))
        for index, element in enumerate(self.elements[1:], 1):
            if best and element.parent == self.elements[best].parent:
                in_article.append(
                    index == best or self._continues(index, best, min_score)
                )
            else:
                in_article.append(
                    in_article[element.parent]
                    and bool(contains_top[index] or not self._is_menu(index))
                )
        return [
            inside and not dropped for inside, dropped in zip(in_article, self.dropped)
        ]

    def _paragraph_points(self) -> tuple[Counter, Counter]:
        """Return the total score of each container's direct paragraphs, with and without headings."""
        block_scores, block_counts = Counter(), Counter()
        for index, text in self._paragraphs(self.dropped):
            block_scores[index] += _points(text)
            block_counts[index] += 1
        direct = Counter()
        prose = Counter()
        penalized = self._passed_down(
            role in LIKELY_BOILERPLATE_ROLES for role in self.roles
        )
        for index, score in block_scores.items():
            parent_container = self.containers[self.elements[index].parent]
            is_plain_line = (
                self.tags[index] == "div"
                and block_counts[index] == 1
                and self.roles[index] is Role.PLAIN
            )
            acts_as_paragraph = is_plain_line and (
                parent_container in self.headlined
                or not self.elements[index].attributes
            )
            container = (
                parent_container if acts_as_paragraph else self.containers[index]
            )
            direct[container] += score * (DOUBTED_SHARE if penalized[index] else 1)
            prose[container] += score * (self.tags[index] not in HEADING_TAGS)
        return direct, prose

    def _scores(self, direct_scores: Counter) -> dict[int, float]:
        totals = Counter()
        for container, score in direct_scores.items():
            for weight in ANCESTOR_SCORE_WEIGHTS:
                totals[container] += weight * score
                if not container:
                    break
                container = self.containers[self.elements[container].parent]
        for container, score in totals.items():
            if container in self.headlined:
                body_score = score - direct_scores[container] + self.prose[container]
                totals[container] += HEADLINE_POINTS * min(
                    body_score / TYPICAL_PARAGRAPH_SCORE, 1
                )
            if (
                self.roles[container] is Role.ARTICLE
                or self.roles[container] is Role.CONTENT
                and container in direct_scores
            ):
                totals[container] += NAME_POINTS
        return {
            index: score * (1 - self._links(index)) for index, score in totals.items()
        }

    def _whole_article(self, top: int) -> int:
        """Return the ``<article>`` enclosing the top container, or else its outermost wrapper that adds no text."""
        wrapper = index = top
        while index and self.tags[index] != "article":
            index = self.elements[index].parent
            if self.chars[index] == self.chars[top]:
                wrapper = index
        return index or wrapper

    def _continues(self, sibling: int, best: int, min_score: float) -> bool:
        """Return whether a sibling of the best container continues the article.

        Only its direct paragraphs count, since nested containers are more often comments or teasers.
        An ``<article>`` has an explicit boundary, so only another ``<article>`` can continue it.
        """
        candidate = self.elements[sibling]
        selected = self.elements[best]
        weight = DOUBTED_SHARE if self.roles[sibling] in LIKELY_BOILERPLATE_ROLES else 1
        meets_threshold = (
            weight * self.prose[sibling] * (1 - self._links(sibling)) >= min_score
        )
        if selected.tag in ("article", "main"):
            return meets_threshold and candidate.tag == selected.tag
        has_same_markup = (candidate.tag, candidate.attributes) == (
            selected.tag,
            selected.attributes,
        )
        is_repeated = has_same_markup and (
            candidate.tag == "section" or "class" in candidate.attributes
        )
        is_text = (
            candidate.tag in TEXT_STRUCTURE_TAGS
            and selected.tag not in TEXT_STRUCTURE_TAGS
        )
        shares_headline = (
            candidate.parent > 0
            and candidate.parent in self.headlined
            and best not in self.headlined
        )
        is_under_headline = shares_headline and (
            self.prose[sibling] > 0 or self.roles[sibling] is Role.HEADER
        )
        return (
            meets_threshold
            or (is_repeated or is_text or is_under_headline)
            and self._links(sibling) < MENU_LINK_DENSITY
        )

    def _is_menu(self, index: int) -> bool:
        """Detect link-heavy lists and containers. A paragraph, list item or cell may be all links and still be content."""
        tag = self.tags[index]
        is_container = (
            tag in BLOCK_TAGS
            and tag not in PARAGRAPH_TAGS
            and tag not in ("tr", "td", "th", "header")
        )
        return is_container and self._links(index) > MENU_LINK_DENSITY

    def _names_count(self) -> list[bool]:
        """Flag the elements whose classes and ids are used for classification.

        They are ignored in literal text and on the parts of a data table (one with header cells and no nested table).
        """
        in_literal, in_data_table = self._passed_down(
            tag in LITERAL_TEXT_TAGS for tag in self.tags
        ), [False] * len(self.tags)
        if "th" in self.tags:
            th_counts, table_counts = (
                self._summed_up(tag == target for tag in self.tags)
                for target in ("th", "table")
            )
            is_data_table = (
                tag == "table" and th_counts[i] > 0 and table_counts[i] == 1
                for i, tag in enumerate(self.tags)
            )
            in_data_table = self._passed_down(is_data_table)
        return [
            not (
                in_data_table[i]
                if tag in TABLE_PART_TAGS
                else in_literal[i]
                and (tag in LITERAL_TEXT_TAGS or tag not in BLOCK_TAGS)
            )
            for i, tag in enumerate(self.tags)
        ]

    def _furniture(self) -> list[bool]:
        """Flag boilerplate elements.

        Names alone are unreliable: a form or a ``has-sidebar`` element may wrap the whole page, and an article's
        header contains its headline.
        """
        definite = self._passed_down(role is Role.FURNITURE for role in self.roles)
        non_link_chars = [
            chars - link_chars for chars, link_chars in zip(*self._text_sizes(definite))
        ]
        headline_counts = self._summed_up(
            tag in ("h1", "main") and not dropped
            for tag, dropped in zip(self.tags, definite)
        )
        content_counts = self._summed_up(
            role in (Role.ARTICLE, Role.CONTENT) for role in self.roles
        )

        def is_page_wrapper(i: int) -> bool:
            may_be_content = self.roles[i] is not Role.DISCUSSION
            if headline_counts[i] or self.tags[i] == "article" and may_be_content:
                return non_link_chars[i] > non_link_chars[0] * HEADLINED_WRAPPER
            return (
                content_counts[i] > 0
                and may_be_content
                and non_link_chars[i] > non_link_chars[0] * NAMED_WRAPPER
            )

        for index in self._under_comment_headings(definite, non_link_chars):
            self.roles[index] = Role.DISCUSSION
        candidate_roles = (Role.LIKELY_FURNITURE, Role.DISCUSSION)
        likely = self._passed_down(
            role in candidate_roles and not is_page_wrapper(i)
            for i, role in enumerate(self.roles)
        )
        in_header = self._passed_down(
            role is Role.HEADER and not (content_counts[i] and is_page_wrapper(i))
            for i, role in enumerate(self.roles)
        )
        in_article = self._passed_down(role is Role.ARTICLE for role in self.roles)
        in_title = self._passed_down(
            tag in HEADING_TAGS and inside for tag, inside in zip(self.tags, in_article)
        )
        return [
            definite[i] or likely[i] or in_header[i] and not in_title[i]
            for i in range(len(self.tags))
        ]

    def _under_comment_headings(
        self, dropped: list[bool], char_counts: list[int]
    ) -> Iterator[int]:
        """Yield each comment section heading, or its wrapper, and its siblings up to the next same- or higher-level heading.

        A bare "Comments" heading before a code block is skipped, since it more likely refers to code comments.
        """
        section_starts, heading_levels = {}, {}
        last_code_block = max(
            (i for i, tag in enumerate(self.tags) if tag == "pre"), default=0
        )
        for heading, text in self._paragraphs(dropped, HEADING_TAGS - {"h1"}):
            match = COMMENTS_HEADING.fullmatch(" ".join(text.split()))
            wrapper = heading
            if match and (not match["bare"] or heading > last_code_block):
                while (parent := self.elements[wrapper].parent) and char_counts[
                    parent
                ] == char_counts[heading]:
                    wrapper = parent
                section_starts[wrapper] = self.tags[heading]
        for index, element in enumerate(self.elements if section_starts else ()):
            if index in section_starts:
                heading_levels[element.parent] = section_starts[index]
            elif element.tag in HEADING_TAGS and element.tag <= heading_levels.get(
                element.parent, ""
            ):
                del heading_levels[element.parent]
            if element.parent in heading_levels:
                yield index

    def _outweighed(self, dropped: list[bool]) -> list[bool]:
        """Extend ``dropped`` with elements whose prose score, discounted by link density, is below their name penalty."""
        if not any(role in self.roles for role in LIKELY_BOILERPLATE_ROLES):
            return dropped
        block_scores = [0.0] * len(self.tags)
        direct_scores = Counter()
        anchored = set()
        for index, text in self._paragraphs(dropped):
            parent = self.elements[index].parent
            if self.tags[index] not in HEADING_TAGS:
                block_scores[index] += _points(text)
                direct_scores[parent] += _points(text) * (self.tags[index] == "p")
            elif is_heading_anchor(self.elements[parent].attributes, text):
                anchored.add(parent)
        subtree_scores = self._summed_up(block_scores)
        heading_counts = self._summed_up(tag in HEADING_TAGS for tag in self.tags)
        chars, link_chars = self._text_sizes(dropped)

        def is_below_penalty(i: int) -> bool:
            """Only direct paragraphs count for a SUSPECT section, since its nested containers are comments or teasers."""
            if self.roles[i] is Role.SUSPECT:
                score = direct_scores[i]
                penalty = DOUBT_POINTS if i in anchored else SUSPICION_POINTS
            else:
                score = subtree_scores[i]
                penalty = DOUBT_POINTS / (
                    2 if heading_counts[i] or self.tags[i] == "section" else 1
                )
            return score * (chars[i] - link_chars[i]) < penalty * chars[i]

        rejected = self._passed_down(
            role in LIKELY_BOILERPLATE_ROLES and is_below_penalty(i)
            for i, role in enumerate(self.roles)
        )
        return list(map(max, dropped, rejected))

    def _paragraphs(
        self, dropped: list[bool], tags: frozenset[str] | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield (block element index, remaining text) for each non-empty text block, optionally filtered by tag."""
        for block in filter(None, self.blocks):
            index = self.elements[block[0][0]].block
            if tags is None or self.tags[index] in tags:
                if text := "".join(
                    text for element, text in block if not dropped[element]
                ).strip():
                    yield index, text

    def _text_sizes(self, dropped: list[bool]) -> tuple[list[int], list[int]]:
        direct_chars = [0] * len(self.elements)
        for block in self.blocks:
            for element, text in block:
                direct_chars[element] += 0 if dropped[element] else len(text.strip())
        return self._summed_up(direct_chars), self._summed_up(
            size * in_link for size, in_link in zip(direct_chars, self.in_link)
        )

    def _links(self, index: int) -> float:
        return self.link_chars[index] / max(self.chars[index], 1)

    def _containers(self) -> list[int]:
        """Return, for each element, the nearest block (itself or an ancestor) that could contain an article."""
        containers = [0]
        for index, element in enumerate(self.elements[1:], 1):
            is_container = (
                element.tag in BLOCK_TAGS
                and element.tag not in TEXT_STRUCTURE_TAGS
                and not self.dropped[index]
            )
            containers.append(index if is_container else containers[element.parent])
        return containers

    def _passed_down(self, values: Iterable[bool]) -> list[bool]:
        flags = list(values)
        for index, element in enumerate(self.elements):
            flags[index] = flags[index] or flags[element.parent]
        return flags

    def _summed_up(self, values: Iterable[float]) -> list[float]:
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals
