"""Classify an HTML element's role in the page from its tag and attributes."""

import re
from enum import Enum, auto
from functools import lru_cache

from leadsieve.llm.html_tree import BLOCK_TAGS, HEADING_TAGS

# Elements whose id is usually an anchor slug generated from their text.
ANCHORED_TAGS = frozenset("article blockquote dd dt figure li p section table".split())

# Tags, ARIA roles and class or id keywords that identify boilerplate and article containers.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object search select svg template video".split()
)
BOILERPLATE_ARIA_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent
    cookie cookies copyright disclaimer foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget widgets""".split()
)
DISCUSSION_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
HEADER_WORDS = frozenset(("head", "header"))
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
CONTENT_WORDS = frozenset(("body", "content", "main", "text"))

NEGATIVE_WORDS = BOILERPLATE_WORDS | DISCUSSION_WORDS

# Negative keywords that may also describe an article's topic, as in "side-effects".
TOPIC_WORDS = frozenset(
    """advertising alert banner consent cookie cookies copyright discussion foot login menu modal navigation notice
    recommended related responses share sharing side social sponsor""".split()
)

# Keywords that only describe an element's type or position, and so never indicate a topic.
LAYOUT_WORDS = (
    HEADER_WORDS
    | ARTICLE_WORDS
    | CONTENT_WORDS
    | frozenset(
        """area articles bar block bottom box btn button buttons col column container dialog icon icons info inline inner
    item items left link links list message overlay page panel posts right row section site stories this top wrap
    wrapper""".split()
    )
)

# Names with these prefixes are ignored: they are taxonomy labels or describe other parts of the page.
MODIFIER_WORDS = ("category", "has", "no", "tag", "topic", "with")

# Matches the heading of a user comment section.
COMMENTS_HEADING = re.compile(
    r"(?:(?:[0-9][0-9,.]*|no|one|readers?['’]?|user|your) (?:comments?|repl(?:y|ies))(?: (?:on|to) .*)?"
    r"|(?:[0-9]+|one) (?:responses?(?: to .*)?|thoughts? on [\"“].*)|(?:add|leave|post) a (?:comment|reply)"
    r"|(?:comments|replies|responses) ?\(?[0-9]+|(?P<bare>comments))\W*",
    re.IGNORECASE,
)

ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches auto-generated names such as "c3ad7f", which contain keywords only by coincidence.
GENERATED_NAME = re.compile(r"(?<![a-zA-Z0-9])[a-zA-Z]*+[0-9]++[a-zA-Z][a-zA-Z0-9]*+")


class Role(Enum):
    """An element's role in the page.

    Only ``FURNITURE`` (boilerplate) is definitive. The others are name-based heuristics that page structure may
    override. ``DOUBTFUL`` marks an ambiguous name such as "side-effects", and ``SUSPECT`` a section named with a
    single negative keyword such as "social".
    """

    PLAIN = auto()
    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    DOUBTFUL = auto()
    SUSPECT = auto()
    DISCUSSION = auto()
    LIKELY_FURNITURE = auto()
    FURNITURE = auto()


@lru_cache(maxsize=1024)
def role_of(tag: str, attributes: str, names_count: bool = True) -> Role:
    attrs = _values(attributes)
    aria_role = attrs.get("role", "").lower()
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if hidden or tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ARIA_ROLES:
        return Role.FURNITURE
    classes, ids = (
        _tokenize_names(attrs, *keys) if names_count else []
        for keys in (("class", "itemprop"), ("id",))
    )
    is_section = tag == "section" or {"section"} in classes
    if is_section or tag in ANCHORED_TAGS:
        ids = [
            name
            for name in ids
            if not _unrecognized_words(name) or name & DISCUSSION_WORDS - TOPIC_WORDS
        ]
    words = set().union(*classes, *ids)
    if negative_words := NEGATIVE_WORDS & set().union(
        *(name for name in classes + ids if not _may_be_topic(name))
    ):
        if negative_words & DISCUSSION_WORDS:
            return (
                Role.SUSPECT
                if is_section
                and negative_words in ids
                and negative_words <= TOPIC_WORDS
                else Role.DISCUSSION
            )
        is_one_word = (
            is_section
            and len(negative_words) == 1
            and (negative_words in ids or negative_words <= TOPIC_WORDS)
        )
        return Role.SUSPECT if is_one_word else Role.LIKELY_FURNITURE
    if tag == "form":
        return Role.LIKELY_FURNITURE
    if (
        tag in BLOCK_TAGS
        and tag not in ("article", "main", "header")
        and words & TOPIC_WORDS
    ):
        return Role.DOUBTFUL
    for role, keywords in (
        (Role.HEADER, HEADER_WORDS),
        (Role.ARTICLE, ARTICLE_WORDS),
        (Role.CONTENT, CONTENT_WORDS),
    ):
        if (
            tag in BLOCK_TAGS
            and tag not in HEADING_TAGS
            and keywords & {tag, aria_role, *words}
        ):
            return role
    return Role.PLAIN


def is_heading_anchor(attributes: str, heading: str) -> bool:
    """Return whether an element's id consists of exactly the words in the heading."""
    return _tokenize_names(_values(attributes), "id") == [
        set(NAME_WORD.findall(heading.lower()))
    ]


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }


def _tokenize_names(attrs: dict[str, str], *keys: str) -> list[set[str]]:
    """Split each name in the given attributes into a set of lowercase words."""
    names = GENERATED_NAME.sub("", " ".join(attrs.get(key, "") for key in keys)).split()
    tokenized = ([word.lower() for word in NAME_WORD.findall(name)] for name in names)
    return [
        set(words) for words in tokenized if words and words[0] not in MODIFIER_WORDS
    ]


def _unrecognized_words(words: set[str]) -> set[str]:
    return words - NEGATIVE_WORDS - LAYOUT_WORDS


def _may_be_topic(words: set[str]) -> bool:
    negative_words = words & NEGATIVE_WORDS
    return (
        len(negative_words) == 1
        and negative_words <= TOPIC_WORDS
        and bool(_unrecognized_words(words))
    )
