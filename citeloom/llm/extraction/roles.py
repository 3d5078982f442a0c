"""Classification of an element's role in the page from its tag and attributes."""

import re
from enum import IntEnum
from typing import NamedTuple

# Tags, and words in roles, class names and ids, that indicate boilerplate. Ambiguous words can also be the
# topic of a regular section. Layout words carry no topic information.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog template button select svg object video audio".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar breadcrumb breadcrumbs pagination pager toolbar masthead topbar footer contentinfo sidebar widget
    cookie cookies popup newsletter subscribe signup byline
    ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo
    comment comments commentlist disqus""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """navigation menu search banner copyright complementary related recommended tags
    notice consent alert dialog modal login share social reply replies respond responses""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"main", "content"}
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    """articles posts stories site page section area block box bar panel container wrapper list links item items
    buttons icons tools form top bottom left right inner outer inline""".split()
)
_PROTECTED_TAGS = frozenset("html body main".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Match state or topic classes, such as has-sidebar, and generated ids that vary between pages.
_STATE_CLASS_PATTERN = re.compile(r"(?:has|is|no|with|without|tag|category)[-_]")
_GENERATED_ID_PATTERN = re.compile(
    r"(?<=[-_])(?=[a-f]*[0-9])[0-9a-f]++\b|(?<![0-9])[0-9]{3,}+\b"
)


class BoilerplateLikelihood(IntEnum):
    """How strongly a name suggests boilerplate rather than article content."""

    NEUTRAL = 0
    DOUBTFUL = 1
    FURNITURE = 2


class ElementRole(NamedTuple):
    """The classification of an element.

    ``name`` holds the normalized classes, falling back to the id. ``is_furniture`` marks boilerplate tags and
    hidden elements. ``subject`` holds the words of an id that may be a heading slug, such as ``cookie-dough``.
    """

    name: str
    is_furniture: bool
    class_naming: BoilerplateLikelihood
    id_naming: BoilerplateLikelihood
    subject: frozenset[str]
    is_header: bool
    is_article: bool
    is_content: bool


def role_of(tag: str, attributes: str) -> ElementRole:
    """Classify an element from its start tag alone."""
    parsed_attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = sorted(
        name
        for name in parsed_attrs.get("class", "").split()
        if not _STATE_CLASS_PATTERN.match(name)
    )
    element_id = "" if tag in HEADING_TAGS else parsed_attrs.get("id", "")
    id_words, *label_words = map(
        name_words,
        [
            element_id,
            parsed_attrs.get("role", ""),
            parsed_attrs.get("itemprop", ""),
            *classes,
        ],
    )
    words = id_words.union([tag], *label_words)
    is_removable = tag not in _PROTECTED_TAGS
    is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")
    return ElementRole(
        name=_GENERATED_ID_PATTERN.sub(
            "#", " ".join(classes) or ("" if tag == "section" else element_id)
        ),
        is_furniture=is_removable and (is_hidden or tag in _BOILERPLATE_TAGS),
        class_naming=(
            max(map(_classify_name, label_words))
            if is_removable
            else BoilerplateLikelihood.NEUTRAL
        ),
        id_naming=(
            _classify_name(id_words) if is_removable else BoilerplateLikelihood.NEUTRAL
        ),
        subject=id_words if _has_topic_words(id_words) else frozenset(),
        is_header="header" in words and tag in ("header", "div", "section", "table"),
        is_article=tag == "main" or (is_removable and bool(words & _ARTICLE_WORDS)),
        is_content=bool(words & _CONTENT_WORDS),
    )


def name_words(name: str) -> frozenset[str]:
    """Tokenize a name or heading into a set of lowercase words."""
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))


def _classify_name(words: frozenset[str]) -> BoilerplateLikelihood:
    """Return a name's boilerplate likelihood: ``related-posts`` is boilerplate, but ``related-work`` is ambiguous."""
    if words & _BOILERPLATE_WORDS:
        return BoilerplateLikelihood.FURNITURE
    if words & _AMBIGUOUS_WORDS:
        return (
            BoilerplateLikelihood.DOUBTFUL
            if _has_topic_words(words)
            else BoilerplateLikelihood.FURNITURE
        )
    return BoilerplateLikelihood.NEUTRAL


def _has_topic_words(words: frozenset[str]) -> bool:
    return bool(words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _LAYOUT_WORDS)
