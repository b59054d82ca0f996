"""HTML tags and keywords that distinguish a page's main content from boilerplate."""

import re

# Tag names, and keywords found in class, id and role attributes.
HEADER_WORDS = frozenset("head header masthead".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer "
    "gdpr login menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo promotion rail "
    "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe teaser toolbar topbar trending widget".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Headings for comments, share links, ads and teasers in English, German, French and Spanish.
BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(comments|replies|leave a (comment|reply)|kommentare|commentaires|comentarios|share this"
    r"|advertisement|sponsored|anzeige|werbung|publicité|publicidad|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)

_KNOWN_WORDS = HEADER_WORDS | BOILERPLATE_WORDS | CONTENT_WORDS
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_OR_TOPIC = re.compile(r"(?<!\S)(has|no|with|without|tag|category)[-_]\S*")
_LABEL_WORDS = 2


def extract_attribute_keywords(attributes: dict[str, str | None]) -> frozenset[str]:
    """Extract known keywords from an element's class, id, role, itemprop and short aria-label.

    For example, `sideBar left-nav` yields `side` and `nav`. Classes such as `has-comments` or `tag-social` are
    ignored because they describe a state or topic rather than the element's purpose.
    """
    if not attributes:
        return frozenset()
    attribute_text = " ".join(
        attributes.get(attribute) or "" for attribute in _NAMING_ATTRIBUTES
    )
    if (label := attributes.get("aria-label")) and len(label.split()) <= _LABEL_WORDS:
        attribute_text += f" {label}"
    return _KNOWN_WORDS.intersection(
        map(str.lower, _NAME_WORD.findall(_STATE_OR_TOPIC.sub("", attribute_text)))
    )
