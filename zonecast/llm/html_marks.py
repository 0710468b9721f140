"""Detect boilerplate and content signals from an element's tag, role, class and id."""

import re
from enum import Enum, auto

# Tags, ARIA roles and class or id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar
    signup social sponsor sponsored subscribe toolbar""".split()
)
# Words that only describe an element's position or layout.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container form inline inner item left links list
    main page posts reader right section site slot stories top unit user widget wrap
    wrapper""".split()
)
# Words indicating that a class describes an element's state or topic rather than its purpose.
QUALIFIERS = frozenset("category has no tag with without".split())
# Exact class names and ids that identify the article body.
ARTICLE_BODY_NAMES = frozenset(
    """article article-body article-content article-text entry-content main-content post-body
    post-content story story-body""".split()
)

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BoilerplateSignal(Enum):
    """Markup evidence that an element is not part of the article."""

    HINT = auto()  # Partial match on a class name or id, as in `related-work`.
    NAME = auto()
    FORM = auto()
    HEADER = auto()
    ELEMENT = auto()
    HIDDEN = auto()


class ContentSignal(Enum):
    """Markup evidence that an element contains the article."""

    MAIN = auto()
    ARTICLE = auto()
    BODY = auto()


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


def detect_signals(
    tag: str, attributes: dict[str, str], in_code: bool
) -> tuple[BoilerplateSignal | None, ContentSignal | None]:
    """Return an element's strongest boilerplate signal and its content signal.

    Class names and ids are ignored inside code, where they only control syntax highlighting.
    """
    role = attributes.get("role", "").lower()
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    if in_code or tag in ("html", "body"):
        names = []
    content_signal = _detect_content_signal(tag, role, names, attributes)
    if (
        tag in ("svg", "template")
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return BoilerplateSignal.HIDDEN, None
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return BoilerplateSignal.ELEMENT, content_signal
    if tag == "header" or "header" in names or "site-header" in names:
        return BoilerplateSignal.HEADER, content_signal
    if tag == "form":
        return BoilerplateSignal.FORM, content_signal
    name_signals = set(map(_boilerplate_signal_from_name, names))
    return (
        next(
            (
                signal
                for signal in (BoilerplateSignal.NAME, BoilerplateSignal.HINT)
                if signal in name_signals
            ),
            None,
        ),
        content_signal,
    )


def _detect_content_signal(
    tag: str, role: str, names: list[str], attributes: dict[str, str]
) -> ContentSignal | None:
    if tag == "article":
        return ContentSignal.ARTICLE
    if "main" in (tag, role):
        return ContentSignal.MAIN
    if attributes.get("itemprop") == "articleBody" or not ARTICLE_BODY_NAMES.isdisjoint(
        names
    ):
        return ContentSignal.BODY
    return None


def _boilerplate_signal_from_name(name: str) -> BoilerplateSignal | None:
    words = {word.lower() for word in _NAME_PART.findall(name)}
    if words.isdisjoint(BOILERPLATE_WORDS) or words & QUALIFIERS:
        return None
    return (
        BoilerplateSignal.HINT
        if words - BOILERPLATE_WORDS - LAYOUT_WORDS
        else BoilerplateSignal.NAME
    )
