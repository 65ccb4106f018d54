"""Heuristic cues for classifying HTML elements by their attributes and text labels."""

import re
from functools import lru_cache

AD_WORDS = "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored"
# Keywords matched against an element's names (class, id, etc.), grouped by cue.
CUE_WORDS = {
    "content": "article body content entry main post prose story text",
    "masthead": "head header logo masthead top topbar",
    "advert": AD_WORDS,
    "furniture": f"""{AD_WORDS} alert aside banner breadcrumb breadcrumbs colophon comment
        commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer
        discussion disqus feedback foot footer gdpr legal login menu modal nav navbar navigation
        newsletter notice pager pagination popular popup rail recommended related replies reply
        respond responses search share sharing side sidebar signup social subscribe tags teaser
        toolbar trending widget""",
}
CUE_BITS = {cue: 1 << i for i, cue in enumerate(CUE_WORDS)}

# Attributes whose values are searched for cue keywords.
NAMING_ATTRIBUTES = (
    "class id role itemprop aria-label data-component data-role data-testid".split()
)

# Full-line labels that introduce an ad or a comment section, in English, German, French and Spanish.
AD_LABELS = "advertisement|sponsored|anzeige|werbung|publicité|publicidad".split("|")
COMMENT_SECTION_LABELS = (
    "comment|comments|reader comments|responses|replies|leave a comment|leave a reply"
    "|kommentar|kommentare|commentaire|commentaires|comentario|comentarios"
).split("|")
MAX_LABEL_CHARS = 32

_CUE_WORDS_BY_BIT = {
    CUE_BITS[cue]: frozenset(words.split()) for cue, words in CUE_WORDS.items()
}
_AD_WORD_PATTERN = re.compile("|".join(AD_WORDS.split()))
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Ignore layout modifiers ("has-sidebar"), topics ("tag-social") and generated names ("c3ad9").
_UNINFORMATIVE_NAME = re.compile(
    r"^(?:has|no|with|without|tag|category|topic)[-_]|\d[a-z]"
)


@lru_cache(maxsize=4096)
def cue_bits(tag: str, attributes: str) -> int:
    """Return an element's ``CUE_BITS`` bitmask. A custom element's tag counts as a name."""
    values = _parse_attributes(attributes)
    names = " ".join(values.get(key, "") for key in NAMING_ATTRIBUTES).split()
    names += [key for key in values if key.startswith("data-ad")] + [tag] * ("-" in tag)
    informative_names = " ".join(
        name for name in names if not _UNINFORMATIVE_NAME.search(name)
    )
    words = {word.lower() for word in _NAME_WORD.findall(informative_names)}
    decorative_bit = CUE_BITS["furniture"] if values.get("aria-hidden") == "true" else 0
    return decorative_bit | sum(
        bit for bit, keywords in _CUE_WORDS_BY_BIT.items() if words & keywords
    )


def is_ad_element(tag: str, attributes: str) -> bool:
    """Return whether an element's tag or attributes identify it as an ad."""
    if not _AD_WORD_PATTERN.search(f"{tag} {attributes.lower()}"):
        return False
    return bool(cue_bits(tag, attributes) & CUE_BITS["advert"])


def is_hidden_element(attributes: str) -> bool:
    """Return whether an element is hidden by a ``hidden`` attribute or an inline style."""
    attributes = attributes.lower()
    if "hidden" not in attributes and "none" not in attributes:
        return False
    values = _parse_attributes(attributes)
    return "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))


def as_label(text: str) -> str:
    """Normalize a label, e.g. ``Comments (3):`` to ``comments``. Return "" if it is too long."""
    return (
        text.strip(" 0123456789()[]:-").lower() if len(text) <= MAX_LABEL_CHARS else ""
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
