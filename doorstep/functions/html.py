"""Extract anchors and scripts from HTML using regexes that follow browser tokenization.

Each pattern resumes at the end of its previous match and skips whole tokens until it reaches the
target element, so markup inside comments, scripts, titles and attribute values is ignored.
Possessive quantifiers and atomic groups prevent backtracking, keeping time linear in page size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _until_pattern(delimiters: str) -> str:
    """Build a regex matching up to the next delimiter. In Java it is faster than ``[^...]*+``."""
    return f"(?>[^{delimiters}]*)"


def _quoted_pattern(quote: str) -> str:
    return f"{quote}{_until_pattern(quote)}{quote}?+"


_SPACE = r"\t\n\f\r "
_QUOTES = ('"', "'")
_NAME_END = f"(?=[{_SPACE}/>])"
_EQUALS = f"[{_SPACE}]*+=[{_SPACE}]*+"
_ATTRIBUTE_SEPARATOR = f"[{_SPACE}/]++"
_UNQUOTED_VALUE = _until_pattern(f"{_SPACE}>")
_VALUE = "|".join([*map(_quoted_pattern, _QUOTES), _UNQUOTED_VALUE])
_ATTRIBUTE = f"[^{_SPACE}/>]{_until_pattern(f'{_SPACE}/>=')}(?:{_EQUALS}(?:{_VALUE}))?+"
_ATTRIBUTES = f"(?:{_ATTRIBUTE_SEPARATOR}|{_ATTRIBUTE})*+"
_TEXT = _until_pattern("<")


def _start_tag_pattern(tag: str) -> str:
    return f"<{tag}{_NAME_END}{_ATTRIBUTES}>"


def _raw_text_pattern(tag: str) -> str:
    """Build a regex matching up to the end tag, or to the end of the page if it is missing."""
    return f"{_TEXT}(?:<(?!/{tag}{_NAME_END}){_TEXT})*+"


_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
# Browsers parse the content of these elements as text, even if it looks like markup.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "xmp",
    "noembed",
    "noframes",
)
_RAW_ELEMENTS = [
    _start_tag_pattern(tag) + _raw_text_pattern(tag) for tag in _RAW_TEXT_TAGS
]
_TAG = f"</?[a-z]{_until_pattern(f'{_SPACE}/>')}{_ATTRIBUTES}>?"
_DECLARATION = f"<[!?/]{_until_pattern('>')}>?"
_MARKUP = "|".join([_COMMENT, *_RAW_ELEMENTS, _TAG, _DECLARATION, "<"])
_SKIP_TOKENS = rf"(?is)\G{_TEXT}(?>(?:{_MARKUP}){_TEXT})*?"

_HREF = f"href(?=[{_SPACE}/>=])"
_INSIDE_QUOTES = [f"(?<={quote}){_until_pattern(quote)}" for quote in _QUOTES]
_CAPTURED_VALUE = f"""["']?+({"|".join([*_INSIDE_QUOTES, _UNQUOTED_VALUE])})["']?+"""

ANCHOR_PATTERN = (
    f"{_SKIP_TOKENS}<a{_NAME_END}(?:{_ATTRIBUTE_SEPARATOR}|(?!{_HREF}){_ATTRIBUTE})*+"
    f"{_HREF}(?:{_EQUALS}{_CAPTURED_VALUE})?+{_ATTRIBUTES}>"
)
SCRIPT_PATTERN = (
    f"{_SKIP_TOKENS}{_start_tag_pattern('script')}({_raw_text_pattern('script')})"
)


def anchor_targets(html: Column | str) -> Column:
    """Extract the undecoded href of every ``<a>`` that has one, in document order."""
    return F.regexp_extract_all(html, F.lit(ANCHOR_PATTERN), 1)


def script_texts(html: Column | str) -> Column:
    """Extract the raw text of every ``<script>`` in order, including empty and external ones."""
    return F.regexp_extract_all(html, F.lit(SCRIPT_PATTERN), 1)
