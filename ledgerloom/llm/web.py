"""SQL expressions that extract the host and visible text of a web page."""

from ledgerloom.functions.sql import literal

# HTML elements that begin a new line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dt footer form h1 h2 h3 h4 h5 h6 header hr li"
    " main nav ol p pre section table td th title tr ul"
).split()
# The most common HTML entities. `&amp;` comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

_INVISIBLE_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
)
_BLOCK_TAGS_PATTERN = rf"(?i)(?:</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b[^<>]*+>\s*+)++"
_OTHER_TAG_PATTERN = r"<[/!?a-zA-Z][^<>]*+>"


def extract_url_host(url: str) -> str:
    """Build SQL for the URL's lowercase host without a leading `www.`, or null if it has none."""
    host_pattern = literal(
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)"
    )
    return f"nullif(regexp_extract(lower({url}), {host_pattern}), '')"


def extract_visible_text(html: str) -> str:
    """Build SQL that strips tags, scripts, styles and comments, leaving one line per block."""
    expr = html
    for pattern, replacement in (
        (_INVISIBLE_CONTENT_PATTERN, ""),
        (_BLOCK_TAGS_PATTERN, "\n"),
        (_OTHER_TAG_PATTERN, ""),
    ):
        expr = f"regexp_replace({expr}, {literal(pattern)}, {literal(replacement)})"
    for entity, character in _ENTITIES.items():
        expr = f"replace({expr}, {literal(entity)}, {literal(character)})"
    return rf"btrim({expr}, '\n')"
