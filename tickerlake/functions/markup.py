"""The tags of web pages, read as browsers read them.

Quotes only count where a value starts: an apostrophe inside an unquoted value is part of it,
and a quote that nothing closes is skipped, so that it swallows no text.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]++)?+"""
_ATTRIBUTES = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+"
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|(?!["'])[^\s>]++)?+)?+""")
_REFERENCE = re.compile(r"&#?[A-Za-z0-9]+;?")


def tag_pattern(skipped: str) -> re.Pattern:
    """Matches comments, tags and whole elements of the names in ``skipped`` (separated by ``|``).

    Groups: 1 the name of a skipped element; of any other tag 2 the slash that closes it, 3 its name, 4 its attributes.
    """
    return re.compile(
        rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({skipped})(?=[\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
        rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*>",
        re.S | re.I,
    )


def attribute(attributes: str, name: str) -> str | None:
    """The decoded value of the first attribute of that name, None without one."""
    for found in _ATTRIBUTE.finditer(attributes):
        if found[1].lower() == name:
            value = found[2] or ""
            return _REFERENCE.sub(_decode, value[1:-1] if value[:1] in ("'", '"') else value)
    return None


def _decode(reference: re.Match) -> str:
    """A character reference in an attribute; a name without a semicolon may be part of an address."""
    text = reference[0]
    if text.endswith(";") or text[1] == "#":
        return html.unescape(text)
    follows = reference.string[reference.end() : reference.end() + 1]
    return html5.get(text[1:], text) if follows != "=" else text
