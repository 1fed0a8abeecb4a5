"""The standard library HTML parser, with a fast path for well-formed tags."""

import re
from html import unescape
from html.parser import HTMLParser

_SPACE = r"[\t\n\f\r ]"
_NAME = r"[a-zA-Z][-a-zA-Z0-9_:]*+"
_VALUE = r""" "[^"]*+" | '[^']*+' | [^\s>"'=][^\s>]*+ """
_ATTRIBUTE = re.compile(rf"({_NAME}) (?: = ({_VALUE}) )?", re.VERBOSE)
_TEXT_AND_TAG = re.compile(
    rf"""(?P<text> [^<]*+ ) < (?:
        / (?P<ended> {_NAME} )
        | (?P<started> {_NAME} )
          (?P<attributes> (?: {_SPACE}++ {_NAME} (?: = (?:{_VALUE}) )? )*+ )
          {_SPACE}*+ (?P<empty> /? )
    ) >""",
    re.VERBOSE,
)
# Depending on the Python version, the base class parses the content of these tags as raw text.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


class TagParser(HTMLParser):
    """Calls the same handlers as ``HTMLParser``; a missing attribute value may be passed as "".

    The base class runs several regex matches and counts lines for each tag. This parser consumes a
    well-formed tag and the preceding text in one match, and falls back to the base class otherwise.
    """

    def parse_starttag(self, start: int) -> int:
        pos = start
        while match := _TEXT_AND_TAG.match(self.rawdata, pos):
            text, end_tag, start_tag, attributes, self_closing = match.groups()
            tag = (end_tag or start_tag).lower()
            if tag in _RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(tag)
            elif self_closing:
                self.handle_startendtag(tag, _split_attributes(attributes))
            else:
                self.handle_starttag(
                    tag, _split_attributes(attributes) if attributes else []
                )
            pos = match.end()
        return pos if pos > start else super().parse_starttag(start)


def _split_attributes(attributes: str) -> list[tuple[str, str]]:
    return [
        (name.lower(), unescape(value[1:-1] if value.startswith(('"', "'")) else value))
        for name, value in _ATTRIBUTE.findall(attributes)
    ]
