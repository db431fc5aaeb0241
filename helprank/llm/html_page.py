"""Extract the visible text, title, meta tags and links from an HTML page in a single linear scan."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "audio": "src",
    "embed": "src",
    "iframe": "src",
    "img": "src",
    "script": "src",
    "source": "src",
    "video": "src",
}
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Every alternative can also terminate at the end of the input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|template)(?=[\s/>])({_INSIDE_TAG})>?(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_INSIDE_TAG})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass
class HtmlPage:
    """A parsed page. `text` has a line for the title and each block, with entities decoded and whitespace collapsed."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> "HtmlPage":
        page, (leading_text, *tokens) = cls(), _MARKUP.split(html.replace("\0", ""))
        text_parts, open_anchor = [leading_text], None
        for raw_tag, raw_attrs, content, tag, attrs, tail_text in zip(
            *[iter(tokens)] * 6
        ):
            tag = (tag or raw_tag or "").lower()
            attrs = attrs or raw_attrs
            if open_anchor and tag in ("a", "/a"):
                link, start = open_anchor
                link["text"], open_anchor = (
                    _normalize_text("".join(text_parts[start:]).replace("\0", " ")),
                    None,
                )
            if tag.removeprefix("/") in _BLOCK_TAGS:
                text_parts.append("\0")
            elif tag == "title" and page.title is None:
                page.title = _normalize_text(content or "")
                text_parts.append(f"\0{content or ''}\0")
            elif tag == "meta" and attrs:
                page.metas.append(_parse_attributes(attrs))
            elif (
                attrs
                and (url_attr := _LINK_ATTRIBUTES.get(tag))
                and (url := _parse_attributes(attrs).get(url_attr))
            ):
                page.links.append({"path": f"{tag.upper()}@/{url_attr}", "url": url})
                if tag == "a":
                    open_anchor = page.links[-1], len(text_parts)
            text_parts.append(tail_text)
        page.text = "\n".join(
            filter(
                None,
                map(_normalize_text, filter(None, "".join(text_parts).split("\0"))),
            )
        )
        return page


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _parse_attributes(attr_text: str) -> dict[str, str]:
    attributes = {}
    for name, *value_groups in _ATTRIBUTE.findall(attr_text):
        attributes.setdefault(name.lower(), unescape("".join(value_groups)))
    return attributes
