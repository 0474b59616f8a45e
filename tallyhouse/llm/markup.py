"""Extract visible text and metadata from real-world, possibly malformed HTML.

Every pattern runs in linear time. Unclosed tags and elements extend to the end of the page.
"""

import html
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

# Matches the rest of a tag after its name. A quoted attribute value may contain ">".
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""

# Elements that begin a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main "
    "nav ol option p pre section table td th title tr ul".split()
)

_NON_RENDERED_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BOILERPLATE_RE = re.compile(
    r"<(nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\Z)", re.I | re.S
)
_TAG_RE = re.compile(rf"<(?=[a-zA-Z/!?])/?([^\s/>=]*+){_TAG_TAIL_PATTERN}")
_METADATA_TAG_RE = re.compile(
    rf"<(html|base|meta|a|link|img|iframe)(?=[\s/>])({_TAG_TAIL_PATTERN})", re.I
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
_TITLE_RE = re.compile(r"<title(?=[\s>])[^<>]*+>([^<]*+)", re.I)

# Fast path: most links are already normalised root-relative paths that only need the page's origin prepended.
_ORIGIN_RE = re.compile(r"https?://[\w.:-]++(?=[/?#]|\Z)", re.A)
_PLAIN_PATH_RE = re.compile(r"(?:/[^./?#;\s][^/?#;\s]*+)++/?")


def strip_non_rendered(page: str) -> str:
    """Remove comments, scripts, styles and templates. The other functions expect pages cleaned this way."""
    return _NON_RENDERED_RE.sub("", page)


def strip_boilerplate(page: str) -> str:
    """Remove navigation, sidebars and footers."""
    return _BOILERPLATE_RE.sub("<p>", page)


def extract_visible_text(page: str) -> str:
    """Return the page text with one line per block element, entities decoded and whitespace collapsed."""
    parts = _TAG_RE.split(page.replace("\n", " "))
    parts[1::2] = ["\n" if name.lower() in _BLOCK_TAGS else "" for name in parts[1::2]]
    lines = filter(None, map(str.strip, html.unescape("".join(parts)).split("\n")))
    # Space is the only printable whitespace character, so most lines can skip the split and join.
    return "\n".join(
        [
            line if line.isprintable() and "  " not in line else " ".join(line.split())
            for line in lines
        ]
    )


def extract_title(page: str) -> str | None:
    """Return the text of the first title element, or None if there is none."""
    match = _TITLE_RE.search(page)
    return match and " ".join(html.unescape(match[1]).split())


def iter_metadata_tags(page: str) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield the name and attributes of each metadata or link tag, in document order."""
    for tag in _METADATA_TAG_RE.finditer(page):
        attributes = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(
            tag[2]
        ):
            attributes.setdefault(
                name.lower(), html.unescape(double_quoted or single_quoted or unquoted)
            )
        yield tag[1].lower(), attributes


def resolve_links(base_url: str, targets: Iterable[str]) -> Iterator[str]:
    """Resolve link targets to absolute URLs. Targets that cannot be resolved are yielded unchanged."""
    origin = _ORIGIN_RE.match(base_url)
    for target in targets:
        try:
            yield (
                origin[0] + target
                if origin and _PLAIN_PATH_RE.fullmatch(target)
                else urljoin(base_url, target.strip())
            )
        except ValueError:
            yield target


def declared_language(page: str) -> str:
    """Return the lowercase primary language code declared by the html or a meta element, or "" if there is none."""
    for name, attributes in iter_metadata_tags(page):
        if name == "html":
            value = attributes.get("lang") or attributes.get("xml:lang")
        else:
            value = attributes.get(
                "http-equiv", ""
            ).lower() == "content-language" and attributes.get("content")
        if value and (match := re.match(r"\s*([a-z]{2,3})(?![a-z])", value.lower())):
            return match[1]
    return ""
