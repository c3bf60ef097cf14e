"""Parse HTML, even if malformed, into a tree of block elements with text blocks as leaves.

Inline markup is flattened, and elements without visible text are dropped. An element with a single
child is merged into it. Each node has *cues*: feature flags from its tags, attributes and text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Block-level tags, grouped by the cue they set.
_BLOCK_TAGS = {
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "box": "div section center details summary hgroup",
}
# Keywords in class, id, role or itemprop attributes, grouped by the cue they set.
_NAME_KEYWORDS = {
    "named_content": "article body content entry main maincontent post prose story text",
    "named_comments": "comment comments commentlist discussion disqus replies reply responses",
    "header": "header masthead topbar brand logo",
    "named_meta": "author byline date dateline meta tags timestamp",
    "named_boilerplate": """
        ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer
        foot footer gdpr legal login menu modal nav navbar navigation newsletter notice overlay
        pager pagination popular popup promo rail recommended related search share sharing side
        sidebar signup social sponsor sponsored subscribe teaser toolbar trending widget
    """,
}
# Phrases typical of boilerplate notices and of attribution lines on user comments.
_NOTICE_RE = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|subscribe|sign up|advertis|sponsor"
)
_ATTRIBUTION_RE = re.compile(
    r"\b(?:says|said|wrote|ago|repl(?:y|ies)|comments?|posted)\b"
)
_MAX_BOILERPLATE_CHARS = 200

_TEXT_CUES = ("sentence", "notice", "attribution", "in_title")
CUES = (
    *{**_BLOCK_TAGS, **_NAME_KEYWORDS},
    "title_like",
    "has_class",
    "control",
    *_TEXT_CUES,
)
CUE_BITS = {name: 1 << index for index, name in enumerate(CUES)}

_CUE_BY_TAG = {
    tag: CUE_BITS[cue] for cue, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_CUE_BY_KEYWORD = {
    word: CUE_BITS[cue]
    for cue, words in _NAME_KEYWORDS.items()
    for word in words.split()
}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "textarea",
        "title",
        "iframe",
        "noscript",
        "noframes",
    )
}
_IGNORED_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "video",
    "audio",
    "select",
    "button",
    "label",
}
_CONTROL_TAGS = {"input", "textarea", "select", "button"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    "li": ("li",),
    "p": _HEADING_TAGS,
}
_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names like "has-sidebar" or "tag-social" describe an element's contents or category, not its role.
_QUALIFIER_RE = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """Tree node, stored in post-order. ``first`` is the index at which its subtree begins.

    ``shape`` is the tag and class, and ``height`` is the distance to the deepest leaf.
    """

    first: int
    cues: int = 0
    text: str = ""
    link_chars: int = 0
    shape: str = ""
    height: int = 0
    parent: int = -1


@dataclass(slots=True)
class _OpenElement:
    tag: str
    cues: int = 0
    shape: str = ""
    children: list[int] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Return a page's nodes in post-order (root last), or an empty list if no text is visible."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if tag in _RAW_TEXT_END and not attributes.endswith("/"):
                raw_end = _RAW_TEXT_END[tag].search(html, position)
                if tag == "title" and not builder.title:
                    builder.title = " ".join(
                        _decode_entities(html[position : raw_end.start()]).split()
                    )
                builder.end(tag)
                position = raw_end.end()
    builder.text(html[position:])
    return builder.finish()


class _TreeBuilder:
    """Builds nodes from tags and text, inferring missing end tags and ignoring unmatched ones."""

    def __init__(self) -> None:
        self.title = ""
        self._nodes: list[Node] = []
        self._stack = [_OpenElement("")]
        self._open = Counter()
        self._run: list[str] = []
        self._run_cues = self._link_chars = 0
        # Stack depths at which the current link and hidden element were opened (0 if none).
        self._link_depth = self._unseen_depth = 0
        self._unseen_tag, self._unseen_nesting = "", 0

    def text(self, raw_text: str) -> None:
        if not self._unseen_depth and (self._run or raw_text.strip()):
            self._run.append(_decode_entities(raw_text))
            self._link_chars += len(self._run[-1]) if self._link_depth else 0

    def start(self, tag: str, attributes: str) -> None:
        cues, shape, is_hidden = _parse_start_tag(tag, attributes)
        if tag in _CUE_BY_TAG:
            self._end_run()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._stack.append(_OpenElement(tag, cues, shape))
            self._open[tag] += 1
        elif tag == "hr" or (
            tag == "br" and "".join(self._run[-2:]).strip(" \t\r\n") == "\v"
        ):
            self._end_run()
        elif tag == "br":
            self._run += ["", "\v"] if self._run else []
        elif tag in _CONTROL_TAGS:
            self._stack[-1].cues |= CUE_BITS["control"]
        elif tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0
        elif not self._run and tag not in _VOID_TAGS:
            self._run_cues |= cues
        if self._unseen_depth:
            self._unseen_nesting += tag == self._unseen_tag
        elif is_hidden:
            self._unseen_tag, self._unseen_nesting, self._unseen_depth = (
                tag,
                1,
                len(self._stack),
            )

    def end(self, tag: str) -> None:
        if tag in _CUE_BY_TAG:
            self._end_run()
            if tag in _HEADING_TAGS and self._stack[-1].tag in _HEADING_TAGS:
                tag = self._stack[-1].tag
            while self._open[tag] and self._close() != tag:
                pass
            return
        if tag == "a":
            self._link_depth = 0
        if self._unseen_depth and tag == self._unseen_tag:
            self._unseen_nesting -= 1
            self._unseen_depth *= self._unseen_nesting > 0
        self._run_cues *= bool(self._run)

    def finish(self) -> list[Node]:
        self._end_run()
        while self._stack:
            self._close()
        return self._nodes

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            cues = CUE_BITS["sentence"] * (text[-1] in '.!?…。"”')
            if len(text) <= _MAX_BOILERPLATE_CHARS:
                lower_text = text.lower()
                cues |= self._run_cues | CUE_BITS["in_title"] * (text in self.title)
                cues |= CUE_BITS["notice"] * bool(_NOTICE_RE.search(lower_text))
                cues |= CUE_BITS["attribution"] * bool(
                    _ATTRIBUTION_RE.search(lower_text)
                )
            self._stack[-1].children.append(len(self._nodes))
            self._nodes.append(
                Node(len(self._nodes), cues, text, min(self._link_chars, len(text)))
            )
        self._run, self._run_cues, self._link_chars = [], 0, 0

    def _close(self) -> str:
        element, nodes = self._stack.pop(), self._nodes
        self._open[element.tag] -= 1
        self._link_depth *= self._link_depth <= len(self._stack)
        self._unseen_depth *= self._unseen_depth <= len(self._stack)
        if len(element.children) > 1:
            children = [nodes[index] for index in element.children]
            for child in children:
                child.parent = len(nodes)
            nodes.append(
                Node(children[0].first, height=1 + max(c.height for c in children))
            )
        if element.children:
            nodes[-1].cues |= element.cues
            nodes[-1].shape = element.shape
        if self._stack and element.children:
            self._stack[-1].children.append(len(nodes) - 1)
        elif self._stack:
            self._stack[-1].cues |= element.cues & CUE_BITS["control"]
        return element.tag


def _parse_start_tag(tag: str, attributes: str) -> tuple[int, str, bool]:
    """Return a start tag's cue bitmask, its shape, and whether its content is hidden."""
    return _parse_attributes(
        tag, "" if tag in ("a", "html", "body") or tag in _VOID_TAGS else attributes
    )


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, attributes: str) -> tuple[int, str, bool]:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    cues = _CUE_BY_TAG.get(tag, 0) | CUE_BITS["title_like"] * (tag == "h2")
    cues |= CUE_BITS["has_class"] * ("class" in values)
    for word in _WORD_RE.findall(_QUALIFIER_RE.sub("", names)):
        cues |= _CUE_BY_KEYWORD.get(word.lower(), 0)
    is_hidden = (
        tag in _IGNORED_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return (
        cues,
        f"{tag} {values.get('class', '')}",
        bool(is_hidden) and not attributes.endswith("/"),
    )


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # A numeric character reference exceeded Python's digit limit for integer conversion.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
