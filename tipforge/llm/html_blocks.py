"""Extract blocks of visible text from a web page in linear time.

No DOM tree is built, so unclosed, unmatched and deeply nested tags are all handled safely.
"""

import functools
import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column

from tipforge.llm.texts import apply_text_udf

BLOCKS_TYPE = """array<struct<text: string, words: int, link_density: double, rank: int,
    in_furniture: int, in_article: int, in_main: int>>"""

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects integer strings with thousands of digits. A valid code point has at most seven.
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*")

# Block-level elements, void elements, and elements whose content is not visible text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys("p h1 h2 h3 h4 h5 h6".split(), _BLOCK_TAGS),
    **dict.fromkeys(("td", "th"), ("td", "th", "tr")),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    "li": ("li",),
    "tr": ("tr",),
}

# Ranks of single-block elements, from list items up to the main heading. Other text has rank 0.
_TAG_RANKS = {
    **dict.fromkeys("li dd dt td th caption figcaption".split(), 1),
    **dict.fromkeys("p pre blockquote".split(), 2),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), 3),
    "h1": 4,
}

# Tags, and keywords in classes, ids and roles, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disclaimer disqus footer header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_PLAIN, _HIDDEN, _LINK, _FURNITURE, _ARTICLE = range(5)


def extract_text_blocks(page: Column) -> Column:
    """Return a page's text blocks in document order, as a ``BLOCKS_TYPE`` array.

    Character references are decoded and whitespace is collapsed to single spaces. A block ends at a
    block-level element or two consecutive line breaks. ``link_density`` is the fraction of its
    words inside links. ``in_furniture`` is 1 inside boilerplate markup such as menus, ads and
    comments. ``in_article`` is 1 inside article markup, -1 outside it and 0 if the page has none.
    ``in_main`` is 1 inside the element with the most body text.
    """
    return apply_text_udf(
        lambda pages: list(map(flatten, pages.to_pylist())), BLOCKS_TYPE, page
    )


def flatten(page: str) -> list[tuple]:
    parser = _BlockParser()
    leading_text, *parts = _MARKUP_PATTERN.split(
        page.removeprefix("\N{BYTE ORDER MARK}")
    )
    parser.text(leading_text)
    for _, closing_slash, tag, attributes, text in zip(*[iter(parts)] * 5, strict=True):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.close("")
    return _add_context_features(parser.blocks, parser.marked)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    role: int
    parent: "_Element | None"
    # The element contains ``blocks[first:stop]``.
    first: int
    stop: int = 0


class _BlockParser:
    """Collects text blocks with their enclosing elements, plus boilerplate and article elements."""

    def __init__(self):
        self.blocks, self.marked = [], []
        self.holder = _Element("", _PLAIN, None, 0)
        self.stack = [self.holder]
        self.open_tags = Counter([""])
        self.depths = [0] * 5
        self.pieces = []
        self.link_words = 0
        self.after_break = False

    def text(self, text: str) -> None:
        if self.depths[_HIDDEN]:
            return
        if "&" in text:
            text = html.unescape(
                _NUMERIC_CHAR_REF_PATTERN.sub(_truncate_char_ref, text)
            )
        self.pieces.append(text)
        self.after_break = self.after_break and text.isspace()
        if self.depths[_LINK]:
            self.link_words += len(text.split())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or (tag == "br" and self.after_break):
            self.end_block()
        if tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        if tag == "a":
            self.close(tag)
        while tag in _IMPLICITLY_CLOSED_BY.get(self.holder.tag, ()):
            self.close(self.holder.tag)
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            return
        element = _Element(
            tag, _classify_element(tag, attributes), self.holder, len(self.blocks)
        )
        self.stack.append(element)
        self.open_tags[tag] += 1
        self.depths[element.role] += 1
        if is_block:
            self.holder = element
            if element.role in (_FURNITURE, _ARTICLE):
                self.marked.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            element = self.stack.pop()
            if element is self.holder:
                self.end_block()
                self.holder = element.parent
            element.stop = len(self.blocks)
            self.open_tags[element.tag] -= 1
            self.depths[element.role] -= 1

    def end_block(self) -> None:
        if self.pieces and (words := "".join(self.pieces).split()):
            link_words = min(self.link_words, len(words))
            self.blocks.append((" ".join(words), len(words), link_words, self.holder))
        self.pieces, self.link_words, self.after_break = [], 0, False


def _truncate_char_ref(match: re.Match) -> str:
    return match[0] if len(match[0]) < 12 else f"&#0{match[1]}"


def _classify_element(tag: str, attributes: str) -> int:
    if tag == "a":
        return _LINK if "href" in attributes.lower() else _PLAIN
    return (
        _classify_by_attributes(tag, attributes)
        if attributes
        else _classify_bare_tag(tag)
    )


def _classify_by_attributes(tag: str, attributes: str = "") -> int:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    style = values.get("style", "").replace(" ", "")
    if tag in ("html", "body"):
        return _PLAIN
    if tag in _HIDDEN_TAGS or "hidden" in values or "display:none" in style:
        return _HIDDEN
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    words = re.findall("[a-z]+", semantic_names)
    if (
        tag == "form"
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        return _FURNITURE
    return _PLAIN if _ARTICLE_KEYWORDS.isdisjoint([tag, *words]) else _ARTICLE


_classify_bare_tag = functools.lru_cache(256)(_classify_by_attributes)


def _add_context_features(
    blocks: list[tuple], marked_elements: list[_Element]
) -> list[tuple]:
    non_link_words = [words - link_words for _, words, link_words, _ in blocks]
    words_before = [0, *itertools.accumulate(non_link_words)]
    titles_before = [0, *itertools.accumulate(block[3].tag == "h1" for block in blocks)]

    def is_page_wrapper(element: _Element) -> bool:
        """Detect page-wide wrappers, such as a form or an outer container named after its sidebar."""
        return (
            element.tag not in _BOILERPLATE_TAGS
            and titles_before[element.stop] > titles_before[element.first]
            and 2 * (words_before[element.stop] - words_before[element.first])
            > words_before[-1]
        )

    in_boilerplate = _flag_contained_blocks(
        [e for e in marked_elements if e.role == _FURNITURE and not is_page_wrapper(e)],
        len(blocks),
    )
    content_before = [0, *itertools.accumulate(not inside for inside in in_boilerplate)]
    articles = [
        e
        for e in marked_elements
        if e.role == _ARTICLE and content_before[e.stop] > content_before[e.first]
    ]
    in_article = [
        2 * inside - 1 if articles else 0
        for inside in _flag_contained_blocks(articles, len(blocks))
    ]

    # A block's non-link words get full weight in its container and half in that container's parent.
    scores = Counter()
    for (*_, block_element), words, is_boilerplate in zip(
        blocks, non_link_words, in_boilerplate, strict=True
    ):
        if not is_boilerplate:
            container = (
                block_element.parent
                if block_element.tag in _TAG_RANKS
                else block_element
            )
            scores[container] += 2 * words
            if container.parent:
                scores[container.parent] += words
    in_main = _flag_contained_blocks(
        [element for element, _ in scores.most_common(1)], len(blocks)
    )
    return [
        (
            text,
            words,
            link_words / words,
            _TAG_RANKS.get(block_element.tag, 0),
            *context_flags,
        )
        for (text, words, link_words, block_element), *context_flags in zip(
            blocks, in_boilerplate, in_article, in_main, strict=True
        )
    ]


def _flag_contained_blocks(elements: list[_Element], num_blocks: int) -> list[int]:
    """Return 1 for each block contained in any of the elements, and 0 otherwise."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.stop] -= 1
    return [int(depth > 0) for depth in itertools.accumulate(depth_deltas[:-1])]
