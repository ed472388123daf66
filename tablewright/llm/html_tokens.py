"""Tokenize an HTML page into tags and text runs, each labelled with its zone of the page."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# HTML tag names, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset("blockquote br p pre".split())
LIST_TAGS = frozenset("dd dl dt li ol table tbody td th thead tr ul".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
TAG_KINDS = {
    **dict.fromkeys(INLINE_TAGS, "inline"),
    **dict.fromkeys(HEADING_TAGS, "heading"),
    **dict.fromkeys(PARAGRAPH_TAGS, "paragraph"),
    **dict.fromkeys(LIST_TAGS, "list"),
    "a": "link",
}
# Without markup hints, body text shorter than this is treated as a tagline or notice rather than an article.
MIN_ARTICLE_WORDS = 20

# Keywords in id, class and role attributes that commonly identify the boilerplate around an article.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I
)
_LANDMARK = re.compile(r"""(?<![\w-])role\s*=\s*["']?(article|main)\b""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""", re.I
)
# Classes such as has-sidebar and category-ads describe an element's context or topic, not its purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open HTML element and the context inherited from its ancestors.

    ``article``, ``furniture`` and ``main`` are the ids of the enclosing article, boilerplate and main elements,
    or 0 if there is none. A main element also acts as the article for content outside any nested article.
    ``outer`` is the id of the boilerplate element enclosing ``furniture``. ``sealed`` means the element is hidden
    or inside unambiguous boilerplate, as opposed to a form or an attribute keyword match.
    """

    name: str
    kind: str = "other"
    article: int = 0
    furniture: int = 0
    in_header: bool = False
    main: int = 0
    outer: int = 0
    sealed: bool = False

    @property
    def is_left_out(self) -> bool:
        """Whether the element is excluded as boilerplate. In a header, only headings inside an article are kept."""
        return (
            bool(self.furniture)
            or self.in_header
            and not (self.article and self.kind == "heading")
        )


class Token(NamedTuple):
    """A tag or a text run. A tag's ``text`` is a space if it marks a block boundary.

    ``zone`` is ``furniture`` (boilerplate), ``article``, ``outside`` the article, or ``unmarked`` if the page
    has no article markup.
    """

    text: str
    words: int
    kind: str
    zone: str


def _scan(page: str) -> Iterator[tuple[str, str, str]]:
    """``("", name, attributes)`` for a start tag, ``("/", name, "")`` for an end tag, ``("", "", text)`` for text."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        if pos < match.start():
            yield "", "", page[pos : match.start()]
        pos, (slash, name, attributes) = match.end(), match.groups("")
        name = name.lower()
        if name in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, pos)
                pos = end_tag.end() if end_tag else len(page)
        elif name:
            yield slash, name, attributes
    if pos < len(page):
        yield "", "", page[pos:]


def _extract_attribute_words(name: str, attributes: str) -> set[str]:
    """Extract keywords from class, id and role attributes. Heading ids are skipped as they only repeat the text."""
    matches = _NAMING_ATTRIBUTE.findall(attributes)
    values = " ".join(
        "".join(value)
        for key, *value in matches
        if name not in HEADING_TAGS or key.lower() != "id"
    )
    return set(map(str.lower, _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", values))))


def _is_hidden(attributes: str) -> bool:
    return (
        bool(_HIDDEN.search(attributes))
        or "hidden" in _QUOTED.sub("", attributes).replace("=", " =").split()
    )


def _open_element(
    parent: Element, name: str, attributes: str, node_id: int, is_wrapper: bool
) -> Element:
    role = (
        landmark[1].lower()
        if attributes and (landmark := _LANDMARK.search(attributes))
        else name
    )
    if role == "main" and not _is_hidden(attributes):
        return Element(name, article=node_id, main=node_id)
    keywords = (
        _extract_attribute_words(name, attributes)
        if attributes and name not in ("html", "body")
        else set()
    )
    hidden = bool(attributes) and _is_hidden(attributes)
    boilerplate = parent.furniture
    outer = parent.outer
    sealed = parent.sealed
    if (
        name in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        or hidden
    ) and not is_wrapper:
        boilerplate, outer, sealed = (
            node_id,
            boilerplate,
            sealed or hidden or name in BOILERPLATE_TAGS and name != "form",
        )
    if role == "article":
        return Element(
            name,
            article=node_id,
            furniture=boilerplate,
            main=parent.main,
            outer=outer,
            sealed=sealed,
        )
    kind = TAG_KINDS.get(name, "other")
    if kind == "inline" or parent.kind == "heading":
        kind = parent.kind
    in_header = parent.in_header or name == "header" or "header" in keywords
    return Element(
        name, kind, parent.article, boilerplate, in_header, parent.main, outer, sealed
    )


def _scan_page(
    page: str, wrappers: set[int]
) -> Iterator[tuple[str, int, str, Element]]:
    """Yield each token's text, word count, kind and element. Unclosed and unmatched tags are tolerated."""
    stack, open_counts = [Element("")], Counter()

    def close_element(name: str) -> Element:
        while True:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name == name:
                return element

    for node_id, (slash, name, data) in enumerate(_scan(page), 1):
        element = stack[-1]
        if not name:
            text = html.unescape(data)
            yield text, len(text.split()), element.kind, element
            continue
        if open_counts[name] and (
            slash or name in IMPLICITLY_CLOSED_TAGS and name == element.name
        ):
            element = close_element(name)
        if not slash:
            if open_counts["p"] and name not in INLINE_TAGS and name not in VOID_TAGS:
                close_element("p")
            element = _open_element(stack[-1], name, data, node_id, node_id in wrappers)
            if name not in VOID_TAGS and not (data.endswith("/") and name != "a"):
                stack.append(element)
                open_counts[name] += 1
        yield (
            "" if name in INLINE_TAGS else " "
        ), 0, f"{TAG_KINDS.get(name, 'other')} tag", element


def _summarize_parts(
    tokens: Iterable[tuple[int, int, Element]],
) -> tuple[Counter, set[int]]:
    """Aggregate ``(part id, word count, element)`` tuples into word counts per part and the parts with an h1."""
    word_counts, h1_parts = Counter(), set()
    for part, words, element in tokens:
        word_counts[part] += words
        if element.name == "h1":
            h1_parts.add(part)
    return word_counts, h1_parts


def _roll_up_counts(counts: Counter, parents: dict[int, int]) -> Counter:
    """Return each boilerplate element's count, including the counts of all nested boilerplate."""
    totals = counts.copy()
    for part in sorted(parents, reverse=True):
        totals[parents[part]] += totals[part]
    return totals


def _find_titled_wrappers(walked: list[tuple[str, int, str, Element]]) -> set[int]:
    """Find boilerplate elements, at any depth, that contain an h1 and most of the page's words."""
    parents = {
        element.furniture: element.outer for *_, element in walked if element.furniture
    }
    counts, h1_parts = _summarize_parts(
        (element.furniture, words, element) for _, words, _, element in walked
    )
    sizes = _roll_up_counts(counts, parents)
    titles = _roll_up_counts(Counter(h1_parts), parents)
    total = counts.total()
    return {part for part in parents if titles[part] and 2 * sizes[part] > total}


def _find_untitled_wrappers(walked: list[tuple[str, int, str, Element]]) -> set[int]:
    """Select boilerplate elements to treat as wrappers, by descending body word count, until an article is found."""
    parents = {}
    body_words = Counter()
    article_words = Counter()
    heading_words = Counter()
    for _, words, kind, element in walked:
        if element.sealed:
            continue
        if element.furniture:
            parents[element.furniture] = element.outer
        if kind == "heading":
            heading_words[element.furniture] += words
        elif words and kind != "link" and not element.in_header:
            body_words[element.furniture] += words
            article_words[element.furniture] += words * bool(element.article)
    sizes = _roll_up_counts(body_words, parents)
    signals = _roll_up_counts(article_words + heading_words, parents)
    wrappers = set()
    included_words = body_words[0]
    has_article = article_words[0]
    for part in sorted(parents, key=lambda part: (-sizes[part], part)):
        if has_article or included_words >= min(MIN_ARTICLE_WORDS, sizes[part]):
            break
        if signals[part] or sizes[part] >= MIN_ARTICLE_WORDS:
            wrappers.add(part)
            included_words = included_words + body_words[part]
            has_article = article_words[part]
    return wrappers


def _scan_ignoring_wrappers(page: str) -> list[tuple[str, int, str, Element]]:
    """Scan the page, treating apparent boilerplate that contains the article as a plain wrapper.

    Takes at most three passes, regardless of nesting depth.
    """
    wrappers = set()
    tokens = list(_scan_page(page, wrappers))
    for find_wrappers in _find_titled_wrappers, _find_untitled_wrappers:
        if new_wrappers := find_wrappers(tokens):
            wrappers |= new_wrappers
            tokens = list(_scan_page(page, wrappers))
    return tokens


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a full page, skipping scripts, styles, comments and the title.

    The article is the largest article or main element with an h1, falling back to the largest with at least a
    quarter of the page's words. Smaller ones are treated as teasers. If a main element has the heading and a
    nested article element has the body, both are included.
    """
    tokens = _scan_ignoring_wrappers(page)
    included = (
        (element.article, words, element)
        for _, words, _, element in tokens
        if not element.is_left_out
    )
    sizes, h1_parts = _summarize_parts(included)
    min_words = sizes.total() / 4
    candidates = [
        part
        for part, size in sizes.items()
        if part and size and (part in h1_parts or size >= min_words)
    ]
    article_id = max(
        candidates, key=lambda part: (part in h1_parts, sizes[part]), default=None
    )
    body_id = max(candidates, key=sizes.get, default=None)
    contains_body = any(
        element.article == body_id and element.main == article_id
        for *_, element in tokens
    )
    content_ids = {article_id, body_id} if contains_body else {article_id}

    def get_zone(element: Element) -> str:
        if element.is_left_out:
            return "furniture"
        return (
            "unmarked"
            if article_id is None
            else "article" if element.article in content_ids else "outside"
        )

    return [
        Token(text, words, kind, get_zone(element))
        for text, words, kind, element in tokens
    ]
