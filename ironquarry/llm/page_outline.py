"""Parses a web page into layout branches and their text blocks.

A branch is a layout element, such as a `div` or a `nav`. Paragraphs and headings are treated as
content of the enclosing branch. Each branch's node id is a hash of its site and DOM path, so the
same path has the same id on all pages of a site.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# HTML tags grouped by how the parser treats them.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
LAYOUT_TAGS = set("article center div form main section".split()) | BOILERPLATE_TAGS
LAYOUT_TAGS_OUTSIDE_ARTICLES = set("dl ol table td ul".split())
TEXT_BLOCK_TAGS = set(
    "address blockquote body caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "li p pre summary th tr".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | LAYOUT_TAGS_OUTSIDE_ARTICLES | TEXT_BLOCK_TAGS
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}

# Words in classes, ids and ARIA roles that commonly indicate boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)

# Generic words for the type of component, as in "share-buttons" or "related-posts".
COMPONENT_NAMES = set(
    "area article articles bar block bottom box button buttons container entry form icons inline "
    "inner item label links list main panel post posts section signup site slot stories text tools "
    "top unit widget wrap wrapper".split()
)

# Modifier classes such as "has-sidebar" or "tag-social" describe an article, not boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _classify_element(tag: str, names: list[str], is_hidden: bool) -> str | None:
    """Classify an element by its own markup as "aside", "article", "form", "hint" or None.

    "aside" means boilerplate, and "hint" means an ambiguous name such as "market-share". Comment
    sections are always boilerplate: their text varies as much as an article's, so they can only be
    detected by name.
    """
    candidates = [
        words for words in map(_split_name, names) if words & BOILERPLATE_NAMES
    ]
    has_boilerplate_name = any(
        words <= BOILERPLATE_NAMES | COMPONENT_NAMES or words & {"comment", "comments"}
        for words in candidates
    )
    if tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_name:
        return "aside"
    if tag in ("article", "main", "form"):
        return "form" if tag == "form" else "article"
    return "hint" if candidates else None


@dataclass
class _Branch:
    node: int
    parent: int
    tag: str
    mark: str | None = None
    in_article: bool = False
    children: list[str] = field(default_factory=list)
    namesakes: Counter = field(default_factory=Counter)
    link_characters: int = 0


class _OutlineParser(HTMLParser):
    def __init__(self, site_hash: int):
        super().__init__()
        self.branches = [_Branch(site_hash, -1, "body")]
        self.blocks: list[tuple[int, str]] = []
        self.headline_branches: list[int] = []
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._unseen = 0
        self._pieces: list[str] = []

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers read `<![...]>` as a comment, whereas the base class raises on unknown ones.
        return self.parse_bogus_comment(start, report)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self._pieces.append(" ")
        if tag in _BLOCK_TAGS and not self._unseen:
            self.end_block()
            if self._open_tags["p"]:
                self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
                self.handle_endtag(tag)
        if tag not in VOID:
            is_block = tag in _BLOCK_TAGS and not self._unseen
            branch_index = (
                self._place(tag, dict(attributes)) if is_block else self._open[-1][1]
            )
            self._open.append((tag, branch_index))
            self._open_tags[tag] += 1
            self._unseen += tag in IGNORED_TAGS

    def _place(self, tag: str, attributes: dict[str, str | None]) -> int:
        """Add a block element to its parent and return the branch index for its content."""
        parent_index = self._open[-1][1]
        parent, names = self.branches[parent_index], []
        if attributes and tag != "body":
            # Ignore the id of a heading or paragraph, which is usually a slug of its text.
            keys = (
                ("class", "role") if tag in TEXT_BLOCK_TAGS else ("class", "role", "id")
            )
            names = _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(attributes.get(k) or "" for k in keys)
            ).split()
        words = sorted(_split_name(" ".join(names)))
        label = ".".join([tag, *words])
        parent.children.append(label)

        tag = "main" if attributes.get("role") == "main" else tag
        category = _classify_element(tag, names, "hidden" in attributes)
        if category == "hint" and parent.in_article and not attributes.get("class"):
            # An article section's id is a slug of its heading, so it does not imply boilerplate.
            category = None
        is_layout = not parent.in_article and (
            tag in LAYOUT_TAGS_OUTSIDE_ARTICLES or words
        )
        if not (tag in LAYOUT_TAGS or category or is_layout):
            return parent_index
        parent.namesakes[label] += 1
        node_id = _hash_text(f"{label}#{parent.namesakes[label]}", parent.node)
        in_article = parent.in_article or tag in ("article", "main")
        self.branches.append(_Branch(node_id, parent_index, tag, category, in_article))
        return len(self.branches) - 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag not in IGNORED_TAGS and self._open[-1][0] in _BLOCK_TAGS:
            # Close a misnested inline element without closing the block inside it.
            self._open_tags[tag] -= 1
            return
        closed_tag = None
        while closed_tag != tag and len(self._open) > 1:
            closed_tag, branch_index = self._open.pop()
            self._open_tags[closed_tag] = max(self._open_tags[closed_tag] - 1, 0)
            self._unseen -= closed_tag in IGNORED_TAGS
            if closed_tag == "h1":
                self.headline_branches.append(branch_index)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self.branches[self._open[-1][1]].link_characters += len(data.strip())

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self._pieces.clear()
            if text:
                self.blocks.append((self._open[-1][1], text))


def _unmark_content_wrappers(parser: _OutlineParser) -> None:
    """Clear boilerplate marks on branches that wrap the article headline or `main` element."""
    branches = parser.branches
    headline_indices = [i for i in parser.headline_branches if branches[i].in_article]
    main_indices = [i for i, branch in enumerate(branches) if branch.tag == "main"]
    for index in (*headline_indices[:1], *main_indices[:1]):
        while index >= 0 and branches[index].tag not in ("aside", "footer", "nav"):
            is_article = branches[index].tag in ("article", "main")
            branches[index].mark = "article" if is_article else None
            index = branches[index].parent


def outline(host: str, html: str) -> tuple[list[tuple], list[tuple[int, str]]]:
    """Return a page's branches, parents first, and its (branch, text) blocks in document order.

    A branch is (node, parent, mark, style, link_characters), where style is a hash of its sequence
    of child labels. Malformed HTML never raises. A page without a host is treated as its own site.
    """
    parser = _OutlineParser(_hash_text(host or html))
    parser.feed(html)
    # A truncated tag or comment stays in the buffer. Skip close() so it is not flushed as text.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    _unmark_content_wrappers(parser)
    branches = [
        (
            branch.node,
            branch.parent,
            branch.mark,
            _hash_text(" ".join(branch.children)),
            branch.link_characters,
        )
        for branch in parser.branches
    ]
    return branches, parser.blocks
