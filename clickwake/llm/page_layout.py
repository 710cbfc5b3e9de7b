"""Lenient single-pass HTML parser that represents a page as text blocks inside nested containers."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML elements grouped by layout role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption summary address".split()
)
CONTAINER_TAGS = set("article main section div center td".split())
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
OTHER_BLOCK_TAGS = set(
    "br hr ul ol dl table tr th blockquote figure details fieldset".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | OTHER_BLOCK_TAGS
IGNORED_TAGS = set("template svg canvas object video audio select button label".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": BLOCK_TAGS - {"br"}}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Class names such as `has-sidebar` or `tag-cookies` describe a state or topic, not the element.
MODIFIER_CLASS_PATTERN = re.compile(
    r"^(?:tag|category|author)-|(?:^|[-_])(?:has|is|no|with|without)[-_]"
)
ARTICLE_HEADER_PATTERN = re.compile(r"(?:article|content|entry|post|story)[-_]*header")
NUMERIC_SUFFIX_PATTERN = re.compile(r"(?<=[-_])[0-9].*|[0-9]{3}.*")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a container's score propagated to its parent, so the innermost wrapper of the prose scores highest.
SCORE_PROPAGATION_FACTORS = dict.fromkeys(CONTAINER_TAGS, 0.7) | {"section": 0.85}
SEMANTIC_MARKUP_BOOST = 3.0
MENU_LINKS, MENU_LINK_SHARE = 3, 0.7
PATH_STEPS, STEP_CHARS = 6, 80


@dataclass(slots=True, eq=False)
class Container:
    """An HTML element spanning the text blocks from index `first` to `end` (exclusive).

    `is_declared` means semantic markup identifies it as an article or the main content, and
    `is_furniture` marks boilerplate. `chars` counts only its own text; the other totals include
    its non-boilerplate descendants. `prose` measures text outside links.
    """

    tag: str
    parent: Container | None
    first: int
    end: int = 0
    classes: Sequence[str] = ()
    label: str = ""
    is_declared: bool = False
    is_furniture: bool = False
    is_hidden: bool = False
    has_main: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    kept_chars: int = 0
    heading_chars: int = 0
    prose: float = 0.0
    is_titled: bool = False
    paragraph_prose: float = 0.0

    @property
    def score(self) -> float:
        """The content score. Semantic markup boosts it, and paragraphs that are siblings of an `h1` count twice."""
        prose = self.prose + self.paragraph_prose * self.is_titled
        return prose * SEMANTIC_MARKUP_BOOST + 1 if self.is_declared else prose

    @property
    def step(self) -> str:
        return (self.tag + self.label)[:STEP_CHARS]

    @property
    def path(self) -> str:
        """The last `PATH_STEPS` steps of the CSS-style path, without positions or numeric suffixes, e.g. `body>div.post`."""
        steps, node = [], self
        while node and len(steps) < PATH_STEPS:
            steps.append(node.step)
            node = node.parent
        return ">".join(reversed(steps))

    @property
    def is_title_in_header(self) -> bool:
        """Whether this is a heading in an article's header, which is kept although the rest of the header is dropped."""
        header = self.parent
        if self.tag not in HEADING_TAGS or "header" not in header.step:
            return False
        return header.parent.is_declared or bool(
            ARTICLE_HEADER_PATTERN.search(header.step)
        )

    def take_in(self, child: Container) -> None:
        self.prose += child.prose * SCORE_PROPAGATION_FACTORS.get(child.tag, 1)
        self.paragraph_prose += child.prose if child.tag == "p" else 0
        self.kept_chars += child.kept_chars
        self.heading_chars += (
            child.kept_chars if child.tag in HEADING_TAGS else child.heading_chars
        )
        self.link_chars += child.link_chars
        self.links += child.links
        self.has_main |= child.has_main
        self.is_titled |= child.tag == "h1" and self.tag != "section"

    def describe(self, attribute_text: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        role = attributes.get("role", "")
        classes = [
            name
            for name in attributes.get("class", "").split()
            if not MODIFIER_CLASS_PATTERN.search(name)
        ]
        tokens = NAME_TOKEN_PATTERN.findall(
            " ".join([*classes, attributes.get("id", ""), role])
        )
        selectors = [f".{name}" for name in classes] or [
            f"#{name}" for name in attributes.get("id", "").split()
        ]
        self.classes, self.label = classes, "".join(
            sorted(
                {NUMERIC_SUFFIX_PATTERN.sub("*", selector) for selector in selectors}
            )
        )
        self.has_main |= role == "main" or attributes.get("itemprop") == "articleBody"
        self.is_declared |= self.has_main
        self.is_furniture |= (
            self.tag not in HEADING_TAGS
            and not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, tokens))
        )
        self.is_hidden |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )


class Page:
    def __init__(self, markup: str):
        self._blocks: list[tuple[str, Container]] = []
        self._containers = [Container("body", None, 0)]
        self._open = list(self._containers)
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        position = 0
        for match in MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(markup[position:])
        self._end_block()
        while self._open:
            self._close()
        self._weigh()

    def _add_text(self, text: str) -> None:
        node = self._open[-1]
        if node.tag in BLOCK_TAGS or not (node.is_hidden or node.is_furniture):
            text = (
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._open[-1]
            self._blocks.append((text, node))
            node.chars += len(text)
            node.kept_chars += len(text)
            node.link_chars += min(self._link_chars, len(text))
            node.prose += max(len(text) - self._link_chars, 0)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            return
        parent = self._open[-1]
        if tag == "a" and "href" in attributes.lower():
            self._in_link, parent.links = True, parent.links + 1
        node = Container(
            tag,
            parent,
            len(self._blocks),
            is_furniture=tag in BOILERPLATE_TAGS,
            has_headline=tag == "h1",
        )
        node.is_declared, node.has_main = tag in ("article", "main"), tag == "main"
        node.is_hidden = tag in IGNORED_TAGS or parent.is_hidden
        if attributes and (tag != "a" or "class" in attributes):
            node.describe(attributes)
        if tag in BLOCK_TAGS or node.is_hidden or node.is_furniture:
            self._containers.append(node)
            self._open.append(node)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "a" or tag in BLOCK_TAGS and tag not in PARAGRAPH_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass

    def _close(self) -> Container:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        node = self._open.pop()
        node.end = len(self._blocks)
        self._open_tags[node.tag] -= 1
        return node

    def _weigh(self) -> None:
        """Propagate scores bottom-up, skipping boilerplate, then propagate the boilerplate flag to descendants."""
        page_chars = sum(node.chars for node in self._containers)
        for node in reversed(self._containers[1:]):
            parent = node.parent
            node.has_main |= (
                node.tag == "article" and node.has_headline and not node.is_furniture
            )
            # An element that encloses the main text is a layout wrapper, even if its name suggests boilerplate.
            is_layout_wrapper = (
                node.has_main
                or node.has_headline
                and 2 * (node.kept_chars - node.heading_chars) > page_chars
            )
            is_menu = (
                node.links >= MENU_LINKS
                and node.link_chars > MENU_LINK_SHARE * node.kept_chars
            )
            is_menu &= node.tag not in PARAGRAPH_TAGS and not node.is_declared
            node.is_furniture = (
                node.is_hidden
                or (node.is_furniture or is_menu)
                and not is_layout_wrapper
            )
            parent.has_headline |= node.has_headline
            if not node.is_furniture:
                parent.take_in(node)
        for node in self._containers[1:]:
            node.is_furniture |= (
                node.parent.parent if node.is_title_in_header else node.parent
            ).is_furniture

    def candidates(self) -> list[Container]:
        """Return the containers that may hold the article, innermost first."""
        wrappers = (
            node
            for node in self._containers
            if node.tag in CONTAINER_TAGS and not node.is_furniture
        )
        return [self._containers[0], *wrappers][::-1]

    def best(self) -> Container:
        """Return the highest-scoring container, expanded to its enclosing article or to include an adjacent headline."""
        best = node = max(self.candidates(), key=lambda candidate: candidate.score)
        while node and node.tag != "article":
            node = node.parent
        if node:
            return node
        parent = best.parent
        parent_adds_only_headings = (
            parent
            and parent.kept_chars - parent.heading_chars
            == best.kept_chars - best.heading_chars
        )
        return (
            parent
            if parent_adds_only_headings
            and parent.tag in CONTAINER_TAGS
            and not best.has_headline
            else best
        )

    def text(self, container: Container) -> str:
        """Return the text of a container and its siblings with the same tag and classes, excluding boilerplate."""
        parts = [container]
        if container.classes:
            siblings = (
                node for node in self._containers if node.parent is container.parent
            )
            parts = [
                node
                for node in siblings
                if (node.tag, node.classes) == (container.tag, container.classes)
            ]
        blocks = (
            block for part in parts for block in self._blocks[part.first : part.end]
        )
        return "\n".join(text for text, node in blocks if not node.is_furniture)
