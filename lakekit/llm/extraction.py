"""Extract the main text from web pages using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density", 2011. Main content has many characters per
tag and little link text. The node with the highest sum of child densities contains the article, and the minimum
density on the path from the body to that node is the threshold for including additional regions. Density alone
cannot distinguish long comments or notices from prose, so elements marked up as boilerplate count as link text.
"""

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame

from lakekit.functions.columns import column
from lakekit.llm.texts import apply_row_udf, whole_text, with_derived_columns

# Minimum fraction of the highest density sum for another region to count as part of the article.
CONTINUATION_RATIO = 0.3
# A container, or a list with multiple links, is treated as a menu or ad if its link text ratio exceeds this value.
MENU_LINK_RATIO = 0.8

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre address caption dt figcaption legend summary".split()
)
_STRUCTURED_CONTENT_TAGS = frozenset(
    "blockquote dd details dl figure hgroup li ol table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _STRUCTURED_CONTENT_TAGS | _CONTAINER_TAGS | {"br", "hr"}
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Start tag -> (open elements it implicitly closes, scope tags that prevent this when open inside those elements).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply responses share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset({"header", "masthead"})
_ARTICLE_WORDS = frozenset({"article", "content", "entry", "post", "story"})

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unread>script|style|title|textarea|noscript|iframe)(?![^\s/>]){_TAG_REST}.*?(?:</(?P=unread)\s*>|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as "has-sidebar" or "tag-ads" describe a property of an element, not its role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Node:
    """A DOM element. Counts cover its entire subtree; `noise` is the number of link or boilerplate characters."""

    chars = noise = link_chars = tags = links = 0
    density = density_sum = 0.0
    has_title = has_main = has_blocks = in_article = is_hidden = is_furniture = False
    classes = ""
    names: frozenset[str] = frozenset()
    peak: "_Node | None" = None

    def __init__(self, tag: str, attributes: str, parent: "_Node | None"):
        self.tag, self.parent = tag, parent
        self.content: list[_Node | str] = []
        if attributes and (tag != "a" or "class" in attributes):
            attrs = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            identifiers = _MODIFIER_CLASS.sub(
                "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            )
            self.classes = attrs.get("class", "")
            self.names = frozenset(map(str.lower, _NAME_WORD.findall(identifiers)))
            self.is_hidden = "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )

    def children(self) -> list["_Node"]:
        return [
            child
            for child in self.content
            if isinstance(child, _Node) and not child.is_furniture
        ]

    def path(self) -> Iterator["_Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def _parse_html(page: str) -> list[_Node]:
    """Return the body and all elements in document order, handling unbalanced tags roughly as browsers do."""
    nodes = [_Node("body", "", None)]
    stack = nodes[:]
    block_depths = [0]
    tag_depths = defaultdict(lambda: [0])

    def close_tags(tags: tuple[str, ...], scope_depth: int = 0) -> None:
        depth = max(tag_depths[tag][-1] for tag in tags)
        while scope_depth < depth < len(stack):
            tag = stack.pop().tag
            tag_depths[tag].pop()
            if tag in _BLOCK_TAGS:
                block_depths.pop()

    position = 0
    for markup in _MARKUP.finditer(page):
        if position < markup.start():
            stack[-1].content.append(_decode_entities(page[position : markup.start()]))
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if markup["end"]:
            is_inline = tag not in _BLOCK_TAGS and tag not in _BOILERPLATE_TAGS
            close_tags(
                tuple(_HEADING_TAGS) if tag in _HEADING_TAGS else (tag,),
                block_depths[-1] if is_inline else 0,
            )
            continue
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            close_tags(
                tags_to_close,
                max((tag_depths[scope][-1] for scope in scope_tags), default=0),
            )
        if tag in _BLOCK_TAGS and tag != "br":
            close_tags(("p",))
        nodes.append(node := _Node(tag, markup["attributes"], stack[-1]))
        stack[-1].content.append(node)
        if tag not in _VOID_TAGS and (
            tag == "a" or not markup["attributes"].endswith("/")
        ):
            tag_depths[tag].append(len(stack))
            if tag in _BLOCK_TAGS:
                block_depths.append(len(stack))
            stack.append(node)
    stack[-1].content.append(_decode_entities(page[position:]))
    return nodes


def _decode_entities(text: str) -> str:
    # Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
    return (
        html.unescape(re.sub(r"&#[0-9]{1000,};?", "\ufffd", text))
        if "&" in text
        else text
    )


def _count_direct_chars(node: _Node) -> int:
    return sum(len(part.strip()) for part in node.content if isinstance(part, str))


def _aggregate_node_stats(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        node.chars += _count_direct_chars(node)
        node.has_title |= node.tag == "h1"
        node.has_main |= node.tag == "main"
        if node.tag == "a":
            node.link_chars, node.links = node.chars, node.links + 1
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.links += node.links
            parent.has_title |= node.has_title
            parent.has_main |= node.has_main
            parent.has_blocks |= node.has_blocks or (
                node.tag in _BLOCK_TAGS and node.chars > 0
            )


def _is_boilerplate(node: _Node, page_prose_chars: int) -> bool:
    """Return whether an element is boilerplate, based on its tag, attributes and link text ratio.

    A page wrapper may be a form or have a name like "sidebar-layout", so it is kept if it contains the title and
    much of the text.
    """
    if node.is_hidden or node.tag in _BOILERPLATE_TAGS:
        return True
    if (
        node.has_main
        or node.tag in _HEADING_TAGS
        or (node.tag not in _BLOCK_TAGS and node.parent.tag in ("p", "pre", "code"))
    ):
        return False
    prose_chars = node.chars - node.link_chars
    is_headline = node.in_article and node.has_title
    if node.tag == "header" or node.names & _HEADER_WORDS:
        return not is_headline
    if node.tag == "form" or node.names & _BOILERPLATE_WORDS:
        return not (node.has_title and 3 * prose_chars > page_prose_chars)
    is_list = node.tag in _CONTAINER_TAGS or (
        node.tag in _STRUCTURED_CONTENT_TAGS and node.links > 1
    )
    return (
        is_list
        and not is_headline
        and node.link_chars > MENU_LINK_RATIO * node.chars
        and 2 * prose_chars <= page_prose_chars
    )


def _mark_boilerplate(nodes: list[_Node]) -> None:
    page_prose_chars = nodes[0].chars - nodes[0].link_chars
    for node in nodes[1:]:
        node.in_article = (
            node.parent.in_article
            or node.tag in ("article", "main")
            or bool(node.names & _ARTICLE_WORDS)
        )
        node.is_furniture = node.parent.is_furniture or _is_boilerplate(
            node, page_prose_chars
        )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted by a log factor that favors nodes with few links relative to the page."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    expected_noise = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log(
            max(inverse_link_ratio, 1), math.log(max(expected_noise, 1) + math.e)
        )
    )


def _compute_densities(nodes: list[_Node]) -> None:
    """Set each node's density, sum of child densities, and `peak`: the region in its subtree with the highest sum."""
    for node in reversed(nodes):
        node.noise = node.chars if node.is_furniture or node.tag == "a" else node.noise
        if node.parent:
            node.parent.noise += node.noise
    page_noise_ratio = nodes[0].noise / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        if node.is_furniture or not node.chars:
            continue
        node.density = composite_density(
            node.chars, node.tags, node.noise, node.links, page_noise_ratio
        )
        # An element's direct text counts as one child, and inline markup does not split it.
        direct_density = composite_density(
            _count_direct_chars(node), 1, 0, 0, page_noise_ratio
        )
        node.density_sum = (
            node.density_sum + direct_density
            if node.has_blocks
            else max(node.density, direct_density)
        )
        is_container = node.tag in _CONTAINER_TAGS or (
            node.tag == "td" and node.has_blocks
        )
        if is_container and (not node.peak or node.density_sum > node.peak.density_sum):
            node.peak = node
        if parent := node.parent:
            parent.density_sum += (
                node.density if node.peak else max(node.density, node.density_sum)
            )
            if node.peak and (
                not parent.peak or node.peak.density_sum >= parent.peak.density_sum
            ):
                parent.peak = node.peak


def _find_article_by_markup(densest: _Node, nodes: list[_Node]) -> _Node | None:
    """Find the main `article` element. The densest region may be inside it, wrap it, or outscore a very short one."""
    if enclosing_articles := [node for node in densest.path() if node.tag == "article"]:
        return enclosing_articles[-1]
    subtree = {densest}
    subtree.update(node for node in nodes if node.parent in subtree)
    articles = [node for node in nodes if node.tag == "article" and node.peak]
    large_articles = [
        node
        for node in articles
        if node in subtree and 3 * node.chars > densest.chars - densest.noise
    ]
    return next(
        (
            matches[0]
            for matches in (
                [node for node in articles if node.has_title],
                large_articles,
            )
            if len(matches) == 1
        ),
        None,
    )


def _find_article_by_title(densest: _Node, nodes: list[_Node]) -> _Node | None:
    """Find the smallest region below the body that contains the page's last title and has a high enough density sum.

    Unmarked comments may be denser than the article, and the title may be outside the densest region.
    """
    title = next(
        (
            node
            for node in reversed(nodes)
            if node.tag == "h1" and node.chars > node.noise
        ),
        None,
    )
    for region in title.path() if title else ():
        has_text = region.peak and region.chars - region.noise > title.chars
        if (
            has_text
            and region.parent
            and region.peak.density_sum >= CONTINUATION_RATIO * densest.density_sum
        ):
            return region
    return None


def _is_prose(node: _Node) -> bool:
    return sum(child.tag == "p" for child in node.children()) > 1


def _select_content_nodes(nodes: list[_Node]) -> set[_Node]:
    """Select the article root and similar regions reachable through nodes that meet the density threshold."""
    body, densest = nodes[0], nodes[0].peak
    threshold = min(node.density for node in densest.path())
    root = (
        _find_article_by_markup(densest, nodes)
        or _find_article_by_title(densest, nodes)
        or densest
    )
    selected, root_path = {root}, set(root.path())
    if root.tag != "article":
        selected.update(
            [densest] if _is_prose(densest) else [],
            (child for child in body.children() if child.tag == "h1"),
        )
    stack = [body]
    while stack:
        node = stack.pop()
        matches_root = (node.tag, node.classes) == (
            root.tag,
            root.classes,
        ) and node not in root_path
        if node is root or (
            matches_root
            and node.parent is root.parent
            and (root.classes or root.tag == "section")
        ):
            selected.add(node)
        elif node in root_path or node.density >= threshold:
            if (
                matches_root
                and _is_prose(node)
                and node.density_sum >= CONTINUATION_RATIO * densest.density_sum
            ):
                selected.add(node)
            stack += node.children()
    return selected


def main_text(page: str) -> str:
    """Return a page's article text in document order, with one block per line and whitespace collapsed."""
    nodes = _parse_html(page.removeprefix("\ufeff"))
    _aggregate_node_stats(nodes)
    _mark_boilerplate(nodes)
    _compute_densities(nodes)
    if not nodes[0].peak:
        return ""
    selected = _select_content_nodes(nodes)
    blocks = [[]]
    stack: list[tuple[_Node | str | None, bool]] = [(nodes[0], False)]
    while stack:
        part, is_selected = stack.pop()
        if isinstance(part, str):
            blocks[-1] += [part] if is_selected else []
        elif part is None:
            blocks.append([])
        else:
            children = (
                []
                if part.is_furniture
                else [
                    (child, is_selected or part in selected)
                    for child in part.content[::-1]
                ]
            )
            stack += (
                [(None, False), *children, (None, False)]
                if part.tag in _BLOCK_TAGS
                else children
            )
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add a `text` column with each page's article text, excluding menus, ads, comments, scripts and markup.

    The text is empty if the page is null, empty or has no article. Pages may be malformed, very long or nested to
    any depth, and are never truncated. Density ties resolve to the first block. All rows are preserved, including
    duplicates, and an existing `text` column is replaced. No shuffle is required.
    """
    return with_derived_columns(
        pages,
        apply_row_udf(main_text, "string", whole_text(column(page))),
        lambda text: {"text": text},
    )
