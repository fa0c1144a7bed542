"""Extract the main content of a page using statistics from its site's wrapper.

The wrapper separates template text from variable slots, and menus from prose by link density. It also
locates most of the site's variable text, even on a page whose article is shorter than its ads.
Boilerplate that varies between pages, such as comments, is detected by its element labels.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from adscreen.llm.html_tokens import Block
from adscreen.llm.wrappers import TEMPLATE_PAGES, Node, align

# Text is part of the template if at least this fraction of the site's pages share it. Duplicate pages count once.
TEMPLATE_SHARE = 0.1
# A container with the title and either paragraphs or this share of the text is the article, however long the rest is.
TITLED_SHARE = 0.2
MAX_LINK_SHARE = 0.7

# Tags and class, id and role tokens used to classify page regions.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_ARTICLE_LABELS = frozenset("article entry main post story".split())
_HEADER_LABELS = frozenset("header masthead topbar".split())
_BOILERPLATE_LABELS = _BOILERPLATE_TAGS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus form gdpr hidden modal navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


@dataclass(slots=True)
class _Part:
    """A non-boilerplate page node. ``weight`` is the average length of its variable text across the site's pages."""

    node: Node
    parts: list["_Part"]
    weight: float
    is_template: bool = False
    repeats: bool = False
    has_article: bool = False
    has_title: bool = False
    n_articles: int = 0


def _score_node(
    node: Node, reference: Node, min_pages: float, in_article: bool, in_prose: bool
) -> _Part | None:
    """Score a node against ``reference`` (its wrapper match, or the node itself). Return None for boilerplate."""
    if node.blocks:
        if not in_prose and reference.link_chars > MAX_LINK_SHARE * reference.chars:
            return None
        is_template = (
            reference.constant is not None
            and reference.constant == node.constant
            and reference.pages >= min_pages
        )
        weight = 0 if is_template else reference.chars / reference.pages
        return _Part(node, [], weight, is_template, n_articles=len(reference.articles))
    tag, *_ = labels = node.label.split()
    in_article, in_prose = (
        in_article or not _ARTICLE_LABELS.isdisjoint(labels),
        in_prose or tag in _PROSE_TAGS,
    )
    if tag in _BOILERPLATE_TAGS or not (
        in_article or _HEADER_LABELS.isdisjoint(labels)
    ):
        return None
    pairs = (
        (child, match or child)
        for match, child in align(reference.children, node.children)
        if child
    )
    parts = [
        part
        for pair in pairs
        if (part := _score_node(*pair, min_pages, in_article, in_prose))
    ]
    weight = sum(part.weight for part in parts)
    has_title = tag == "h1" and weight > 0 or any(part.has_title for part in parts)
    # A page-level container may have a boilerplate label, such as a "with-sidebar" class or a form tag.
    if not parts or not (
        has_title
        or _BOILERPLATE_LABELS.isdisjoint(labels)
        or any(part.node.tag == "main" for part in parts)
    ):
        return None
    has_article = tag == "article" or any(part.has_article for part in parts)
    return _Part(
        node,
        parts,
        weight,
        False,
        reference.repeated,
        has_article,
        has_title,
        len(reference.articles),
    )


def _iter_text_blocks(
    part: _Part, with_template: bool, n_articles: int = 0
) -> Iterator[Block]:
    """Yield text blocks. Text seen with fewer than ``n_articles`` articles is content, regardless of page count."""
    if with_template or not part.is_template or part.n_articles < n_articles:
        yield from part.node.blocks
    for child in part.parts:
        yield from _iter_text_blocks(
            child, with_template or part.node.tag == "h1", n_articles
        )


def _iter_titles(part: _Part) -> Iterator[_Part]:
    if part.node.tag == "h1":
        yield part
    else:
        yield from (
            title
            for child in part.parts
            if child.has_title
            for title in _iter_titles(child)
        )


def _find_article_subregion(region: _Part) -> _Part | None:
    """Return the child that contains the article, or None if the region itself is the article."""
    if region.node.tag == "article" or not region.parts:
        return None
    if articles := [
        part
        for part in region.parts
        if part.has_article and (part.has_title or not region.has_title)
    ]:
        return max(articles, key=lambda part: part.weight)
    containers = [
        part
        for part in region.parts
        if part.node.tag in _CONTAINER_TAGS and (part.has_title or not part.repeats)
    ]
    for container in (container for container in containers if container.has_title):
        has_paragraphs = any(
            part.node.tag == "p" and part.repeats for part in container.parts
        )
        if (
            has_paragraphs
            or container.weight - next(_iter_titles(container)).weight
            >= TITLED_SHARE * region.weight
        ):
            return container
    if region.node.tag != "html" and any(
        part.node.tag == "p" and part.weight for part in region.parts
    ):
        return None
    return next(
        (container for container in containers if container.weight > region.weight / 2),
        None,
    )


def _join_blocks(blocks: Iterable[Block]) -> str:
    return "\n".join(
        block.text for block in sorted(blocks, key=lambda block: block.number)
    )


def _extract_article_text(region: _Part | None) -> str:
    if region is None:
        return ""
    title = next(_iter_titles(region), None)
    while subregion := _find_article_subregion(region):
        region = subregion
    selected = [region, title] if title and not region.has_title else [region]
    return _join_blocks(
        block
        for part in selected
        for block in _iter_text_blocks(part, not region.weight, region.n_articles)
    )


def extract_prose_and_article(page: Node) -> tuple[str, str]:
    """Return all non-boilerplate text, which duplicate pages share, and the article text, without using a wrapper."""
    root = _score_node(page, page, TEMPLATE_PAGES, False, False)
    return _join_blocks(
        _iter_text_blocks(root, with_template=True) if root else ()
    ), _extract_article_text(root)


def main_text(page: Node, wrapper: Node | None) -> str:
    """Return the article's text blocks in document order, one per line.

    Falls back to the page's own statistics where the wrapper is missing or has no matching node. If no
    text varies, as on a site of duplicate pages, nothing is dropped as template text.
    """
    reference = wrapper or page
    return _extract_article_text(
        _score_node(
            page,
            reference,
            max(TEMPLATE_PAGES, TEMPLATE_SHARE * reference.pages),
            False,
            False,
        )
    )
