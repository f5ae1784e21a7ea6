"""Identify main content and boilerplate from HTML tags, ARIA roles, class names and ids."""

import re
from itertools import accumulate

from loglens.llm.html_blocks import Element, Page

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as `has-sidebar` or `tag-cookies` describe a layout or topic, not their element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")


def is_article(element: Element) -> bool:
    """Return whether the element is marked as an article or article body."""
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def is_main(element: Element) -> bool:
    """Return whether the element is marked as the page's main content."""
    return element.tag == "main" or element.attributes.get("role") == "main"


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return set(map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))))


def _find_main_article(page: Page, cum_chars: list[int]) -> Element | None:
    """Return the longest article if the page has `<h1>` blocks and all of them are inside it.

    `cum_chars` holds the prefix sums of the block lengths.
    """
    articles = filter(is_article, page.elements)
    longest = max(
        articles, key=lambda e: cum_chars[e.stop] - cum_chars[e.first], default=None
    )
    h1_indices = [i for i, block in enumerate(page.blocks) if block.tag == "h1"]
    if (
        longest
        and h1_indices
        and longest.first <= h1_indices[0]
        and h1_indices[-1] < longest.stop
    ):
        return longest
    return None


def remove_boilerplate_elements(page: Page) -> Page:
    """Remove elements marked as navigation, adverts, comments or other boilerplate.

    An article's own header is kept, as is a wrapper, such as a form, around most of the page.
    Class names and ids are ignored on elements enclosing the main article, where a name such as
    `comments-open` or `sidebar-left` only describes the layout.
    """
    cum_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    cum_links = [0, *accumulate(block.link_share > 0 for block in page.blocks)]
    content_depths = page.nesting(
        e for e in page.elements if is_article(e) or is_main(e)
    )
    landmark_starts = {e.first for e in page.elements if e.tag == "h1" or is_main(e)}
    cum_landmarks = [
        0,
        *accumulate(i in landmark_starts for i in range(len(page.blocks))),
    ]
    main_article = _find_main_article(page, cum_chars)

    def is_boilerplate(element: Element) -> bool:
        def sum_within(prefix_sums: list[int]) -> int:
            return prefix_sums[element.stop] - prefix_sums[element.first]

        tokens = _extract_name_tokens(element)
        role = element.attributes.get("role")
        if element.tag in ("html", "body", "main"):
            return False
        if (
            main_article
            and element.first <= main_article.first
            and main_article.stop <= element.stop
        ):
            tokens = set()
        if (
            element.tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or tokens & BOILERPLATE_KEYWORDS
        ):
            return not (
                sum_within(cum_landmarks) and 2 * sum_within(cum_chars) > cum_chars[-1]
            )
        if element.tag == "header" or "header" in tokens:
            return not (
                content_depths[element.first]
                or (sum_within(cum_landmarks) and not sum_within(cum_links))
            )
        return False

    boilerplate_counts = page.nesting(filter(is_boilerplate, page.elements))
    # Per the HTML standard, a nested article represents a comment on the outer one.
    article_depths = page.nesting(
        element for element in page.elements if element.tag == "article"
    )
    return page.only(
        [
            not count and depth < 2
            for count, depth in zip(boilerplate_counts, article_depths)
        ]
    )
