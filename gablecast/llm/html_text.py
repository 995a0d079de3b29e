"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with decreasing weight. An element's score is then discounted by its link density. The top-scoring
element is selected, along with any siblings that appear to continue the article.

Elements flagged as boilerplate (by tag, by name or as a comment thread) are only penalized in the
first pass. Those enclosing the top candidate are treated as content wrappers; the rest are removed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.llm.html_tree import PARAGRAPH_TAGS, Block, Element, Page
from gablecast.workspace import spread

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Boilerplate tags that never wrap an article, and keywords that can also name an article section.
SIDE_TAGS = set("aside footer nav".split())
SECTION_WORDS = set("consent copyright discussion related sharing social".split())
# Tags and keywords that indicate main content, and prefixes of modifier classes like "has-sidebar".
CONTENT_WORDS = set("article content entry main post story".split())
MODIFIER_WORDS = set("category has no tag with".split())
# Tags that structure paragraphs within an article, and so are never the article's root.
STRUCTURAL_TAGS = PARAGRAPH_TAGS | set(
    "blockquote dl figure ol table tbody thead tr ul".split()
)

# The fraction of a paragraph's score added to each ancestor, starting with its container.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
# Score multiplier applied once per enclosing boilerplate element. Scores are first saturated using
# SUFFICIENT_SCORE, so that length alone cannot offset the penalty.
BOILERPLATE_WEIGHT = 0.3
SUFFICIENT_SCORE = 20
MIN_PARAGRAPH_CHARS = 25
MAX_BYLINE_CHARS = 60
SIBLING_SCORE_RATIO = 0.2
# Link density thresholds: the maximum for a prose sibling, and the cutoff for detecting a menu.
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.75

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = re.compile("[,،、，]")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The full ``html`` is parsed. Blocks are joined with newlines, character references are decoded
    and whitespace is collapsed; ``<br>`` ends a block. Null, empty and article-less pages produce
    empty text. Ties go to the first container. Every input row produces one output row, including
    duplicates and rows with a null ID or URL; empty input gives empty output. Other columns are
    ignored.
    """

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        html_bytes = (html.as_py() or b"" for html in htmls)
        return pa.array(
            [
                extract_main_text(html.decode("utf-8-sig", "replace"))
                for html in html_bytes
            ],
            "str",
        )

    return (
        spread(pages.select("page_id", "url", "html"))
        .select(
            "page_id",
            "url",
            extract_text_udf(F.col("html").cast("binary")).alias("text"),
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    tree = page.elements
    keywords = list(map(_name_words, page.elements))
    all_blocks = page.blocks([False] * len(tree))
    boilerplate = _find_boilerplate(tree, keywords) | _find_comments(tree, all_blocks)
    boilerplate_depths = _depths(
        tree,
        boilerplate - _find_content_wrappers(tree, keywords, all_blocks, boilerplate),
    )
    blocks = page.blocks(boilerplate_depths)
    scores, char_counts, link_density = _score_containers(tree, blocks)
    if not any(scores.values()):
        return ""

    boosted_scores = _apply_content_bonus(tree, keywords, scores, link_density)
    selected = _with_siblings(
        tree,
        max(boosted_scores, key=boosted_scores.get),
        scores,
        char_counts,
        link_density,
    )
    link_counts = _count_tag(tree, "a")
    is_content = [False] * len(tree)
    for idx, element in enumerate(tree):
        is_menu = (
            element.tag != "p"
            and link_counts[idx] > 1
            and link_density[idx] > MENU_LINK_DENSITY
        )
        is_content[idx] = idx in selected or (
            is_content[element.parent] and not is_menu
        )
    return "\n".join(block.text for block in blocks if is_content[block.element])


def _subtree_sums(tree: list[Element], values: Iterable[tuple[int, int]]) -> list[int]:
    sums = [0] * len(tree)
    for idx, value in values:
        sums[idx] += value
    for idx in range(len(tree) - 1, 0, -1):
        sums[tree[idx].parent] += sums[idx]
    return sums


def _count_tag(tree: list[Element], tag: str) -> list[int]:
    return _subtree_sums(
        tree, ((idx, 1) for idx, element in enumerate(tree) if element.tag == tag)
    )


def _name_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class, id and role, skipping modifier names."""
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized = ([word.lower() for word in _NAME_WORDS.findall(name)] for name in names)
    return {
        word for words in tokenized for word in words if words[0] not in MODIFIER_WORDS
    }


def _depths(tree: list[Element], selected: Container[int]) -> list[int]:
    """Count each element's ancestors in ``selected``, including the element itself."""
    depths = [0] * len(tree)
    for idx, element in enumerate(tree):
        depths[idx] = depths[element.parent] + (idx in selected)
    return depths


def _tag_depths(tree: list[Element], *tags: str) -> list[int]:
    return _depths(
        tree, {idx for idx, element in enumerate(tree) if element.tag in tags}
    )


def _find_boilerplate(tree: list[Element], keywords: list[set[str]]) -> set[int]:
    """Find elements with a boilerplate tag or keyword, unless they clearly contain the article."""
    main_counts, article_counts, h1_counts, paragraph_counts = (
        _count_tag(tree, tag) for tag in ("main", "article", "h1", "p")
    )
    in_article = _tag_depths(tree, "article", "main")
    in_code = _tag_depths(tree, "code", "pre")
    boilerplate = set()
    for idx, (element, words) in enumerate(zip(tree, keywords)):
        if element.tag == "section" and (
            in_article[idx] or CONTENT_WORDS & keywords[element.parent]
        ):
            words = words if "class" in element.attributes else words - SECTION_WORDS
        if element.tag in BOILERPLATE_TAGS or (
            BOILERPLATE_WORDS & words and not in_code[idx]
        ):
            has_article_title = h1_counts[idx] and (
                in_article[idx] or article_counts[idx] or paragraph_counts[idx] > 2
            )
            if not (
                main_counts[idx] or (has_article_title and element.tag not in SIDE_TAGS)
            ):
                boilerplate.add(idx)
    return boilerplate


def _find_comments(tree: list[Element], blocks: list[Block]) -> set[int]:
    """Find user comments: matching siblings with bylines that follow prose and end their parent."""
    first_block = [len(blocks)] * len(tree)
    last_block = [-1] * len(tree)
    last_prose = [-1] * len(tree)
    for block_idx, (idx, text, _) in enumerate(blocks):
        first_block[idx], last_block[idx] = min(first_block[idx], block_idx), block_idx
        last_prose[idx] = block_idx if len(text) > MAX_BYLINE_CHARS else last_prose[idx]

    def is_byline(block: Block) -> bool:
        is_title = tree[block.element].tag in ("h1", "h2", "h3", "figcaption")
        return len(block.text) <= MAX_BYLINE_CHARS and not (
            is_title or block.text[-1] in ".!?"
        )

    sibling_groups = defaultdict(list)
    in_article = _tag_depths(tree, "article")
    for idx in range(len(tree) - 1, 0, -1):
        element, parent = tree[idx], tree[idx].parent
        first_block[parent], last_block[parent] = min(
            first_block[parent], first_block[idx]
        ), max(last_block[parent], last_block[idx])
        last_prose[parent] = max(last_prose[parent], last_prose[idx])
        is_candidate = (
            element.tag in ("article", "div", "li") and not in_article[parent]
        )
        if (
            is_candidate
            and first_block[idx] < last_block[idx]
            and is_byline(blocks[first_block[idx]])
        ):
            sibling_groups[parent, element.tag, element.attributes.get("class")].append(
                idx
            )
    first_prose = next(
        (i for i, b in enumerate(blocks) if len(b.text) > MAX_BYLINE_CHARS), inf
    )
    return {
        idx
        for (parent, *_), group in sibling_groups.items()
        if len(group) > 1
        and first_prose < first_block[group[-1]]
        and last_prose[parent] <= last_block[group[0]]
        for idx in group
    }


def _find_content_wrappers(
    tree: list[Element],
    keywords: list[set[str]],
    blocks: list[Block],
    boilerplate: set[int],
) -> set[int]:
    """Return the top-scoring container and its ancestors.

    A container within boilerplate needs more than one paragraph to qualify, to exclude notices.
    """
    paragraph_counts = _subtree_sums(
        tree, ((idx, link_chars < len(text)) for idx, text, link_chars in blocks)
    )
    scores, _, link_density = _score_containers(tree, blocks, boilerplate)
    boilerplate_depths = _depths(tree, boilerplate)
    in_side_tag = _depths(
        tree, {idx for idx in boilerplate if tree[idx].tag in SIDE_TAGS}
    )
    weighted_scores = {
        idx: score
        / (score + SUFFICIENT_SCORE)
        * BOILERPLATE_WEIGHT ** boilerplate_depths[idx]
        for idx, score in _apply_content_bonus(
            tree, keywords, scores, link_density
        ).items()
        if not in_side_tag[idx]
        and (paragraph_counts[idx] > 1 or not boilerplate_depths[idx])
    }
    wrappers = [max(weighted_scores, key=weighted_scores.get, default=0)]
    while wrappers[-1]:
        wrappers.append(tree[wrappers[-1]].parent)
    return set(wrappers)


def _score_containers(
    tree: list[Element], blocks: list[Block], boundaries: Container[int] = ()
) -> tuple[dict[int, float], list[int], list[float]]:
    """Return container scores, plus the character count and link density of every element."""
    char_counts = _subtree_sums(
        tree, ((block.element, len(block.text)) for block in blocks)
    )
    link_char_counts = _subtree_sums(
        tree, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = [
        link_chars / max(total, 1)
        for link_chars, total in zip(link_char_counts, char_counts)
    ]
    raw_scores = _propagate_paragraph_scores(tree, blocks, boundaries)
    return (
        {idx: score * (1 - link_density[idx]) for idx, score in raw_scores.items()},
        char_counts,
        link_density,
    )


def _propagate_paragraph_scores(
    tree: list[Element], blocks: list[Block], boundaries: Container[int]
) -> Counter:
    """Add each paragraph's score to its ancestors, stopping at any element in ``boundaries``."""
    scores: Counter = Counter()
    for idx, text, _ in blocks:
        if len(text) < MIN_PARAGRAPH_CHARS:
            score = len(text) / MIN_PARAGRAPH_CHARS
        else:
            score = 1 + len(_COMMAS.findall(text)) + min(len(text) / 100, 3)
        if tree[idx].tag in PARAGRAPH_TAGS and idx not in boundaries:
            idx = tree[tree[idx].parent].block
        for weight in ANCESTOR_WEIGHTS:
            scores[idx] += score * weight
            if not idx or idx in boundaries:
                break
            idx = tree[tree[idx].parent].block
    return scores


def _apply_content_bonus(
    tree: list[Element],
    keywords: list[set[str]],
    scores: dict[int, float],
    link_density: list[float],
) -> dict[int, float]:
    """Return scores in document order, boosted for containers with a content tag or keyword."""

    def boost_score(idx: int) -> float:
        content_hints = CONTENT_WORDS & {tree[idx].tag, *keywords[idx]}
        return (
            2 * scores[idx] + CONTENT_BONUS * (1 - link_density[idx])
            if content_hints
            else scores[idx]
        )

    return {idx: boost_score(idx) for idx in sorted(scores)}


def _with_siblings(
    tree: list[Element],
    best_idx: int,
    scores: dict[int, float],
    char_counts: list[int],
    link_density: list[float],
) -> set[int]:
    """Expand the top candidate to its article root and add siblings that continue the article."""
    root_idx, min_score = best_idx, SIBLING_SCORE_RATIO * scores[best_idx]
    while root_idx and tree[root_idx].tag != "article":
        root_idx = tree[root_idx].parent
    if not root_idx:
        root_idx = best_idx
        while root_idx and tree[root_idx].tag != "main":
            parent = tree[root_idx].parent
            if (
                tree[root_idx].tag not in STRUCTURAL_TAGS
                and char_counts[parent] > char_counts[root_idx]
            ):
                break
            root_idx = parent
    article_root = tree[root_idx]
    max_subtree_scores = dict(scores)
    for idx in range(len(tree) - 1, 0, -1):
        parent = tree[idx].parent
        max_subtree_scores[parent] = max(
            max_subtree_scores.get(parent, 0), max_subtree_scores.get(idx, 0)
        )

    def is_continuation(idx: int, sibling: Element) -> bool:
        if link_density[idx] > PROSE_LINK_DENSITY:
            return False
        if article_root.tag in ("article", "main") and sibling.tag != article_root.tag:
            return sibling.tag == "h1"
        sibling_key, root_key = (
            (e.tag, e.attributes.get("class")) for e in (sibling, article_root)
        )
        matches_root = sibling_key == root_key and (
            root_key[1] is not None or article_root.tag == "section"
        )
        return (
            matches_root
            or sibling.tag in STRUCTURAL_TAGS
            or max_subtree_scores.get(idx, 0) >= min_score
        )

    siblings = (
        (idx, e)
        for idx, e in enumerate(tree)
        if idx and root_idx and e.parent == article_root.parent
    )
    return {
        root_idx,
        *(idx for idx, sibling in siblings if is_continuation(idx, sibling)),
    }
