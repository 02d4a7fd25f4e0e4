"""Compute normalized paths and content scores for a page's containers, and extract their text."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import accumulate

import xxhash

from tillscope.llm.html.markup import BLOCKS, CONTAINERS, HEADINGS, Element, Page

BODY_PATH = 0
PLAIN, CONTENT, CLUTTER, UNSEEN = range(4)

# Tags and class/ID/role keywords used to classify elements.
_IGNORED_TAGS = frozenset("""
audio button canvas dialog label object select svg template video
""".split())
_SEMANTIC_TAGS = frozenset("article aside footer form header main menu nav".split())
_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_BOILERPLATE_WORDS = frozenset("""
ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
discussion foot footer form gdpr header login masthead menu modal nav navbar navigation newsletter
notice overlay pager pagination popup promo recommended related replies reply respond search share
sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
""".split())
# These keywords also appear in article section names, such as "binary-search".
_AMBIGUOUS_WORDS = frozenset("foot search side social".split())
# Inside code blocks, classes such as "comment" are for syntax highlighting.
_CODE_TAGS = frozenset(["code", "pre"])
_TABLE_HEAD_TAGS = frozenset(["th", "thead", "tr"])
# IDs on other elements are usually link anchors generated from the element's text.
_TAGS_NAMED_BY_ID = CONTAINERS | {"ol", "p", "table", "ul"}
_STATE_CLASS_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
_MIN_MENU_LINKS = dict.fromkeys(CONTAINERS, 1) | dict.fromkeys(["ol", "td", "ul"], 2)

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[a-f]{0,40}+\d[0-9a-f]*+|\d{2,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Text weight halves with each level of container nesting. Each article signal doubles the score.
NESTED_SHARE = 0.5
SCORE_BONUS = 2.0
BOILERPLATE_WEIGHT = 0.02
# A headline boosts its ancestor containers, up to the first one with this much text.
ARTICLE_CHARACTERS = 200
# Link density above which a container or list is a menu. Cells and lists need multiple links.
MENU_SHARE = 0.7
BYLINE_CHARACTERS = 60


def _extract_names(element: Element) -> list[str] | None:
    """Return classes, role, ID and boilerplate label (serial numbers masked), or None if hidden."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(element.attributes)
    }
    if "hidden" in attrs or "style" in attrs and _HIDDEN_STYLE.search(attrs["style"]):
        return None
    keys = (
        ["class", "role", "id"]
        if element.tag in _TAGS_NAMED_BY_ID
        else ["class", "role"]
    )
    if attrs.get("aria-label", "").lower() in _BOILERPLATE_WORDS:
        keys.append("aria-label")
    names = (name for key in keys if key in attrs for name in attrs[key].split())
    return sorted(
        {
            _SERIAL_NUMBER.sub("*", name)
            for name in names
            if not name.startswith(_STATE_CLASS_PREFIXES)
        }
    )


def _classify_element(
    element: Element, names: list[str], ignored_words: set[str], allow_headline: bool
) -> int:
    """Classify an element. With ``allow_headline``, a headline inside it may be the article's."""
    is_content = is_boilerplate = False
    for name in [element.tag, *names] if element.tag in _SEMANTIC_TAGS else names:
        words = {word.lower() for word in _WORD.findall(name)} - ignored_words
        is_boilerplate |= not words.isdisjoint(_BOILERPLATE_WORDS)
        is_content |= words.isdisjoint(_BOILERPLATE_WORDS) and not words.isdisjoint(
            _CONTENT_WORDS
        )
    if is_content and (element.has_headline or not is_boilerplate):
        return CONTENT
    # Keep ancestors of the article or its headline, regardless of their names.
    if element.has_main or element.has_headline and allow_headline:
        return PLAIN
    if element.tag in _MIN_MENU_LINKS and element.links >= _MIN_MENU_LINKS[element.tag]:
        is_boilerplate |= element.linked_characters > MENU_SHARE * element.characters
    return CLUTTER if is_boilerplate else PLAIN


def _is_post(element: Element, children: list[Element]) -> bool:
    """Check for a leading byline, which distinguishes a post from sections and plain paragraphs."""
    if (
        len(children) < 2
        or element.has_headline
        or element.tag not in ("article", "div", "li")
    ):
        return False
    byline, *rest = children
    is_prose = byline.tag in HEADINGS or byline.tag == "p" and not byline.attributes
    has_body = any(
        child.tag in BLOCKS and child.characters > byline.characters for child in rest
    )
    return not is_prose and has_body and byline.characters <= BYLINE_CHARACTERS


def _find_comment_threads(elements: list[Element]) -> set[int]:
    """Detect comments by structure: similar sibling posts and parents with little other text."""
    children = defaultdict(list)
    post_groups = defaultdict(list)
    comment_indices = set()
    for element in elements:
        if element.characters:
            children[element.parent].append(element)
    for index in children.keys() - {-1}:
        if _is_post(post := elements[index], children[index]):
            post_groups[post.parent, post.tag, *(_extract_names(post) or ())].append(
                index
            )
    for (parent, *_), posts in post_groups.items():
        if len(posts) > 1:
            wrapper = elements[parent]
            other_chars = wrapper.characters - sum(
                elements[post].characters for post in posts
            )
            keep_parent = (
                other_chars > BYLINE_CHARACTERS
                or wrapper.has_headline
                or wrapper.tag == "article"
            )
            comment_indices.update(posts if keep_parent else [parent, *posts])
    return comment_indices


class Layout:
    """Element classifications and container content scores for a single page.

    ``paths`` and ``scores`` are keyed by element index. A path is a hash of the container tags and
    normalized classes from the body down. Boilerplate is not scored.
    """

    def __init__(self, html: bytes):
        page = Page(html.decode(errors="replace"))
        self.elements = page.elements
        self.runs = page.runs
        self.purposes = [PLAIN]
        self.paths = {0: BODY_PATH}
        self.trust = [1.0]
        self._classify()
        self.scores = self._score()

    def _harmless_words(
        self, index: int, names: list[str], in_content: bool
    ) -> set[str]:
        """Return the boilerplate keywords that would be false positives for this element."""
        element, words = self.elements[index], set()
        leading_tags = (
            child.tag
            for child in self.elements[index : index + 2]
            if child.parent == index
        )
        in_section = self.elements[element.parent].tag in ("article", "section")
        is_heading = (
            element.tag in HEADINGS
            or in_section
            and not HEADINGS.isdisjoint(leading_tags)
        )
        is_table_head = in_content and element.tag in _TABLE_HEAD_TAGS
        if (is_heading or is_table_head) and not element.has_headline:
            words.add("header")
        is_prose = element.characters - element.linked_characters >= ARTICLE_CHARACTERS
        if in_content and is_prose and element.tag == "section":
            words |= _AMBIGUOUS_WORDS.difference(names)
        return words

    def _classify(self) -> None:
        element_paths = [BODY_PATH]
        in_content = [False]
        comment_indices = _find_comment_threads(self.elements)
        in_code_block, seen_headline = [False], False
        for index, element in enumerate(self.elements[1:], 1):
            parent = element.parent
            names = _extract_names(element) if element.attributes else []
            if (
                names is None
                or element.tag in _IGNORED_TAGS
                or self.purposes[parent] == UNSEEN
            ):
                names, category = [], UNSEEN
            elif in_code_block[parent] and element.tag == "span":
                category = PLAIN
            elif index in comment_indices:
                category = CLUTTER
            elif names or element.tag in _MIN_MENU_LINKS:
                is_large = 2 * element.characters > self.elements[0].characters
                allow_headline = not seen_headline and (in_content[parent] or is_large)
                ignored_words = self._harmless_words(index, names, in_content[parent])
                category = _classify_element(
                    element, names, ignored_words, allow_headline
                )
            else:
                category = PLAIN
            path = element_paths[parent]
            weight = self.trust[parent] if category < CLUTTER else 0.0
            if element.tag in CONTAINERS:
                segment = ".".join([element.tag, *names])
                path = self.paths[index] = (
                    xxhash.xxh64_intdigest(segment, seed=path) >> 1
                )
            element_paths.append(path)
            in_content.append(in_content[parent] or category == CONTENT)
            in_code_block.append(in_code_block[parent] or element.tag in _CODE_TAGS)
            seen_headline |= element.tag == "h1" and in_content[parent] and weight == 1
            self.purposes.append(category)
            self.trust.append(
                weight or (BOILERPLATE_WEIGHT if category == CONTENT else 0.0)
            )

    def _score(self) -> dict[int, float]:
        """Score containers by weighted text length, excluding links and boilerplate."""
        text_lengths = [element.own_characters for element in self.elements]
        scores = {}
        headline_bonus = [element.tag == "h1" for element in self.elements]
        for index in reversed(range(len(self.elements))):
            element, category = self.elements[index], self.purposes[index]
            is_container = index in self.paths
            if is_container and self.trust[index]:
                n_signals = (
                    1 + element.has_headline
                    if category == CONTENT
                    else headline_bonus[index]
                )
                scores[index] = (
                    text_lengths[index] * self.trust[index] * SCORE_BONUS**n_signals
                )
            if index and category < CLUTTER and not element.is_link:
                text_lengths[element.parent] += text_lengths[index] * (
                    NESTED_SHARE if is_container else 1
                )
                is_article = is_container and text_lengths[index] >= ARTICLE_CHARACTERS
                headline_bonus[element.parent] |= (
                    headline_bonus[index] and not is_article
                )
        return scores

    def _best(self, containers: Collection[int]) -> int:
        return max(
            containers, key=lambda index: (self.scores[index], -index), default=0
        )

    def ballot(self) -> list[tuple[int, bool, int, int]]:
        """Return ``(path, is_best, text_hash, best_text_hash)`` for each path that has text."""
        prefix_sums = [0, *accumulate(map(xxhash.xxh3_64_intdigest, self.runs))]
        hashes = {}
        for index in filter(self.scores.get, self.scores):
            element, path = self.elements[index], self.paths[index]
            text_hash = (
                hashes.get(path, 0)
                + prefix_sums[element.end_run]
                - prefix_sums[element.first_run]
            )
            hashes[path] = text_hash % 2**63
        best_path = self.paths[self._best(self.scores)]
        return [
            (path, path == best_path, hashes[path], hashes[best_path])
            for path in hashes
        ]

    def _with_companions(self, target_index: int) -> list[Element]:
        """Return a container with its continuation siblings and any preceding sibling headline."""
        target = self.elements[target_index]
        merge_siblings = (
            target.tag == "section" or target.tag == "div" and bool(target.attributes)
        )
        parts = []
        for index, element in enumerate(self.elements):
            if element.parent == target.parent and self.purposes[index] < CLUTTER:
                is_match = (element.tag, element.attributes) == (
                    target.tag,
                    target.attributes,
                )
                is_headline = (
                    element.tag == "h1"
                    and index < target_index
                    and not target.has_headline
                )
                if index == target_index or merge_siblings and is_match or is_headline:
                    parts.append(element)
        return parts

    def main_text(
        self, winners: Sequence[int] = (), templates: Collection[int] = ()
    ) -> str:
        """Extract text from the first winning path present, falling back to the best container.

        Boilerplate and containers whose path is in ``templates`` are excluded.
        """
        candidates = [
            index for index in self.scores if self.paths[index] not in templates
        ]
        matches = (
            [index for index in candidates if self.paths[index] == path]
            for path in winners
        )
        parts = self._with_companions(
            self._best(next(filter(None, matches), candidates))
        )
        runs = self.runs.copy()
        cleared_end = parts[0].first_run
        for index, element in enumerate(self.elements):
            is_excluded = (
                self.purposes[index] >= CLUTTER or self.paths.get(index) in templates
            )
            if is_excluded and element.first_run >= cleared_end:
                cleared_end = element.end_run
                runs[element.first_run : cleared_end] = [""] * (
                    cleared_end - element.first_run
                )
        texts = ("".join(runs[part.first_run : part.end_run]) for part in parts)
        return " ".join(" ".join(texts).split())
