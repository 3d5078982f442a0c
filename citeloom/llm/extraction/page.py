"""Container scoring and main text extraction for a single page."""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from citeloom.llm.extraction.markup import Element, Markup
from citeloom.llm.extraction.roles import (
    HEADING_TAGS,
    BoilerplateLikelihood,
    ElementRole,
    name_words,
    role_of,
)

_CONTAINER_TAGS = frozenset("body main article section div td center form".split())
_LIST_TAGS = frozenset("ul ol dl".split())
_ROOT_TAGS = frozenset(["", "body"])
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[0-9]+ (?:comments?|repl(?:y|ies))|leave a (?:comment|reply)", re.IGNORECASE
)

_SHARE_FOR_PARENT, _SHARE_IF_DOUBTFUL = 0.6, 0.1
_CONTENT_BONUS = 1.2
_ARTICLE_BONUS = 2.0
_HEADLINE_BONUS = 3.0
_MIN_HEADLINE_WORDS = 3
_MIN_LEAD_WORDS = 8
_MENU_LINK_DENSITY_THRESHOLD = 0.7


@dataclass(eq=False)
class Container:
    """A container or list element. ``path`` is a checksum of the tags and normalized names along its DOM path.

    ``is_titled`` means it contains the block after a headline. ``blocks`` counts only its direct blocks, and
    ``own_score`` is the part of ``score`` from those blocks and from children that continue its text, such as
    sections and lists. ``is_doubtful`` means its name may indicate boilerplate, which lowers the ``weight``
    of all its text. ``tags`` holds the tags of its blocks at any depth.
    """

    element: Element
    parent: "Container | None"
    path: int
    bonus: float
    is_named: bool = False
    is_doubtful: bool = False
    in_article: bool = False
    weight: float = 1.0
    is_titled: bool = False
    is_comments: bool = False
    tags: frozenset[str] = frozenset()
    blocks: int = 0
    score: float = 0.0
    own_score: float = 0.0
    characters: int = 0
    link_characters: int = 0
    checksum: int = 0

    @property
    def merit(self) -> float:
        """The score with bonuses applied."""
        return (
            self.score + _HEADLINE_BONUS * self.is_titled * self.own_score
        ) * self.bonus

    @property
    def is_menu(self) -> bool:
        """Whether the link density exceeds the menu threshold."""
        return self.link_characters > _MENU_LINK_DENSITY_THRESHOLD * self.characters

    @property
    def reads_as_section(self) -> bool:
        """Whether it resembles an article section: a non-menu with a heading or, if ambiguously named, a paragraph."""
        return not self.is_menu and bool(
            self.tags & HEADING_TAGS or (self.is_doubtful and "p" in self.tags)
        )


class _Block(NamedTuple):
    text: str
    tag: str
    container: Container


class Page:
    """A page's scored ``containers`` and text ``blocks``, with obvious boilerplate removed."""

    def __init__(self, html: str):
        markup = Markup.read(html)
        self.containers: list[Container] = []
        self.blocks: list[_Block] = []
        container_by_element, header_elements, inline_boilerplate = (
            self._find_containers(markup)
        )
        for fragments in markup.blocks:
            fragments = [
                (text, element)
                for text, element in fragments
                if element in container_by_element
            ]
            # Drop inline boilerplate only when it spans the whole block, so sentences stay intact.
            if any(
                text.strip()
                for text, element in fragments
                if element not in inline_boilerplate
            ):
                text, block_element = (
                    _join_text_fragments(fragments),
                    fragments[0][1].holder,
                )
                link_characters = min(
                    len(text),
                    sum(
                        len(text.strip())
                        for text, element in fragments
                        if element.in_link
                    ),
                )
                if (
                    block_element not in header_elements
                    or block_element.tag in HEADING_TAGS
                    or _is_lead_paragraph(text, block_element.tag)
                ):
                    self._add(
                        _Block(
                            text, block_element.tag, container_by_element[block_element]
                        ),
                        0 if block_element.tag == "h1" else link_characters,
                    )
        self.title = markup.title
        self._mark_titled()
        self._pass_scores_up()

    def best(self, winning_paths: Sequence[int] = ()) -> Container:
        """Return the top-scoring container on the first matching winning path, falling back to the best overall.

        Titled candidates take priority, since another layout on the same host may use a winning path for
        secondary content.
        """
        groups = [
            *(
                [container for container in self.containers if container.path == path]
                for path in winning_paths
            ),
            self.containers,
        ]
        candidates = [max(group, key=lambda it: it.merit) for group in groups if group]
        return max(candidates, key=lambda it: it.is_titled)

    def text(
        self, winning_paths: Sequence[int] = (), fixed_paths: Collection[int] = ()
    ) -> str:
        """Return the headline and lead, followed by the non-boilerplate text of the :meth:`best` container."""
        main = self.best(winning_paths)
        indices = self._places(self._without_furniture(main, fixed_paths))
        headline_index = self._headline(indices)
        if (
            headline_index is not None
            and self.blocks[headline_index].container.path not in fixed_paths
        ):
            wrapper = _find_common_ancestor(self.blocks[headline_index].container, main)
            subtree = (
                ()
                if wrapper.element.tag in _ROOT_TAGS
                else self._inside(
                    wrapper, partial(_count_boilerplate_signals, fixed_paths)
                )
            )
            indices = [
                headline_index,
                *(
                    index
                    for index in self._places(subtree)
                    if headline_index < index < indices[0]
                ),
                *indices,
            ]
        return "\n".join(self.blocks[index].text for index in indices)

    def ballot(self) -> list[tuple[int, int]]:
        """Return (path, checksum) pairs for the best container, followed by its smaller descendants and headline."""
        main, *descendants = containers = self._inside(self.best(), lambda _: False)
        path_checksums = {
            (node.path, node.checksum)
            for node in descendants
            if 0 < 2 * node.characters < main.characters
        }
        if (index := self._headline(self._places(containers))) is not None:
            path_checksums.add(
                (
                    self.blocks[index].container.path,
                    zlib.crc32(self.blocks[index].text.encode()),
                )
            )
        return (
            [(main.path, main.checksum), *sorted(path_checksums)] if main.score else []
        )

    def _without_furniture(
        self, main: Container, fixed_paths: Collection[int]
    ) -> list[Container]:
        """Return ``main`` and its descendants, pruning those with at least two boilerplate signals.

        See :func:`_count_boilerplate_signals`. One signal is enough only for containers before or after all
        unflagged text, and only if their markup does not indicate article content.
        """
        clean_indices = self._places(
            self._inside(main, partial(_count_boilerplate_signals, fixed_paths))
        )
        body_containers = (
            _with_ancestors(
                block.container
                for block in self.blocks[clean_indices[0] : clean_indices[-1] + 1]
            )
            if clean_indices
            else None
        )

        def is_boilerplate(it: Container) -> bool:
            is_peripheral = (
                body_containers is not None
                and it not in body_containers
                and not it.in_article
                and not it.reads_as_section
            )
            return _count_boilerplate_signals(fixed_paths, it) + is_peripheral >= 2

        return self._inside(main, is_boilerplate)

    def _inside(
        self, root: Container, should_prune: Callable[[Container], int]
    ) -> list[Container]:
        subtree = {root: None}
        for container in self.containers:
            if container.parent in subtree and not should_prune(container):
                subtree[container] = None
        return list(subtree)

    def _headline(self, indices: Sequence[int]) -> int | None:
        """Return the index of the last ``h1`` before the given blocks.

        Return ``None`` if there is none, the blocks have their own ``h1``, or it looks like a site-level heading.
        """
        tags = [self.blocks[index].tag for index in indices]
        if not tags or "h1" in tags:
            return None
        index = next(
            (i for i in reversed(range(indices[0])) if self.blocks[i].tag == "h1"), None
        )
        if index is None or _heading_matches_title(self.blocks[index].text, self.title):
            return index
        wrapper = _find_common_ancestor(
            self.blocks[index].container, self.blocks[indices[0]].container
        )
        shares_only_root = wrapper.element.tag in _ROOT_TAGS
        is_site_name = self.title.endswith(self.blocks[index].text)
        return (
            None
            if shares_only_root and (is_site_name or tags[0] in HEADING_TAGS)
            else index
        )

    def _places(self, containers: Collection[Container]) -> list[int]:
        container_set = set(containers)
        return [
            index
            for index, block in enumerate(self.blocks)
            if block.container in container_set
        ]

    def _find_containers(
        self, markup: Markup
    ) -> tuple[dict[Element, Container], set[Element], set[Element]]:
        """Build the containers and map each element to its nearest one, skipping obvious boilerplate.

        Also return the elements in article headers (other headers count as boilerplate) and those in inline
        elements with boilerplate names.
        """
        root = markup.elements[0]
        wrappers = _find_content_wrappers(markup)
        get_role = cache(role_of)
        get_leading_headings = cache(partial(_find_leading_headings, markup))
        self.containers.append(Container(root, None, 0, 1.0))
        container_by_element = {root: self.containers[0]}
        article_elements = set()
        header_elements = set()
        inline_boilerplate = set()
        data_table_containers = set()
        for element in markup.elements[1:]:
            if (container := container_by_element.get(element.parent)) is None:
                continue
            role = get_role(
                element.tag,
                "" if element.parent.holder.tag == "pre" else element.attributes,
            )
            if role.is_article or element.parent in article_elements:
                article_elements.add(element)
            is_anchor = (
                role.id_naming
                and role.subject
                and role.subject <= get_leading_headings().get(element, frozenset())
            )
            likelihood = (
                role.class_naming
                if is_anchor
                else max(role.class_naming, role.id_naming)
            )
            if element in wrappers:
                likelihood = BoilerplateLikelihood.NEUTRAL
            elif role.is_furniture or (
                role.is_header and element not in article_elements
            ):
                continue
            elif element.tag in ("td", "th"):
                # A cell's class or id describes its column, unless the table is used for page layout.
                is_data_cell = (
                    element.tag == "th"
                    or element in article_elements
                    or container in data_table_containers
                )
                likelihood = (
                    BoilerplateLikelihood.NEUTRAL
                    if is_data_cell
                    else min(likelihood, BoilerplateLikelihood.DOUBTFUL)
                )
                data_table_containers |= {container} if is_data_cell else set()
            is_inline = element.holder is not element
            is_doubtful = likelihood == BoilerplateLikelihood.DOUBTFUL
            if likelihood == BoilerplateLikelihood.FURNITURE and not is_inline:
                continue
            if (
                likelihood == BoilerplateLikelihood.FURNITURE
                or element.parent in inline_boilerplate
            ):
                inline_boilerplate.add(element)
            if (
                role.is_header and element not in wrappers
            ) or element.parent in header_elements:
                header_elements.add(element)
            if (
                element.tag in _CONTAINER_TAGS
                or element.tag in _LIST_TAGS
                or (is_doubtful and not is_inline)
            ):
                container = Container(
                    element,
                    container,
                    zlib.crc32(f"/{element.tag}.{role.name}".encode(), container.path),
                    _score_multiplier(element.tag, role),
                    is_named=bool(role.name) or element.tag == "section",
                    is_doubtful=is_doubtful,
                    in_article=element.parent in article_elements,
                    weight=_SHARE_IF_DOUBTFUL if is_doubtful else container.weight,
                )
                self.containers.append(container)
            container_by_element[element] = container
        return container_by_element, header_elements, inline_boilerplate

    def _add(self, block: _Block, link_characters: int) -> None:
        self.blocks.append(block)
        container = block.container
        container.is_comments |= (
            not container.blocks
            and block.tag in HEADING_TAGS
            and bool(_COMMENTS_HEADING_PATTERN.fullmatch(block.text))
        )
        container.blocks += 1
        container.tags |= {block.tag}
        container.characters += len(block.text)
        container.link_characters += link_characters
        container.score = container.own_score = (
            container.score
            + container.weight * max(0, len(block.text) - 2 * link_characters)
        )
        container.checksum = zlib.crc32(block.text.encode(), container.checksum)

    def _mark_titled(self) -> None:
        """Mark the container of the block after each headline as titled.

        Headlines are headings that match most of the page title, falling back to ``h1`` headings with enough words.
        """
        headings = [
            (index, block)
            for index, block in enumerate(self.blocks)
            if block.tag in HEADING_TAGS
        ]
        title_indices = [
            index
            for index, block in headings
            if _heading_matches_title(block.text, self.title)
        ]
        h1_indices = [
            index
            for index, block in headings
            if block.tag == "h1" and len(block.text.split()) >= _MIN_HEADLINE_WORDS
        ]
        for index in title_indices or h1_indices:
            self.blocks[index : index + 2][-1].container.is_titled = True

    def _pass_scores_up(self) -> None:
        """Propagate each container's statistics and a fraction of its score to its parent.

        Children that continue the parent's text, such as sections and lists, pass on their full score and ``is_titled``.
        """
        non_empty = [container for container in self.containers if container.blocks]
        sibling_counts = Counter(
            (container.parent, container.path) for container in non_empty
        )
        layout_containers = {node.parent for node in non_empty if node.blocks > 1} | {
            node.parent.parent for node in non_empty if node.parent
        }
        for child in reversed(self.containers[1:]):
            parent = child.parent
            is_paragraph = (
                parent not in layout_containers and parent.element.tag not in _ROOT_TAGS
            )
            is_section = sibling_counts[parent, child.path] > 1 and (
                child.is_named or is_paragraph
            )
            is_continuation = (
                is_section
                or child.element.tag in _LIST_TAGS
                or parent.element.tag == "article"
            )
            parent.score += child.score * (1 if is_continuation else _SHARE_FOR_PARENT)
            parent.own_score += is_continuation * child.own_score
            parent.is_titled |= is_continuation and child.is_titled
            parent.tags |= child.tags
            parent.characters += child.characters
            parent.link_characters += child.link_characters
            parent.checksum ^= child.checksum


def _count_boilerplate_signals(fixed_paths: Collection[int], it: Container) -> int:
    """Count one signal each for an ambiguous name, high link density and a fixed path; two for a comments heading."""
    return it.is_doubtful + it.is_menu + (it.path in fixed_paths) + 2 * it.is_comments


def _is_lead_paragraph(text: str, tag: str) -> bool:
    """Check whether a block in an article header is a sentence rather than a byline or date."""
    return (tag == "p" and text.endswith((".", "!", "?"))) or len(
        text.split()
    ) >= _MIN_LEAD_WORDS


def _find_common_ancestor(left: Container, right: Container) -> Container:
    ancestors = _with_ancestors([left])
    while right not in ancestors:
        right = right.parent
    return right


def _with_ancestors(containers: Iterable[Container]) -> set[Container]:
    container_set = set(containers)
    return container_set | _collect_ancestors(container_set)


def _find_leading_headings(markup: Markup) -> dict[Element, frozenset[str]]:
    """Map each element with text to the words of its first block, or an empty set if that block is not a heading."""
    heading_words = {}
    for fragments in markup.blocks:
        if text := _join_text_fragments(fragments):
            element = fragments[0][1].holder
            words = name_words(text) if element.tag in HEADING_TAGS else frozenset()
            while element and element not in heading_words:
                heading_words[element], element = words, element.parent
    return heading_words


def _score_multiplier(tag: str, role: ElementRole) -> float:
    if tag not in _CONTAINER_TAGS:
        return 0.0
    return (
        _ARTICLE_BONUS
        if tag == "article"
        else _CONTENT_BONUS if role.is_content else 1.0
    )


def _join_text_fragments(fragments: Sequence[tuple[str, Element]]) -> str:
    return " ".join("".join(text for text, _ in fragments).split())


def _heading_matches_title(heading: str, title: str) -> bool:
    return 2 * len(heading) > len(title) and heading in title


def _find_content_wrappers(markup: Markup) -> set[Element]:
    """Return the elements that are never treated as boilerplate, regardless of their names.

    These are ancestors of ``main``, wrappers containing a headline and most of the text, and ``article``
    elements containing a heading that matches the page title.
    """
    text_lengths = Counter()
    for text, element in (fragment for block in markup.blocks for fragment in block):
        text_lengths[element] += len(text.strip())
    for element in reversed(markup.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
    main_ancestors, article_ancestors, h1_ancestors = (
        _collect_ancestors(node for node in markup.elements if node.tag == tag)
        for tag in ("main", "article", "h1")
    )
    headings = (
        fragments
        for fragments in markup.blocks
        if fragments and fragments[0][1].holder.tag in HEADING_TAGS
    )
    title_ancestors = _collect_ancestors(
        fragments[0][1].holder
        for fragments in headings
        if _heading_matches_title(_join_text_fragments(fragments), markup.title)
    )
    large_ancestors = (
        node
        for node in h1_ancestors | title_ancestors
        if 2 * text_lengths[node] > text_lengths[markup.elements[0]]
    )
    layout_wrappers = {
        node
        for node in large_ancestors
        if node.tag in _CONTAINER_TAGS or node in article_ancestors
    }
    return (
        main_ancestors
        | layout_wrappers
        | {node for node in title_ancestors if node.tag == "article"}
    )


def _collect_ancestors(elements: Iterable[Element | Container]) -> set:
    """Return all ancestors of ``elements``, visiting each only once."""
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors
