"""Locate a page's article and its comment or teaser lists from DOM structure, regardless of how they are named."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from cutline.llm.html_blocks import PARAGRAPH_TAGS, TEXT_LEVEL_TAGS, Block, Element

_ENTRY_TAGS = frozenset(["article", "div", "li", "section"])
_ROOT_TAGS = frozenset(["", "body", "html"])
_MAX_BYLINE_LENGTH = 100
# Score weights for a container's parent, and for text before the title or outside the marked content, respectively.
_CREDIT_ABOVE, _CREDIT_AWAY = 0.6, 0.1


def _with_descendants(
    roots: Iterable[Element], boxes: Sequence[Element]
) -> set[Element]:
    selected = set(roots)
    for box in boxes[1:]:
        if box.parent.box in selected:
            selected.add(box)
    return selected


def _is_byline(block: Block) -> bool:
    """Return whether the block could be an author, a date or a link to another page. Excludes plain subheadings."""
    is_label = len(block.text) <= _MAX_BYLINE_LENGTH and not block.ends_sentence
    return is_label and (block.link_share > 0 or block.box.tag not in TEXT_LEVEL_TAGS)


class PageRegions:
    """Region detection over the blocks and block-level elements from `parse_blocks`. All methods run in linear time."""

    def __init__(self, blocks: Sequence[Block], boxes: Sequence[Element]):
        self.blocks, self.boxes = blocks, boxes
        # Indices of the first and last block of each non-empty element.
        self.first, self.last = {}, {}
        for i, block in enumerate(blocks):
            self.first.setdefault(block.box, i)
            self.last[block.box] = i
        for box in boxes[:0:-1]:
            if box in self.first:
                parent = box.parent.box
                self.first[parent] = min(
                    self.first.get(parent, len(blocks)), self.first[box]
                )
                self.last[parent] = max(self.last.get(parent, 0), self.last[box])

    def entries(self) -> set[Element]:
        """Return the elements in comments and teasers: same-tag siblings that have a byline followed by prose.

        An element that contains or directly follows a title is not an entry. If a list has no prose outside its
        entries, the whole list is included.
        """
        prose = list(
            accumulate(
                (
                    block.ends_sentence and block.link_share < 0.5
                    for block in self.blocks
                ),
                initial=0,
            )
        )
        titles = list(
            accumulate((block.box.tag == "h1" for block in self.blocks), initial=0)
        )

        def count_prose(box: Element) -> int:
            return prose[self.last[box] + 1] - prose[self.first[box]]

        def has_title(box: Element) -> bool:
            return titles[self.last[box] + 1] > titles[max(self.first[box] - 1, 0)]

        sibling_groups = defaultdict(list)
        entry_roots = []
        for box, first in self.first.items():
            if (
                box.tag in _ENTRY_TAGS
                and _is_byline(self.blocks[first])
                and count_prose(box)
                and not has_title(box)
            ):
                sibling_groups[box.parent.box, box.tag].append(box)
        for (parent, _), siblings in sibling_groups.items():
            if len(siblings) > 1:
                is_list = (
                    count_prose(parent) == sum(map(count_prose, siblings))
                    and parent.parent
                    and not has_title(parent)
                )
                entry_roots += [parent] if is_list else siblings
        return _with_descendants(entry_roots, self.boxes)

    def article(
        self, marks: Mapping[Element, bool | None], entries: set[Element]
    ) -> set[Element]:
        """Return the article's elements: the highest-scoring container, its title and any further sections.

        A container is scored by the amount of non-link text in it or one level below it. Boilerplate and entries are
        ignored. Text is down-weighted if it precedes the title, or if a title is marked as content and the text is not.
        """
        candidates = [
            (i, block)
            for i, block in enumerate(self.blocks)
            if marks[block.box] is not False
        ]
        title_indices = [i for i, block in candidates if block.box.tag == "h1"]
        start = min(title_indices, default=0)
        has_marked_title = any(marks[self.blocks[i].box] for i in title_indices)
        scores, containers = Counter(), set()
        for i, (text, box, link_density, _) in candidates:
            if box not in entries:
                is_peripheral = i < start or (has_marked_title and not marks[box])
                container = box.parent.box if box.tag in TEXT_LEVEL_TAGS else box
                scores[container] += (
                    score := len(text)
                    * (1 - link_density)
                    * (_CREDIT_AWAY if is_peripheral else 1)
                )
                if container.parent:
                    scores[container.parent.box] += _CREDIT_ABOVE * score
                if box.tag in PARAGRAPH_TAGS:
                    containers.add(container)
        if not scores:
            return set()
        article_roots = [top_candidate := max(scores, key=scores.get)]
        if candidate_titles := [
            i for i in title_indices if i <= self.last[top_candidate]
        ]:
            article_roots += self._under_title(
                candidate_titles[-1], top_candidate, containers
            )
        return _with_descendants(article_roots, self.boxes) - entries

    def _under_title(
        self, title_index: int, top_candidate: Element, containers: set[Element]
    ) -> list[Element]:
        """Return the title element and the article sections that follow it.

        Sections are paragraph containers with the same tag, names and depth as `top_candidate`, within the lowest
        common ancestor of `top_candidate` and the title.
        """
        ancestor = top_candidate
        while self.first[ancestor] > title_index:
            ancestor = ancestor.parent.box
        signature = top_candidate.tag, top_candidate.names, top_candidate.depth
        end = title_index if ancestor.tag in _ROOT_TAGS else self.last[ancestor]
        candidates = (box for box in containers if title_index < self.first[box] <= end)
        sections = [
            top_candidate,
            *(
                box
                for box in candidates
                if (box.tag, box.names, box.depth) == signature
            ),
        ]
        # A heading separated from the text by a navigation menu is the site name, not the article title.
        between = self.blocks[title_index + 1 : min(map(self.first.get, sections))]
        return (
            []
            if sum(block.link_share == 1 for block in between) > 2
            else [self.blocks[title_index].box, *sections]
        )
