"""Score a page's containers, identify them by generalised DOM paths, and extract their text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa

from transitloom.llm.tasks.markup import CONTAINER_TAGS, Element, ParsedHtml

# Tags, roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A class that starts with one of these words describes a state or topic, not the element.
_MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBER_WILDCARD = "#"

# A container inherits this fraction of its child containers' text scores, so it only outranks its
# largest child if it has substantially more content.
_PARENT_SCORE_DECAY = 0.7
_ARTICLE_TAG_BONUS = 3.0
_ARTICLE_WORD_BONUS = 1.25
_HEADLINE_BONUS = 1.9
_LINK_TEXT_WEIGHT = 0.05


class ScoredPage:
    """A parsed page whose containers are scored by their text content."""

    def __init__(self, html: str | None):
        parsed = ParsedHtml(html or "")
        self._elements = parsed.elements
        self._fragments = parsed.fragments
        self._shown = self._find_shown()
        self._scores = self._score_containers()

    def votes(self) -> list[str]:
        """Return the best container's path, both as is and with numbers masked.

        Numbers may distinguish layout columns or change on every page; only the per-host vote can
        tell which. A page without content text returns an empty list.
        """
        best = max(self._scores, key=self._scores.get)
        path = self._path(best)
        return [path, _mask_numbers(path)] if self._scores[best] else []

    def extract(self, consensus_paths: Sequence[str]) -> tuple[str, str, bool]:
        """Return the main text, its path, and whether that path is in ``consensus_paths``."""
        for path in consensus_paths:
            matches = self._containers_at(path)
            if any(map(self._scores.get, matches)):
                best = max(matches, key=self._scores.get)
                # An article may span several containers with the same path segment. A bare tag is
                # too generic to merge on.
                segment = _path_segment(self._elements[best])
                parts = [
                    idx
                    for idx in matches
                    if _path_segment(self._elements[idx]) == segment
                ]
                return self._text(parts if "." in segment else [best]), path, True
        best = max(self._scores, key=self._scores.get)
        return self._text([best]), self._path(best), False

    def _find_shown(self) -> list[bool]:
        """Return a mask of the elements that are not in any boilerplate subtree.

        An element that contains the main element, or the headline and most of the text, is treated
        as a layout wrapper regardless of its class or id.
        """
        text_lengths = [0] * len(self._elements)
        for fragment in self._fragments:
            text_lengths[fragment.element] += len(fragment.text.strip())
        for element in reversed(self._elements[1:]):
            text_lengths[element.parent] += text_lengths[element.number]
        wrappers = self._around("main")
        wrappers |= {
            idx for idx in self._around("h1") if 2 * text_lengths[idx] > text_lengths[0]
        }
        in_article = self._inside("article", "main")
        is_content = [True]
        for element in self._elements[1:]:
            is_wrapper = element.number in wrappers and element.tag not in (
                "header",
                "nav",
            )
            is_content.append(
                is_content[element.parent]
                and (
                    is_wrapper
                    or not _is_boilerplate(element, in_article[element.number])
                )
            )
        return is_content

    def _score_containers(self) -> dict[int, float]:
        in_link = self._inside("a")
        text_scores = [0.0] * len(self._elements)
        for idx, _, text in self._fragments:
            if self._shown[idx]:
                text_scores[idx] += len(text.strip()) * (
                    _LINK_TEXT_WEIGHT if in_link[idx] else 1
                )
        for element in reversed(self._elements[1:]):
            decay = _PARENT_SCORE_DECAY if element.tag in CONTAINER_TAGS else 1
            text_scores[element.parent] += decay * text_scores[element.number]
        h1_ancestors = self._around("h1", self._shown)
        return {
            el.number: text_scores[el.number]
            * _score_multiplier(el)
            * _HEADLINE_BONUS ** (el.number in h1_ancestors)
            for el in self._elements
            if el.tag in CONTAINER_TAGS and self._shown[el.number]
        }

    def _inside(self, *tags: str) -> list[bool]:
        """Return a mask of the elements with one of the given tags and their descendants."""
        is_inside = [False]
        for element in self._elements[1:]:
            is_inside.append(is_inside[element.parent] or element.tag in tags)
        return is_inside

    def _around(self, tag: str, mask: list[bool] | None = None) -> set[int]:
        """Return the indices of the elements with the given tag and their ancestors."""
        indices: set[int] = set()
        for element in self._elements:
            if element.tag == tag and (mask is None or mask[element.number]):
                idx = element.number
                while idx >= 0 and idx not in indices:
                    indices.add(idx)
                    idx = self._elements[idx].parent
        return indices

    def _path(self, idx: int) -> str:
        segments = []
        while idx >= 0:
            element = self._elements[idx]
            segments += (
                [_path_segment(element)] if element.tag in CONTAINER_TAGS else []
            )
            idx = element.parent
        return "/".join(reversed(segments))

    def _containers_at(self, path: str) -> list[int]:
        """Return the indices of the containers that match ``path``.

        Compares running checksums because the total length of all paths is quadratic in the depth.
        """
        normalize = _mask_numbers if _NUMBER_WILDCARD in path else str
        checksums = [zlib.crc32(b"body")]
        for element in self._elements[1:]:
            segment = (
                normalize(f"/{_path_segment(element)}")
                if element.tag in CONTAINER_TAGS
                else ""
            )
            checksums.append(zlib.crc32(segment.encode(), checksums[element.parent]))
        target_checksum = zlib.crc32(path.encode())
        return [idx for idx in self._scores if checksums[idx] == target_checksum]

    def _text(self, containers: list[int]) -> str:
        is_selected = [False] * len(self._elements)
        for idx in containers:
            subtree = slice(idx, self._elements[idx].last_inside + 1)
            is_selected[subtree] = self._shown[subtree]
        fragments = (
            fragment for fragment in self._fragments if is_selected[fragment.element]
        )
        lines = (
            " ".join("".join(fragment.text for fragment in block).split())
            for _, block in groupby(fragments, attrgetter("block"))
        )
        return "\n".join(filter(None, lines))


def cast_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each page's ``host`` and the candidate content ``paths`` it votes for."""
    for batch in batches:
        paths = [ScoredPage(html.as_py()).votes() for html in batch["html"]]
        yield batch.select(["host"]).append_column(
            "paths", pa.array(paths, pa.list_(pa.string()))
        )


def extract_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the main text of each page using its host's consensus ``paths``."""
    result_type = pa.struct(
        {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
    )
    for batch in batches:
        results = [
            ScoredPage(html.as_py()).extract(paths or [])
            for html, paths in zip(
                batch["html"], batch["paths"].to_pylist(), strict=True
            )
        ]
        columns = [
            batch["page_id"],
            batch["url"],
            *pa.array(results, result_type).flatten(),
        ]
        yield pa.record_batch(
            columns, ["page_id", "url", *(field.name for field in result_type)]
        )


def _path_segment(element: Element) -> str:
    """Join the tag with its classes (or its id if it has none), skipping state and topic names."""
    names = (
        element.attributes.get("class", "").split()
        or element.attributes.get("id", "").split()
    )
    stable_names = {
        re.sub(f"[/{_NUMBER_WILDCARD}]", "-", name)
        for name in names
        if _split_name(name)
    }
    return ".".join([element.tag, *sorted(stable_names)])


def _mask_numbers(path: str) -> str:
    return re.sub("[0-9]+", _NUMBER_WILDCARD, path)


def _split_name(name: str) -> list[str]:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    return [] if words and words[0] in _MODIFIER_PREFIXES else words


def _get_name_words(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    return {word for name in names.split() for word in _split_name(name)}


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    tag, attributes = element.tag, element.attributes
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes:
        return False
    # Heading ids are generated from the heading text, so they can contain any keyword.
    words = set() if re.fullmatch("h[1-6]", tag) else _get_name_words(element)
    return bool(
        words & _BOILERPLATE_WORDS
        or (
            "header" in words
            and not in_article
            and not words & _ARTICLE_WORDS - {"main"}
        )
        or attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _score_multiplier(element: Element) -> float:
    if element.tag == "article":
        return _ARTICLE_TAG_BONUS
    is_main = "main" in (element.tag, element.attributes.get("role"))
    return (
        _ARTICLE_WORD_BONUS
        if is_main or _get_name_words(element) & _ARTICLE_WORDS
        else 1
    )
