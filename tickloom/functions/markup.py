"""Main text extraction from HTML pages. Spark has no HTML parser, so this uses Python UDFs."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Selectors for the article container, in priority order, written as `tag` or `tag.class`.
CONTAINER_SELECTORS = (
    "div.article_content",
    "div.content_wrapper",
    "div.article-body",
    "article",
    "div.story-content",
)
# Elements whose content is excluded from the enclosing article's text.
_IGNORED_TAGS = {"script", "style", "iframe"}
# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Used to truncate numeric character references, since int() rejects thousands of digits.
# Eight significant digits already exceed the Unicode range.
_LONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Nested paragraphs can make the text far longer than its page, so split output batches by size.
_MAX_CHARS_PER_BATCH = 8_000_000
_MAX_INT32 = 2**31 - 1


@dataclass(frozen=True)
class PageText:
    """Lazily built text, stored as `spans` into `characters` that are joined with spaces.

    Nested paragraphs overlap, so storing offsets keeps memory proportional to the page size
    regardless of the text length.
    """

    characters: str = ""
    spans: Sequence[tuple[int, int]] = ()

    def __len__(self) -> int:
        return sum(end - start for start, end in self.spans) + max(
            len(self.spans) - 1, 0
        )

    def __str__(self) -> str:
        return " ".join(self.characters[start:end] for start, end in self.spans)

    def opening(self, length: int) -> str:
        """Return the first `length` characters without building the full text."""
        parts, remaining = [], length
        for start, end in self.spans:
            if remaining < 0:
                break
            parts.append(self.characters[start : min(end, start + remaining)])
            remaining -= len(parts[-1]) + 1
        return " ".join(parts)


@dataclass(slots=True)
class _ElementSpan:
    """An element's start and end indices in the page's lists of text nodes and paragraphs."""

    tag: str
    embedding: int  # Nesting depth within `_IGNORED_TAGS` elements.
    text_start: int
    paragraph_start: int
    text_end: int | None = None
    paragraph_end: int | None = None


class _OutlineParser(HTMLParser):
    """Single-pass parser that indexes a page's paragraphs and the first match of each selector."""

    def __init__(self, selectors: Sequence[str], close_paragraphs: bool):
        super().__init__()
        self._close_paragraphs = close_paragraphs
        self.first_match: dict[str, _ElementSpan] = {}
        self._wanted: dict[str, list[tuple[str, str]]] = {}
        for selector in selectors:
            tag, _, class_name = selector.partition(".")
            self._wanted.setdefault(tag.lower(), []).append((selector, class_name))
        self._texts: list[tuple[int, str]] = []
        self._paragraphs: list[_ElementSpan] = []
        self._open: list[_ElementSpan] = []
        self._open_tags: Counter[str] = Counter()
        self._embedding = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            return
        if tag == "p" and self._close_paragraphs and not self._embedding:
            self.handle_endtag("p")
        self._embedding += tag in _IGNORED_TAGS
        element = _ElementSpan(
            tag, self._embedding, len(self._texts), len(self._paragraphs)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag == "p":
            self._paragraphs.append(element)
            element.paragraph_start += 1
        for selector, class_name in self._wanted.get(tag, ()):
            if not class_name or class_name in (dict(attrs).get("class") or "").split():
                self.first_match.setdefault(selector, element)

    def handle_endtag(self, tag):
        """Close the innermost open `tag` and any unclosed elements inside it."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            element = self._open.pop()
            element.text_end, element.paragraph_end = len(self._texts), len(
                self._paragraphs
            )
            self._open_tags[element.tag] -= 1
            self._embedding -= element.tag in _IGNORED_TAGS

    def handle_data(self, data):
        self._texts.append((self._embedding, data))

    def parse_marked_section(self, i, report=1):
        """Skip a malformed `<![...` section as browsers do; the base class raises an error."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def text_of(self, element: _ElementSpan) -> PageText:
        return self._stripped_texts([element], element.embedding)

    def paragraphs_of(self, element: _ElementSpan) -> PageText:
        descendants = self._paragraphs[element.paragraph_start : element.paragraph_end]
        paragraphs = [p for p in descendants if p.embedding == element.embedding]
        return self._stripped_texts(paragraphs, element.embedding)

    def _stripped_texts(
        self, elements: Sequence[_ElementSpan], target_depth: int
    ) -> PageText:
        """Return the text of `elements`, each stripped of leading and trailing whitespace."""
        texts = []
        offset = 0
        nonblank_indices = []
        starts = []
        ends = []
        for index, (depth, text) in enumerate(self._texts):
            if depth != target_depth:
                continue
            if stripped := text.strip():
                nonblank_indices.append(index)
                starts.append(offset + len(text) - len(text.lstrip()))
                ends.append(starts[-1] + len(stripped))
            texts.append(text)
            offset += len(text)

        def get_span(element: _ElementSpan) -> tuple[int, int]:
            end = len(self._texts) if element.text_end is None else element.text_end
            first = bisect_left(nonblank_indices, element.text_start)
            stop = bisect_left(nonblank_indices, end)
            return (starts[first], ends[stop - 1]) if first < stop else (0, 0)

        return PageText("".join(texts), [get_span(element) for element in elements])


def locate_text(
    html: str | None,
    selectors: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> tuple[str, PageText | None]:
    """Return a page's text source (e.g. the matched selector) and its main text as `PageText`."""
    if html is None:
        return "failed", None
    parser = _OutlineParser([*selectors, "title"], close_paragraphs)
    parser.feed(_LONG_ENTITY_PATTERN.sub(r"&#\1", html))
    parser.close()
    for selector in selectors:
        if selector in parser.first_match:
            return selector, parser.paragraphs_of(parser.first_match[selector])
    if "title" in parser.first_match:
        return "title", parser.text_of(parser.first_match["title"])
    return "none", PageText()


def parse_page(
    html: str | None,
    selectors: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> tuple[str, str | None]:
    """Return a page's text source and its main text as a string."""
    source, text = locate_text(html, selectors, close_paragraphs)
    return source, None if text is None else str(text)


def extract_main_text(
    html: Column,
    selectors: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> Column:
    """Extract each page's main text as a struct of `text_source` and `text`.

    Joins the paragraphs under the first of `selectors` that matches, falling back to the page
    title. An unclosed paragraph extends to the end of its parent and so includes the paragraphs
    after it, unless `close_paragraphs` is set to close it at the next `<p>`.
    """

    @F.arrow_udf("text_source string, text string")
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"text_source": pa.string(), "text": pa.string()})
        for pages in batches:
            results, batch_chars = [], 0
            for page in pages.to_pylist():
                if batch_chars > _MAX_CHARS_PER_BATCH:
                    yield pa.array(results, result_type)
                    results, batch_chars = [], 0
                results.append(parse_page(page, selectors, close_paragraphs))
                batch_chars += len(results[-1][1] or "")
            yield pa.array(results, result_type)

    return read_pages(html)


def extract_text_preview(
    html: Column,
    length: int,
    selectors: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> Column:
    """Return a struct of the main text's `text_length` and first `length` characters (`opening`).

    Unlike `extract_main_text`, this never builds the full text, so time and memory scale with the
    page size. Both fields are null for a null page, and `text_length` is capped at the int32 max.
    """

    def preview_page(page: str | None) -> tuple[int | None, str | None]:
        _, text = locate_text(page, selectors, close_paragraphs)
        if text is None:
            return None, None
        return min(len(text), _MAX_INT32), text.opening(length)

    @F.arrow_udf("text_length int, opening string")
    def preview_pages(pages: pa.Array) -> pa.Array:
        result_type = pa.struct({"text_length": pa.int32(), "opening": pa.string()})
        return pa.array([preview_page(page.as_py()) for page in pages], result_type)

    return preview_pages(html)
