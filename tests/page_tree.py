"""Reference main-text extractor that builds a full DOM tree, independent of the library's parser."""

import re
from html.parser import HTMLParser

SELECTORS = (
    "div.article_content div.content_wrapper div.article-body article div.story-content"
)


class Element:
    def __init__(self, tag, attributes=()):
        self.tag, self.children = tag, []
        classes = (dict(attributes).get("class") or "").split()
        self.selectors = {tag, *[f"{tag}.{name}" for name in classes]}

    def descendants(self, without=("script", "style", "iframe")):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in without:
                yield child
                yield from child.descendants(without)

    def find_all(self, selector, **options):
        elements = [
            node for node in self.descendants(**options) if isinstance(node, Element)
        ]
        return [element for element in elements if selector in element.selectors]

    def text(self):
        return "".join(
            node for node in self.descendants() if isinstance(node, str)
        ).strip()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("")]

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path[-1].children.append(Element(tag, attrs))
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        del self.path[max(depths, default=len(self.path)) :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def extract_page_text(html):
    if html is None:
        return "failed", None
    # HTMLParser raises on bad marked sections and huge character references; browsers parse them as a comment and U+FFFD.
    html = re.sub(r"<!\[(?!CDATA)[^>]*>", "", html)
    html = re.sub(r"&#\d{8,}", "&#65533", re.sub(r"&#0+(?=\d)", "&#", html))
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.path[0]
    for selector in SELECTORS.split():
        for container in root.find_all(selector, without=()):
            return selector, " ".join(
                paragraph.text() for paragraph in container.find_all("p")
            )
    for title in root.find_all("title", without=()):
        return "title", title.text()
    return "none", ""
