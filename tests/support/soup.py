"""Minimal element tree built on the standard library's HTML parser, independent of the one shelfspark uses."""

from html.parser import HTMLParser

VOID = {"br", "hr", "img", "input", "link", "meta"}


class Element:
    def __init__(self, tag: str = "", attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content = []

    def walk(self):
        for child in self.content:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    @property
    def text(self) -> str:
        return "".join(node for node in self.walk() if isinstance(node, str)).strip(
            " \t\r\n"
        )

    def matches(self, selector: str) -> bool:
        """Return whether this element matches `selector`: 'tag', 'tag.class', 'tag^class-prefix' or '*' (any)."""
        classes = self.attributes.get("class") or ""
        if "^" in selector:
            return f"{self.tag}^{classes}".startswith(selector)
        return selector in (
            "*",
            self.tag,
            *[f"{self.tag}.{class_name}" for class_name in classes.split()],
        )

    def all(self, selector: str) -> list["Element"]:
        ancestors, _, target = selector.rpartition(" ")
        candidates = [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.matches(target)
        ]
        descendant_ids = (
            {id(node) for scope in self.all(ancestors) for node in scope.walk()}
            if ancestors
            else None
        )
        return [
            node
            for node in candidates
            if descendant_ids is None or id(node) in descendant_ids
        ]

    def one(self, selector: str) -> "Element | None":
        return next(iter(self.all(selector)), None)

    def text_of(self, selector: str) -> str | None:
        return self.one(selector) and self.one(selector).text

    def attribute_of(self, selector: str, name: str) -> str | None:
        return self.one(selector) and self.one(selector).attributes.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs, self.current)
        self.current.content.append(element)
        if tag not in VOID:
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.tag != "script":
            self.current.content.append(data)
        else:
            self.current.attributes["content"] = (
                self.current.attributes.get("content", "") + data
            )


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    if builder.current.tag == "script":
        builder.feed("</script>")
    builder.close()
    return builder.root
