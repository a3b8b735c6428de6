"""Texts of marked elements in web pages."""

from __future__ import annotations

from html.parser import HTMLParser

#: Elements without content or an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next of their kind starts beside them.
SELF_CLOSING = frozenset(["li", "p"])


class RecordParser(HTMLParser):
    """Collects the texts of elements by class, apart for each record element and for the rest of the page.

    ``records`` has one dictionary per element of class ``record_class``, in page order; ``outside`` has the
    texts found in no record. Both map a wanted class to the texts of its elements. An element may have
    several classes and hold other elements; tags and comments leave no trace in a text, and entities are
    decoded. Elements still open at the end of the page end there. Records don't nest.
    """

    def __init__(self, record_class: str, wanted: frozenset[str]):
        super().__init__()
        self.record_class, self.wanted = record_class, wanted
        self.records: list[dict[str, list[str]]] = []
        self.outside: dict[str, list[str]] = {}
        self.open: list[tuple[str, frozenset[str], list[str]]] = []
        self.target = self.outside

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self._end_last()
        classes = frozenset((dict(attrs).get("class") or "").split())
        if self.record_class in classes and self.target is self.outside:
            self.target = {}
            self.records.append(self.target)
            classes |= {None}
        self.open.append((tag, classes, []))
        for name in classes & self.wanted:
            self.target.setdefault(name, []).append(self.open[-1][2])

    def handle_data(self, data: str) -> None:
        for _, classes, text in self.open:
            if not classes.isdisjoint(self.wanted):
                text.append(data)

    def handle_endtag(self, tag: str) -> None:
        if any(tag == name for name, _, _ in self.open):
            while self._end_last() != tag:
                pass

    def _end_last(self) -> str:
        tag, classes, _ = self.open.pop()
        if None in classes:
            self.target = self.outside
        return tag


def marked_records(html: str, record_class: str, wanted: frozenset[str]) -> tuple[list[dict[str, list[str]]], dict[str, list[str]]]:
    """``(records, outside)`` of a page, with every text in one piece."""
    parser = RecordParser(record_class, wanted)
    parser.feed(html)
    parser.close()
    joined = [{name: ["".join(t) for t in texts] for name, texts in found.items()} for found in [*parser.records, parser.outside]]
    return joined[:-1], joined[-1]
