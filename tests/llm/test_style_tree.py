"""Compare text extraction with a pure Python style tree, using synthetic sites whose markup has no semantic hints."""

import math
import random
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow.parquet as pq

from shelfspark.llm.documents import SCHEMAS
from shelfspark.llm.html_extraction import (
    PRESENTATION_WEIGHT,
    IMPORTANCE_THRESHOLD,
    page_main_texts,
)
from tests.llm.support import prose
from tests.support.tables import make_arrow_table, collect_tuples

UNIQUE_CONTENT_THRESHOLD = 10**9


class Box(NamedTuple):
    """A `div` element with a CSS class, containing paragraphs followed by child boxes."""

    name: str
    blocks: tuple[str, ...]
    children: tuple["Box", ...]

    def html(self) -> str:
        inner_html = [f"<p>{block}</p>" for block in self.blocks] + [
            child.html() for child in self.children
        ]
        return f'<div class="{self.name}">{"".join(inner_html)}</div>'

    def walk(self, parent_path: tuple[str, ...]):
        yield (path := (*parent_path, self.name)), self
        for child in self.children:
            yield from child.walk(path)


def filled(host: str, name: str, rng: random.Random) -> Box:
    """Generate a random box. Host and name determine its possible children and the number of variants per paragraph."""
    layout_rng = random.Random(f"{host} {name}")
    pools = [
        (
            layout_rng.choice([host, host, "all hosts"]),
            layout_rng.choice([1, 1, 2, 4, 9, UNIQUE_CONTENT_THRESHOLD]),
        )
        for _ in range(layout_rng.randint(0, 2))
    ]
    blocks = [
        prose(f"{scope} {name} {i} {rng.randrange(size)}", 10)
        for i, (scope, size) in enumerate(pools)
    ]
    child_names = [
        name + letter for letter in "xyz"[: layout_rng.randint(2, 3) * (len(name) < 3)]
    ]
    return Box(
        name,
        tuple(blocks),
        tuple(filled(host, child, rng) for child in child_names if rng.random() < 0.85),
    )


class StyleTree:
    """Reference style tree that merges the boxes of deduplicated pages by host and DOM path."""

    def __init__(self, pages: list[tuple[str, Box]]):
        self.styles, self.blocks, self.hosts_of = (
            defaultdict(Counter) for _ in range(3)
        )
        for host, page in set(pages):
            for path, box in page.walk((host,)):
                self.styles[path][
                    len(box.blocks), *(child.name for child in box.children)
                ] += 1
                for block in box.blocks:
                    self.blocks[path][block] += 1
                    self.hosts_of[block][host] += 1

    def worth(self, path) -> tuple[float, float, float]:
        """Return a node's novel character count and ratio within its host, and the ratio across all hosts."""
        blocks = self.blocks[path]
        host_novelty = sum(len(block) / count for block, count in blocks.items())
        global_novelty = sum(
            len(block) / self.hosts_of[block].total() for block in blocks
        )
        return (
            host_novelty,
            host_novelty / sum(map(len, blocks)),
            global_novelty / sum(map(len, blocks)),
        )

    def importance(self, path) -> float:
        if (num_pages := self.styles[path].total()) == 1:
            return 1
        style_entropy = -sum(
            n / num_pages * math.log(n / num_pages, num_pages)
            for n in self.styles[path].values()
        )
        max_novelty = max(
            self.worth(other) for other in self.blocks if other[0] == path[0]
        )
        content_score = min(
            1,
            *(
                ratio / baseline
                for ratio, baseline in zip(self.worth(path)[1:], max_novelty[1:])
            ),
        )
        return round(
            PRESENTATION_WEIGHT * style_entropy
            + (1 - PRESENTATION_WEIGHT) * content_score,
            6,
        )

    def verdict(self, path, block: str) -> str:
        num_pages = self.styles[path].total()
        count = self.blocks[path][block]
        if self.importance(path) < IMPORTANCE_THRESHOLD:
            return "template"
        return (
            "stock"
            if count >= max(6, 0.9 * num_pages)
            and 0.9 * num_pages * self.worth(path)[1] > 1
            else "kept"
        )


def test_extracted_text_matches_reference_style_tree_on_hosts_with_multiple_layouts(
    spark, tmp_path
):
    rng = random.Random(1)
    sizes = {
        "a.example": 70,
        "b.example": 30,
        "c.example": 9,
        "d.example": 3,
        "e.example": 1,
    }
    pages = [
        (host, filled(host, rng.choice("jjjkkq"), rng))
        for host in sizes
        for _ in range(sizes[host])
    ]
    pages += pages[:1] * 20 + pages[75:80]
    rows = [
        (page_id, f"https://{host}/{page_id}", page.html())
        for page_id, (host, page) in enumerate(pages)
    ]
    pq.write_table(make_arrow_table(SCHEMAS["pages"], rows), tmp_path / "pages.parquet")

    tree = StyleTree(pages)
    labeled_pages = [
        [
            (tree.verdict(path, block), block)
            for path, box in page.walk((host,))
            for block in box.blocks
        ]
        for host, page in pages
    ]
    assert {label for blocks in labeled_pages for label, _ in blocks} == {
        "template",
        "stock",
        "kept",
    }
    expected = [
        " ".join(block for label, block in blocks if label == "kept")
        for blocks in labeled_pages
    ]
    assert collect_tuples(
        page_main_texts(spark, str(tmp_path)), "page_id", "text"
    ) == list(enumerate(expected))
