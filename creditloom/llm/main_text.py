"""Main text extraction from web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. Each block is encoded as a feature vector of its tag path,
hashed words and position in the page structure. A bidirectional LSTM reads the whole sequence, so
each block is labelled using the context of all the others (following Leonhardt et al., 2020).

The labeller is trained on a bounded sample, using pages whose markup identifies the article and
synthetic layouts filled with the sampled text. Extraction is then a single pass with no shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from creditloom.llm import recurrent
from creditloom.llm.html_blocks import (
    BOILERPLATE_MASK,
    FLAGS,
    Block,
    Element,
    Page,
    flag_mask,
)
from creditloom.llm.page_layouts import FILLER, MAIN_TEXT_MARK, Layout
from creditloom.llm.sampling import bounded_sample
from creditloom.llm.tasks import map_text_slices
from creditloom.llm.words import offsets_from_sizes, split_words
from creditloom.settings import SEED

WORD_BUCKETS = 64

# Pages with more characters than this are excluded from training, but still extracted.
MAX_TRAINING_PAGE_LENGTH = 200_000

# Elements that structure body text. A block's container is its nearest block element of other type.
_TEXT_STRUCTURE_MASK = flag_mask("p h1 heading list item quote figure")
_HEADING_MASK = flag_mask("h1 heading")
_NUM_STRUCTURE_FEATURES = 18

# Number of container ancestors used in a block's features: enough to reach outside a table.
_MAX_ANCESTORS = 4


@dataclass(frozen=True)
class BlockLabeller:
    """An LSTM model that classifies page blocks as main text or boilerplate."""

    weights: recurrent.Weights

    @classmethod
    def fit(
        cls, pages: DataFrame, max_fit_rows: int = 200, layouts: int = 1_200
    ) -> "BlockLabeller":
        """Train on at most ``max_fit_rows`` of the ``pages``, plus ``layouts`` synthetic pages."""
        sample = bounded_sample(pages.select("page_id", "html"), max_fit_rows)
        train_pages = sample.filter(length("html") <= MAX_TRAINING_PAGE_LENGTH).select(
            "html"
        )
        return cls.fit_to(sorted(html for (html,) in train_pages.collect()), layouts)

    @classmethod
    def fit_to(cls, sample: Sequence[str], layouts: int) -> "BlockLabeller":
        """Train on the pages in ``sample``, plus ``layouts`` synthetic pages using their text."""
        real_pages = [Page(html.replace(MAIN_TEXT_MARK, "")) for html in sample]
        blocks = (block for page in real_pages for block in page.blocks)
        non_link_text = " ".join(block.text for block in blocks if not block.link_share)
        words = f"{non_link_text} {f'{FILLER} ' * 20}".split()
        examples = [
            (page, labels)
            for page in real_pages
            if (labels := label_blocks_by_markup(page)).any()
        ]
        examples += (generate_labelled_layout(words, SEED + i) for i in range(layouts))
        features = [vectorize_blocks([page]) for page, _ in examples]
        return cls(recurrent.fit(features, [labels for _, labels in examples], SEED))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` for each row.

        The text is the article's blocks in page order, separated by blank lines. It is
        empty if ``html`` is null or has no article.
        """
        text = map_text_slices(self.main_texts, "string", "html").alias("text")
        extracted = pages.select("page_id", "url", text)
        return extracted.withColumn("n_chars", length("text").cast("long"))

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """Extract the main text of each page in a slice."""
        pages = [Page(html) for html in htmls.to_pylist()]
        offsets = offsets_from_sizes([len(page.blocks) for page in pages])
        is_main = (
            recurrent.probabilities(self.weights, vectorize_blocks(pages), offsets)
            >= 0.5
        )
        main_blocks = map(
            compress, (page.blocks for page in pages), np.split(is_main, offsets[1:-1])
        )
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in main_blocks]
        )


def label_blocks_by_markup(page: Page) -> np.ndarray:
    """Return a mask of the blocks inside an ``article`` element and outside any boilerplate."""

    def is_main(block: Block) -> bool:
        allowed_flags = FLAGS["header"] if block.path & _HEADING_MASK else 0
        return (
            bool(block.path & FLAGS["article"])
            and not block.path & BOILERPLATE_MASK & ~allowed_flags
        )

    return np.fromiter(map(is_main, page.blocks), bool)


def generate_labelled_layout(
    words: Sequence[str], seed: int
) -> tuple[Page, np.ndarray]:
    """Generate a random page from ``words`` and return it with a mask of its main text blocks."""
    page = Page(Layout(words, seed).html())
    labels = np.array([MAIN_TEXT_MARK in block.text for block in page.blocks])
    page.blocks = [
        block._replace(text=block.text.replace(MAIN_TEXT_MARK, ""))
        for block in page.blocks
    ]
    return page, labels


def vectorize_blocks(pages: Sequence[Page]) -> np.ndarray:
    """Build a matrix of tag path, hashed word and structure features, with one row per block."""
    blocks = [block for page in pages for block in page.blocks]
    paths = np.array(
        [(block.path, block.box.landmark, block.box.own) for block in blocks], "<u8"
    )
    path_bits = np.unpackbits(
        paths.reshape(-1, 1).view(np.uint8), 1, len(FLAGS), "little"
    )

    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    buckets = words.owners() * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(
        np.int64
    )
    bag_of_words = np.bincount(buckets, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    word_counts = words.counts()[:, None].astype(np.float32)

    structure = np.array(
        [row for page in pages for row in _extract_structure_features(page)], np.float32
    )
    feature_groups = [
        path_bits.reshape(-1, 3 * len(FLAGS)),
        bag_of_words.astype(np.float32) / (word_counts + 4),
        np.minimum(np.log1p(word_counts) / 3, 2),
        structure.reshape(-1, _NUM_STRUCTURE_FEATURES),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _extract_structure_features(page: Page) -> list[tuple[float, ...]]:
    """Compute features for each block's DOM context and tree distance from the previous block."""
    containers = [_find_container(block.box) for block in page.blocks]
    container_chars = Counter()
    parent_chars = Counter()
    signature_chars = Counter()
    containers_by_signature = defaultdict(set)
    title_matches = [
        len(block.text) > 3 and page.title.startswith(block.text)
        for block in page.blocks
    ]
    headline_containers = set()
    for block, container, is_title in zip(
        page.blocks, containers, title_matches, strict=True
    ):
        non_link_chars = len(block.text) * (1 - block.link_share)
        container_chars[container] += non_link_chars
        parent_chars[container.parent] += non_link_chars
        signature_chars[block.box.signature] += non_link_chars
        containers_by_signature[container.signature].add(container)
        if block.path & (_HEADING_MASK if is_title else FLAGS["h1"]):
            headline_containers.add(container)
    total_chars = container_chars.total() + 1
    max_chars = max(container_chars.values(), default=0) + 1

    rows, prev_depth = [], 0
    for block, container, is_title in zip(
        page.blocks, containers, title_matches, strict=True
    ):
        ancestors = list(_iter_ancestors(container))
        rows.append(
            (
                block.link_share,
                block.text.endswith((".", "!", "?")),
                "©" in block.text,
                is_title,
                container_chars[container] / max_chars,
                container_chars[container.parent] / max_chars,
                max(
                    (container_chars.get(ancestor, 0) for ancestor in ancestors),
                    default=0,
                )
                / max_chars,
                parent_chars[container.parent] / total_chars,
                signature_chars[block.box.signature] / total_chars,
                min(log1p(len(containers_by_signature[container.signature]) - 1), 2),
                container in headline_containers,
                container.parent in headline_containers,
                not headline_containers.isdisjoint(ancestors),
                block.fork >= container.depth,
                min(prev_depth - block.fork, 4) / 2,
                min(block.box.depth - block.fork, 4) / 2 if rows else 0,
                not rows,
                block is page.blocks[-1],
            )
        )
        prev_depth = block.box.depth
    return rows


def _find_container(element: Element) -> Element:
    while element.own & _TEXT_STRUCTURE_MASK:
        element = element.parent.box
    return element


def _iter_ancestors(element: Element) -> Iterator[Element]:
    for _ in range(_MAX_ANCESTORS):
        if (element := element.parent) is None:
            return
        yield element
