"""Extract the main text of web pages by diffing each page against its nearest neighbours in URL order.

Pages on the same host that are close in path order share a template. Their lines are aligned by longest common
subsequence, and the shared lines are removed. Diffing alone misses boilerplate that varies between pages, such as
rotating adverts and comments, does not work for a host with a single page, and would remove a paragraph quoted by two
articles. The HTML markup is therefore also used to classify lines where possible.

Pages are paired using line hashes only, and `scan_groups` distributes hosts of any size across tasks.
"""

import zlib
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.llm import arrays
from tardiline.llm.corpus import broadcast_if_small, select_and_rebalance, text_or_empty
from tardiline.llm.html_lines import Element, Line, page_lines
from tardiline.operators.joins import join_null_safe
from tardiline.operators.ordered import (
    estimate_group_sizes,
    next_row,
    previous_row,
    scan_groups,
)
from tardiline.operators.scratch import materialize

_MIN_PAGES_PER_BLOCK = 256
_NON_ARTICLE_TAGS = frozenset("aside dialog footer header menu nav".split())
_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` extracted from `html`, `n_chars` and `n_shared_lines` for each row.

    Blocks are joined with a single newline. A null or empty page produces an empty string. A page with no host, or
    with no other distinct page on its host, is processed using its markup only. Pages on a host with identical lines
    are deduplicated before diffing, so copies don't remove each other's text, and ties on path are broken by content.
    Other columns are ignored, long pages are not truncated, and empty input returns no rows.
    """
    keyed_pages = select_and_rebalance(
        pages,
        "page_id",
        "url",
        text_or_empty("html"),
        F.xxhash64("url", "html").alias("version"),
    )
    hashed_pages = materialize(_hash_page_lines(keyed_pages), "outlines")
    distinct_pages = hashed_pages.groupBy("host", "content").agg(
        F.min("path").alias("path"), F.first("lines").alias("lines")
    )
    neighbours = {
        "before": previous_row("path", "lines"),
        "after": next_row("path", "lines"),
    }
    distinct_pages = materialize(distinct_pages, "distinct-pages")
    host_sizes = estimate_group_sizes(distinct_pages, ["host"], _MIN_PAGES_PER_BLOCK)
    with_neighbours = scan_groups(
        distinct_pages, ["host"], ["path", "content"], neighbours, host_sizes
    )
    shared_lines = with_neighbours.mapInArrow(
        _diff_pages, "host string, content bigint, shared array<int>"
    )
    shared_by_page = hashed_pages.join(
        shared_lines.filter(F.size("shared") > 0), ["host", "content"]
    )
    shared_by_page = materialize(
        shared_by_page.select("page_id", "version", "shared").distinct(), "shared-lines"
    )

    annotated_pages = join_null_safe(
        keyed_pages, broadcast_if_small(shared_by_page), ["page_id", "version"]
    )
    schema = annotated_pages.select(
        "page_id", "url", F.col("html").alias("text"), F.lit(0).alias("n_shared_lines")
    ).schema
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return annotated_pages.mapInArrow(_extract_text_batches, schema).select(
        "page_id", "url", "text", n_chars, "n_shared_lines"
    )


def main_lines(lines: Sequence[Line], shared: Collection[int]) -> list[str]:
    """Return the main text lines, removing those at the `shared` indices and refining the result using the markup."""
    non_nav_lines = {
        i: line for i, line in enumerate(lines) if not _is_navigation(line)
    }
    container = _find_article_container(
        [line for i, line in non_nav_lines.items() if i not in shared],
        is_differenced=bool(shared),
    )
    content = {
        i: line
        for i, line in non_nav_lines.items()
        if line.block.furniture in (None, container)
    }
    unique_indices = [i for i in content if i not in shared] or list(content)
    article_indices = _declared_article_lines(content) or _headline_container_lines(
        content, unique_indices
    )
    content, unique_indices = {i: content[i] for i in article_indices}, sorted(
        set(unique_indices) & set(article_indices)
    ) or article_indices
    unique_locations = {_place(content[i]) for i in unique_indices}

    def is_quoted_text(index: int, line: Line) -> bool:
        if line.block.in_article:
            return line.is_plain_prose or _place(line) in unique_locations
        return (
            unique_indices[0] <= index <= unique_indices[-1]
            and _place(line) in unique_locations
        )

    return [
        line.text
        for i, line in content.items()
        if i not in shared or is_quoted_text(i, line)
    ]


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence with `right`."""
    common = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common]
    return [
        indices[i]
        for i in _align(
            [left[i] for i in indices], [item for item in right if item in common]
        )
    ]


def _align(left: list[int], right: list[int]) -> list[int]:
    """Align in linear memory with Hirschberg's algorithm. Common prefixes and suffixes, the usual case, skip the DP."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left_rest = left[prefix_len : len(left) - suffix_len]
    right_rest = right[prefix_len : len(right) - suffix_len]
    if len(left_rest) < 2 or not right_rest:
        matches = [i for i, item in enumerate(left_rest) if item in right_rest]
    else:
        mid = len(left_rest) // 2
        split = int(
            np.argmax(
                _lengths(left_rest[:mid], right_rest)
                + _lengths(left_rest[mid:][::-1], right_rest[::-1])[::-1]
            )
        )
        matches = _align(left_rest[:mid], right_rest[:split]) + [
            mid + i for i in _align(left_rest[mid:], right_rest[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in matches),
        *range(len(left) - suffix_len, len(left)),
    ]


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    right_items = np.array(right)
    for item in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_items == item))
        )
    return row


def _find_article_container(
    unique_lines: Sequence[Line], is_differenced: bool
) -> Element | None:
    """Return the element, if any, that is classed as boilerplate (by name or as a form) but contains the article.

    It must contain more of the page's unique text than lies outside all boilerplate. It must also have the headline,
    the page's only article markup, or text that differs from neighbouring pages when nothing outside it does.
    """
    text_lengths = Counter({None: 0})
    for line in unique_lines:
        text_lengths[line.block.furniture] += len(line.text) * (line.block.tag != "h1")
    with_headline = {
        line.block.furniture for line in unique_lines if line.block.tag == "h1"
    }
    with_article = {
        line.block.furniture for line in unique_lines if line.block.in_article
    }

    def has_article_signal(element: Element) -> bool:
        if element in with_headline:
            return element in with_article or None not in with_article
        is_only_article = element in with_article and None not in with_article
        return (
            is_only_article
            and not with_headline
            or not text_lengths[None]
            and (is_only_article or is_differenced)
        )

    candidates = [
        element
        for element in text_lengths
        if element
        and element.tag not in _NON_ARTICLE_TAGS
        and has_article_signal(element)
    ]
    containers = [
        element for element in candidates if text_lengths[element] > text_lengths[None]
    ]
    return max(
        containers,
        key=lambda element: (element in with_headline, text_lengths[element]),
        default=None,
    )


def _declared_article_lines(content: Mapping[int, Line]) -> list[int]:
    """Return the indices of lines in article markup, if any, including the headline even if it is outside."""
    article = [i for i, line in content.items() if line.block.in_article]
    headlines = [i for i, line in content.items() if line.block.tag == "h1"]
    return (
        article
        if not article or set(headlines) & set(article)
        else sorted(article + headlines)
    )


def _headline_container_lines(
    content: Mapping[int, Line], unique_indices: Sequence[int]
) -> list[int]:
    """Return the line indices of the smallest element containing the headline and most of the other unique text."""
    headline_index = next(
        (i for i in unique_indices if content[i].block.tag == "h1"), None
    )
    if headline_index is None:
        return list(content)
    # For each element, the number of levels from the headline up to their lowest common ancestor.
    levels = {}
    element = content[headline_index].block
    while element:
        levels[element], element = len(levels), element.parent
    for line in content.values():
        ancestors = [line.block]
        while ancestors[-1] not in levels:
            ancestors.append(ancestors[-1].parent)
        levels.update(dict.fromkeys(ancestors, levels[ancestors[-1]]))
    text_lengths = [
        len(content[i].text) * (i != headline_index) for i in unique_indices
    ]
    cumulative_lengths = np.bincount(
        [levels[content[i].block] for i in unique_indices], text_lengths
    ).cumsum()
    max_level = np.searchsorted(cumulative_lengths, cumulative_lengths[-1] / 2, "right")
    return [i for i, line in content.items() if levels[line.block] <= max_level]


def _place(line: Line) -> tuple:
    return line.block.parent, line.block.tag, line.block.names


def _is_navigation(line: Line) -> bool:
    is_article_prose = (
        line.block.in_article and line.is_plain_prose and line.block.tag != "li"
    )
    return line.is_mostly_links and not is_article_prose and line.block.tag != "h1"


def _hash_page_lines(pages: DataFrame) -> DataFrame:
    """Compute `host`, `path`, line hashes (`lines`) and a page hash (`content`) for pages with a host and text."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "html"):
            parsed_pages = map(page_lines, batch["html"].to_pylist())
            hashes = [
                [zlib.crc32(line.text.encode()) for line in lines]
                for lines in parsed_pages
            ]
            lines = pa.array(hashes, pa.list_(pa.uint32())).view(pa.list_(pa.int32()))
            yield batch.drop_columns("html").append_column("lines", lines)

    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    with_url_parts = pages.select(
        "page_id", "version", F.lower(host).alias("host"), path.alias("path"), "html"
    )
    schema = (
        with_url_parts.drop("html")
        .withColumn("lines", F.lit(None).cast("array<int>"))
        .schema
    )
    hashed_pages = with_url_parts.filter("host != ''").mapInArrow(hash_lines, schema)
    return hashed_pages.filter(F.size("lines") > 0).withColumn(
        "content", F.xxhash64("lines")
    )


def _diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "lines", 1 << 18):
        shared = pa.array(map(_shared_lines, batch.to_pylist()), pa.list_(pa.int32()))
        yield batch.select(["host", "content"]).append_column("shared", shared)


def _shared_lines(page: dict) -> list[int]:
    """Return the indices of lines shared with the neighbour with the deepest common directory, or with both if tied."""
    neighbours = [page[side] for side in ("before", "after") if page[side]]
    common_depths = [
        commonprefix([page["path"], neighbour["path"]]).count("/")
        for neighbour in neighbours
    ]
    nearest = [
        neighbour
        for neighbour, depth in zip(neighbours, common_depths)
        if depth == max(common_depths)
    ]
    alignments = [
        set(longest_common_subsequence(page["lines"], neighbour["lines"]))
        for neighbour in nearest
    ]
    return sorted(set.intersection(*alignments)) if alignments else []


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "html"):
        shared = [set(indices or ()) for indices in batch["shared"].to_pylist()]
        extracted_lines = map(
            main_lines, map(page_lines, batch["html"].to_pylist()), shared
        )
        result_columns = {
            "text": pa.array(map("\n".join, extracted_lines)),
            "n_shared_lines": pa.array(map(len, shared), pa.int32()),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **result_columns}
        )
