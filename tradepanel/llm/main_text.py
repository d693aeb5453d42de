"""Extract the main text of web pages by removing per-host boilerplate.

The token streams of a host's distinct pages are concatenated into a suffix array to find token runs
shared by several pages. Runs that occur on enough pages form the host's template. Matching text is
removed, along with anything the markup identifies as non-article content.

Large hosts are split into shards. A run that occurs on a given fraction of a host's pages occurs on
at least that fraction of some shard, so per-shard suffix arrays generate candidate runs and a
second pass counts them across the host.

Rotating adverts and section-specific boilerplate fall below that threshold, so whole blocks and
long runs are also removed if they appear around a few distinct articles on the same host.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.frames import (
    add_columns,
    map_slices,
    pack_columns,
    checkpoint_and_clean_shuffle,
    unpack_columns,
)
from tradepanel.llm.hashing import build_coverage_mask, find_run_starts, hash_windows
from tradepanel.llm.html_blocks import Block, extract_blocks
from tradepanel.llm.recurring import Passages, find_passages_around_articles
from tradepanel.llm.suffix_array import find_cross_page_repeats
from tradepanel.llm.urls import extract_host
from tradepanel.llm.words import Words
from tradepanel.operators.joins import materialize_lookup, with_join_hint


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for boilerplate detection. A token is a word or the start of a block.

    A run of `min_tokens` tokens is removed outside the article if it occurs on at least `min_pages`
    distinct pages and `min_share` of the host's pages. Articles quote and copy each other, so runs
    inside an article must meet `inner_pages` and `inner_share`. Hosts are split into shards of
    about `shard_pages` pages or `shard_bytes` of HTML; sharding does not affect the result.

    Regardless of page share, a whole block or a run of `long_tokens` tokens is removed outside the
    article if it appears around at least `min_articles` distinct articles on the host. Duplicate
    articles count once.
    """

    min_tokens: int = 6
    min_pages: int = 2
    min_share: float = 0.1
    inner_pages: int = 5
    inner_share: float = 0.75
    shard_pages: int = 500
    shard_bytes: int = 8 * 2**20
    long_tokens: int = 12
    min_articles: int = 3


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    settings: TemplateSettings = TemplateSettings(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add each page's main `text` and its host boilerplate word count, `n_template_words`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. `templates` are learned from `pages` unless provided. Null or empty HTML yields
    empty text, and long pages are not truncated. Pages without a host have no template. Duplicate
    pages count once, but each gets its text. If articles on a page tie in length, the first is
    used. Empty input returns an empty result, and other columns are preserved.
    Recurring passages around articles are always counted from `pages`.
    """
    if templates is None:
        templates = detect_host_templates(pages, url, html, settings)
    rows = pack_columns(pages, host=extract_host(F.col(url)), page=F.xxhash64(html))
    rows = rows.join(materialize_lookup(templates), "host", "left")
    recurring = _find_recurring_passages(
        rows.withColumn("html", F.col("row")[html]), settings
    )
    extracted = add_columns(
        rows.join(with_join_hint(recurring), ["host", "page"], "left"),
        [
            F.col("row")[html],
            F.col("outer_runs"),
            F.col("inner_runs"),
            F.col("passages"),
        ],
        lambda *columns: _extract_slice(*columns, settings),
        "text string, n_template_words long",
    )
    return unpack_columns(extracted, "text", "n_template_words")


def detect_host_templates(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return, per `host`, the run hashes to remove outside articles and those to remove anywhere.

    The number of runs per host is at most its mean tokens per page divided by `min_share`.
    """
    host_pages = pages.select(extract_host(F.col(url)), html).toDF("host", "html")
    host_pages = host_pages.filter("host != '' AND html IS NOT NULL")
    sizes = host_pages.selectExpr(
        "host", "xxhash64(html)", "octet_length(html) AS bytes"
    ).distinct()
    size_ratio = F.greatest(
        F.sum("bytes") / settings.shard_bytes, F.count("*") / settings.shard_pages
    )
    n_shards = F.ceil(size_ratio).cast("int").alias("shards")
    large_hosts = materialize_lookup(
        sizes.groupBy("host").agg(n_shards).filter("shards > 1")
    )
    shards = (
        map_slices(
            host_pages, _build_distinct_token_streams, "host string, stream string"
        )
        .join(large_hosts, "host", "left")
        .fillna(1, "shards")
        .withColumn("shard", F.pmod(F.hash("stream"), "shards"))
        .repartition("host", "shard")
        .distinct()
        .groupBy("host", "shard")
    )
    candidates = (
        shards.applyInArrow(
            lambda shard: _find_candidate_runs(shard, settings),
            "host string, shards int, run long",
        )
        .distinct()
        .select(
            "host",
            F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
            "run",
        )
    )
    page_counts = (
        shards.cogroup(candidates.groupBy("host", "shard"))
        .applyInArrow(
            lambda shard, runs: _count_pages_per_run(shard, runs, settings.min_tokens),
            "host string, run long, pages long",
        )
        .groupBy("host", "run")
        .agg(F.sum("pages").alias("pages"))
        .filter(F.col("pages") >= min(settings.min_pages, settings.inner_pages))
        .withColumn(
            "share", F.col("pages") / F.max("pages").over(Window.partitionBy("host"))
        )
    )

    def collect_frequent_runs(min_pages: int, min_share: float) -> Column:
        is_frequent = (F.col("pages") >= min_pages) & (F.col("share") >= min_share)
        return F.sort_array(F.collect_list(F.when(is_frequent, F.col("run"))))

    return checkpoint_and_clean_shuffle(
        page_counts.groupBy("host").agg(
            collect_frequent_runs(settings.min_pages, settings.min_share).alias(
                "outer_runs"
            ),
            collect_frequent_runs(settings.inner_pages, settings.inner_share).alias(
                "inner_runs"
            ),
        )
    )


def _find_recurring_passages(df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `passages` to remove per `host` and `page`, in addition to the host template."""
    host_pages = df.filter("host != '' AND html IS NOT NULL")
    candidates = map_slices(
        host_pages.select("host", "page", "html", "outer_runs"),
        lambda host, page, *columns: [
            host,
            page,
            *_find_candidate_passages(*columns, settings),
        ],
        "host string, page long, stream long, article long, passages array<long>",
    )

    def locate_articles(repeated_passages: DataFrame) -> DataFrame:
        unmarked_pages = host_pages.join(repeated_passages, ["host", "page"])
        return map_slices(
            unmarked_pages.select("host", "html", "outer_runs", "passages", "n_pages"),
            lambda host, *columns: [
                host,
                *_locate_articles_in_slice(*columns, settings),
            ],
            "host string, article long, passages array<long>",
        )

    return find_passages_around_articles(
        candidates, locate_articles, settings.min_articles
    )


def _build_token_stream(blocks: list[Block]) -> str:
    return " ".join(f"{block.label} {' '.join(block.words)}" for block in blocks)


def _build_distinct_token_streams(hosts: pa.Array, pages: pa.Array) -> list:
    distinct = dict.fromkeys(zip(hosts.to_pylist(), pages.to_pylist()))
    return [
        [host for host, _ in distinct],
        [_build_token_stream(extract_blocks(page)) for _, page in distinct],
    ]


def _find_candidate_runs(shard: pa.Table, settings: TemplateSettings) -> pa.Table:
    """Return the runs that meet the page share threshold within one shard.

    If a single page meets the threshold, return a null run as a wildcard for all of the host's
    runs. Listing them would shuffle the full text to every other shard.
    """
    # Compare shares as the host-wide filter does; in floating point, ceil(0.07 * 100) is 8 pages.
    shares = np.arange(1, len(shard) + 1) / len(shard)
    min_pages = 1 + np.searchsorted(
        shares, min(settings.min_share, settings.inner_share)
    )
    if shard["shards"][0].as_py() == 1:
        min_pages = max(min_pages, min(settings.min_pages, settings.inner_pages))
    runs = pa.nulls(1, pa.int64())
    if min_pages > 1:
        words = Words.of(shard["stream"].combine_chunks())
        tokens = words.hashes()
        starts = find_cross_page_repeats(
            tokens, words.counts(), settings.min_tokens, min_pages
        )
        runs = pa.array(
            hash_windows(tokens, settings.min_tokens)[starts].view(np.int64)
        )
    host_columns = shard.select(["host", "shards"]).take(np.zeros(len(runs), np.int64))
    return host_columns.append_column("run", runs)


def _count_pages_per_run(
    shard: pa.Table, candidates: pa.Table, run_length: int
) -> pa.Table:
    """Count the shard's pages containing each candidate run. A null run holds the page total."""
    runs = candidates["run"].combine_chunks()
    words = Words.of(shard["stream"].combine_chunks())
    page_idx, offset = words.windows(run_length)
    window_hashes = hash_windows(words.hashes(), run_length)[
        words.first[page_idx] + offset
    ].view(np.int64)
    if runs.null_count:
        runs = pc.unique(window_hashes)
    run_idx = pc.index_in(window_hashes, runs).fill_null(-1).to_numpy()
    matches = np.unique((page_idx * (len(runs) + 1) + run_idx)[run_idx >= 0]) % (
        len(runs) + 1
    )
    page_counts = np.append(
        np.bincount(matches, minlength=len(runs)), len(shard) if len(candidates) else 0
    )
    nonzero_idx = np.flatnonzero(page_counts)
    host = shard["host"].take(np.zeros(len(nonzero_idx), np.int64))
    run = runs.take(pa.array(nonzero_idx, mask=nonzero_idx == len(runs)))
    return pa.table({"host": host, "run": run, "pages": page_counts[nonzero_idx]})


@dataclass(frozen=True)
class _ParsedPage:
    """A page's blocks, block sizes, token and run hashes, and template token mask."""

    blocks: list[Block]
    sizes: np.ndarray
    tokens: np.ndarray
    runs: np.ndarray
    in_template: np.ndarray

    def in_blocks(self, block_indices: list[int]) -> np.ndarray:
        block_mask = np.zeros(len(self.blocks), bool)
        block_mask[block_indices] = True
        return np.repeat(block_mask, self.sizes)


def _parse_pages(
    pages: pa.Array, outer_runs: pa.Array, run_length: int
) -> Iterator[_ParsedPage]:
    page_blocks = [extract_blocks(page or "") for page in pages.to_pylist()]
    words = Words.of(pa.array(map(_build_token_stream, page_blocks), pa.string()))
    tokens = words.hashes()
    runs = hash_windows(tokens, run_length).view(np.int64)
    for blocks, template, start, n_tokens in zip(
        page_blocks, outer_runs, words.first, words.counts()
    ):
        sizes = np.array([1 + len(block.words) for block in blocks], np.int64)
        page_runs = runs[start : start + max(n_tokens - run_length + 1, 0)]
        in_template = _build_template_mask(
            page_runs, template.values, run_length, n_tokens
        )
        yield _ParsedPage(
            blocks, sizes, tokens[start : start + n_tokens], page_runs, in_template
        )


def _find_candidate_passages(
    pages: pa.Array, outer_runs: pa.Array, settings: TemplateSettings
) -> list:
    """Return each page's hash, its article hash if marked up, and passages outside that article."""
    stream_hashes = []
    article_hashes = []
    candidates = []
    for page in _parse_pages(pages, outer_runs, settings.min_tokens):
        outer_filtered = _remove_template_words(
            page.blocks, page.in_template, settings.min_tokens
        )
        body, is_marked = _find_body_blocks(page.blocks, outer_filtered)
        passages = Passages.of(page.tokens, page.sizes, settings.long_tokens)
        in_article = passages.touching(page.in_blocks(body if is_marked else []))
        stream_hashes.append(passages.hashes.sum())
        article_hashes.append(passages.hashes[body].sum() if is_marked else None)
        candidates.append(
            passages.hashes[passages.touching(~page.in_template) & ~in_article]
        )
    return [stream_hashes, article_hashes, candidates]


def _locate_articles_in_slice(
    pages: pa.Array,
    outer_runs: pa.Array,
    repeated_passages: pa.Array,
    page_counts: pa.Array,
    settings: TemplateSettings,
) -> list:
    """Return the article hash and surrounding repeated passages of pages without article markup."""
    article_hashes, surrounding_passages = [], []
    for page, hashes, counts in zip(
        _parse_pages(pages, outer_runs, settings.min_tokens),
        repeated_passages,
        page_counts,
    ):
        passages = Passages.of(page.tokens, page.sizes, settings.long_tokens)
        match_idx = pc.index_in(passages.hashes, hashes.values)
        n_pages = counts.values.take(match_idx).fill_null(0).to_numpy()
        # The article may itself be duplicated, so boilerplate must occur on more pages than it.
        body = _find_uncovered_body(page, page.in_template, settings.min_tokens)
        content_indices = [
            i for i in body if n_pages[i] or not _is_template(page, passages, i)
        ]
        is_repeated = n_pages > min(n_pages[content_indices], default=0)
        covered = passages.coverage(is_repeated) | page.in_template
        body = _find_uncovered_body(page, covered, settings.min_tokens)
        in_article = _mask_body_and_duplicate_spans(
            page, body, covered, settings.long_tokens
        )
        article_hashes.append(passages.hashes[body].sum())
        surrounding_passages.append(
            passages.hashes[is_repeated & ~passages.touching(in_article)]
        )
    return [article_hashes, surrounding_passages]


def _is_template(page: _ParsedPage, passages: Passages, index: int) -> bool:
    return page.in_template[passages.starts[index] : passages.ends[index]].all()


def _find_uncovered_body(
    page: _ParsedPage, covered: np.ndarray, run_length: int
) -> list[int]:
    return _find_body_blocks(
        page.blocks, _remove_template_words(page.blocks, covered, run_length)
    )[0]


def _mask_body_and_duplicate_spans(
    page: _ParsedPage, body: list[int], covered: np.ndarray, lead_tokens: int
) -> np.ndarray:
    """Return a token mask of the body and any repeated spans that make the page a near-duplicate.

    A span qualifies if it is over twice as long as the page's unique text, unless the page has a
    unique title followed by `lead_tokens` unique tokens.
    """
    in_body = page.in_blocks(body)
    is_unique = in_body & ~covered
    for title_idx in [i for i in body if page.blocks[i].is_title][:1]:
        start = page.sizes[:title_idx].sum()
        size = page.sizes[title_idx] + lead_tokens
        if is_unique[start : start + size].sum() == size:
            return in_body
    is_repeated = covered & ~page.in_template
    span_lengths = np.diff(find_run_starts(is_repeated), append=len(is_repeated))
    return in_body | (
        is_repeated & np.repeat(span_lengths > 2 * is_unique.sum(), span_lengths)
    )


def _extract_slice(
    pages: pa.Array,
    outer_runs: pa.Array,
    inner_runs: pa.Array,
    recurring: pa.Array,
    settings: TemplateSettings,
) -> list:
    texts = []
    n_template_words = []
    run_length = settings.min_tokens
    for page, template, hashes in zip(
        _parse_pages(pages, outer_runs, run_length), inner_runs, recurring
    ):
        blocks, n_tokens = page.blocks, len(page.tokens)
        outer_filtered = _remove_template_words(blocks, page.in_template, run_length)
        if hashes.is_valid:
            passages = Passages.of(page.tokens, page.sizes, settings.long_tokens)
            covered = passages.coverage(
                np.isin(passages.hashes, hashes.values.to_numpy())
            )
            passage_filtered = _remove_template_words(
                blocks, covered | page.in_template, run_length
            )
            # Keep the article even if other pages repeat it in full as a teaser.
            if _find_body_blocks(blocks, passage_filtered)[0]:
                outer_filtered = passage_filtered
        inner_mask = _build_template_mask(
            page.runs, template.values, run_length, n_tokens
        )
        inner_filtered = _remove_template_words(blocks, inner_mask, run_length)
        texts.append(
            "\n\n".join(
                map(
                    " ".join,
                    _extract_article_words(blocks, outer_filtered, inner_filtered),
                )
            )
        )
        n_template_words.append(n_tokens - len(blocks) - sum(map(len, outer_filtered)))
    return [texts, n_template_words]


def _build_template_mask(
    runs: np.ndarray, template: pa.Array | None, run_length: int, n_tokens: int
) -> np.ndarray:
    if not template:
        return np.zeros(n_tokens, bool)
    template_runs = template.to_numpy()
    starts = np.flatnonzero(
        template_runs.take(np.searchsorted(template_runs, runs), mode="clip") == runs
    )
    return build_coverage_mask(starts, starts + run_length, n_tokens)


def _remove_template_words(
    blocks: list[Block], covered: np.ndarray, run_length: int
) -> list[list[str]]:
    """Return each block's words without long covered runs, or no words if most are covered.

    Covered runs shorter than `run_length` are kept, as they are just the edge of a repeated span
    that overlaps the block.
    """
    filtered_words = []
    end = 0
    mask_bytes = covered.tobytes()
    for block in blocks:
        end += 1 + len(block.words)
        word_mask = mask_bytes[end - len(block.words) : end]
        if 2 * word_mask.count(1) > len(word_mask):
            filtered_words.append([])
        elif b"\1" * run_length in word_mask:
            spans = [
                (is_covered, len(list(run))) for is_covered, run in groupby(word_mask)
            ]
            keep = [
                not is_covered or size < run_length
                for is_covered, size in spans
                for _ in range(size)
            ]
            filtered_words.append(list(compress(block.words, keep)))
        else:
            filtered_words.append(block.words)
    return filtered_words


def _find_body_blocks(
    blocks: list[Block], outer_filtered: list[list[str]]
) -> tuple[list[int], bool]:
    """Return the article's block indices and whether they were identified from the markup."""
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if not block.furniture and (block.is_title or block.n_linked < len(block.words))
    ]
    unique_indices = [
        i
        for i in prose_indices
        if outer_filtered[i] and 2 * blocks[i].n_linked < len(blocks[i].words)
    ]
    if container := _find_main_container(blocks, prose_indices, unique_indices):
        return [i for i in prose_indices if blocks[i].container == container], True
    unique_indices = _find_blocks_around_title(blocks, unique_indices)
    return [
        i
        for i in prose_indices
        if unique_indices and unique_indices[0] <= i <= unique_indices[-1]
    ], False


def _extract_article_words(
    blocks: list[Block],
    outer_filtered: list[list[str]],
    inner_filtered: list[list[str]],
) -> list:
    """Return the words of each article block, given the blocks as filtered by each template."""
    body, _ = _find_body_blocks(blocks, outer_filtered)
    if body and not any(blocks[i].is_title for i in body):
        title_indices = [
            i for i in range(body[0]) if blocks[i].is_title and inner_filtered[i]
        ]
        body = [i for i in title_indices if not blocks[i].furniture][-1:] + body
    # If a host's pages are near-duplicates, the repeated text is the article, including its title.
    filtered = [inner_filtered[i] for i in body if inner_filtered[i]]
    original = [blocks[i].words for i in body]
    is_title_repeated = any(blocks[i].is_title and not inner_filtered[i] for i in body)
    is_duplicate = not filtered or (
        is_title_repeated and 2 * sum(map(len, filtered)) < sum(map(len, original))
    )
    return original if is_duplicate else filtered


def _find_main_container(
    blocks: list[Block], prose_indices: list[int], unique_indices: list[int]
) -> int:
    """Return the eligible container with the most words, or 0 if there is none.

    A container is eligible if it has a title or at least a quarter of the unique text's word count.
    """
    n_words = Counter()
    for i in prose_indices:
        n_words[blocks[i].container] += len(blocks[i].words)
    title_containers = {
        blocks[i].container for i in prose_indices if blocks[i].is_title
    }
    min_words = sum(len(blocks[i].words) for i in unique_indices) / 4
    eligible = [
        c for c in n_words if c and (c in title_containers or n_words[c] >= min_words)
    ]
    return max(eligible, key=n_words.get, default=0)


def _find_blocks_around_title(
    blocks: list[Block], unique_indices: list[int]
) -> list[int]:
    """Filter unique blocks to the smallest element containing the title and most of their words.

    This excludes comments and teasers, which are also unique text but fall outside that element.
    """
    title_idx = next((i for i in unique_indices if blocks[i].is_title), None)
    other_indices = [i for i in unique_indices if i != title_idx]
    if title_idx is None or not other_indices:
        return unique_indices
    depths = np.array([block.shared_depth for block in blocks])
    preceding_depths = np.minimum.accumulate(depths[title_idx:0:-1])[::-1]
    ancestor_depths = np.concatenate(
        [
            preceding_depths,
            [depths.max()],
            np.minimum.accumulate(depths[title_idx + 1 :]),
        ]
    )
    n_words = [len(blocks[i].words) for i in other_indices]
    min_depth = np.quantile(
        ancestor_depths[other_indices], 0.5, weights=n_words, method="inverted_cdf"
    )
    return [i for i in unique_indices if ancestor_depths[i] >= min_depth]
