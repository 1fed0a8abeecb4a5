"""Extract the main text of web pages by min-cut labelling of their blocks.

Pages are parsed once into a table of blocks. A classifier over block shapes is trained on all
blocks whose markup identifies them as content or boilerplate. Its log-odds, plus scores from each
block's own markup, become the source and sink capacities. Edges connect adjacent blocks, with
higher weights for those closer in the DOM tree, and connect siblings across intervening blocks.
Maximum flow then finds the optimal labelling for each page.

Whitespace means ASCII whitespace; one ``<br>`` becomes a space and two end a block. The article's
title is included in its text. Null or empty HTML, or a page without content, yields an empty
string. Each input row produces one output row. Only ``page_id``, ``url`` and ``html`` are read.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    log2,
    right,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.llm.batches import map_texts, lengths_to_offsets
from kerbside.llm.expressions import let
from kerbside.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, parse_blocks
from kerbside.llm.min_cut import label_by_min_cut
from kerbside.sources.scratch import materialize

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "link_chars": pa.int32(),
            "zone": pa.string(),
            "in_core": pa.bool_(),
            "parent": pa.int32(),
            "steps": pa.int32(),
        }
    )
)

# A block's shape combines its log2 length bucket and whether it ends in sentence punctuation.
_LENGTH_STEPS = 10
_PRIOR_BLOCKS = 50
_NOTICE_PATTERN = r"(?i)^(©|copyright\b|advertisement$|sponsored\b)|all rights reserved|\buses? cookies\b"
_MAX_NOTICE_CHARS = 300

# Scores and edge weights, expressed as log-odds that a block is content, scaled by 10.
_MAX_SHAPE_SCORE = 20
_BOILERPLATE_SCORE = -200
_ARTICLE_SCORE = 20
_OUTSIDE_ARTICLE_SCORE = -40
_CORE_SCORE = 35
_OUTSIDE_CORE_SCORE = -30
_TITLE_SCORE = 70
_HIGH_LINK_DENSITY_SCORE = -60
_NOTICE_SCORE = -60
_NEIGHBOUR_WEIGHT = 30
_SIBLING_WEIGHT = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text, n_blocks, n_content_blocks)``; blank lines separate blocks."""
    parsed = map_texts(
        col("html"), _parse_pages, from_arrow_type(_BLOCKS_TYPE).simpleString()
    )
    blocks_df = materialize(
        pages.select("page_id", "url", parsed.alias("blocks")), codec="zstd"
    ).frame
    # Spark can't pass nested lambdas to a Python UDF, so explode makes the graph a plain column.
    graph = explode(
        array(_build_block_graph(col("blocks"), _fit_shape_scores(blocks_df)))
    ).alias("graph")
    label_udf = arrow_udf(_label_pages, "array<boolean>").asNondeterministic()
    content = expr("filter(blocks.text, (text, at) -> labels[at]) AS content")
    return (
        blocks_df.select("*", graph)
        .withColumn("labels", label_udf("graph"))
        .select("*", content)
        .select(
            "page_id",
            "url",
            concat_ws("\n\n", "content").alias("text"),
            size("blocks").alias("n_blocks"),
            size("content").alias("n_content_blocks"),
        )
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array([parse_blocks(html) for html in pages.to_pylist()], _BLOCKS_TYPE)


def _shape_bucket(block: Column) -> Column:
    length_bucket = least(floor(log2(length(block["text"]))), lit(_LENGTH_STEPS - 1))
    is_sentence = right(block["text"], lit(2)).rlike("[.!?。][\"”')]?$")
    return (2 * length_bucket + is_sentence.cast("int")).cast("int")


def _fit_shape_scores(blocks_df: DataFrame) -> list[int]:
    """Fit a log-odds score per shape. Without marked blocks, favour long blocks and sentences."""
    block = col("block")
    marked_df = blocks_df.select(explode("blocks").alias("block")).where(
        block["zone"] != UNMARKED
    )
    count_rows = (
        marked_df.groupBy(_shape_bucket(block), block["zone"]).count().collect()
    )
    counts = Counter({(shape, zone): count for shape, zone, count in count_rows})

    def score_shape(shape: int) -> int:
        length_bucket, is_sentence = divmod(shape, 2)
        prior = 1 / (1 + math.exp(4 - 0.6 * length_bucket - is_sentence))
        content_count = counts[shape, ARTICLE] + _PRIOR_BLOCKS * prior
        boilerplate_count = counts[shape, FURNITURE] + _PRIOR_BLOCKS * (1 - prior)
        score = round(10 * math.log(content_count / boilerplate_count))
        return max(-_MAX_SHAPE_SCORE, min(score, _MAX_SHAPE_SCORE))

    return [score_shape(shape) for shape in range(2 * _LENGTH_STEPS)]


def _build_block_graph(blocks: Column, shape_scores: list[int]) -> Column:
    """Return ``[gain, parent, steps]`` per block: its content score and its DOM position."""

    def build_node(block: Column, has_article: Column) -> Column:
        zone = block["zone"]
        n_chars = length(block["text"])
        in_article = (zone == ARTICLE) & block["in_core"]
        is_notice = (
            ~in_article
            & (n_chars <= _MAX_NOTICE_CHARS)
            & block["text"].rlike(_NOTICE_PATTERN)
        )
        scoring_rules = [
            (zone == FURNITURE, _BOILERPLATE_SCORE),
            (zone == ARTICLE, _ARTICLE_SCORE),
            ((zone == UNMARKED) & has_article, _OUTSIDE_ARTICLE_SCORE),
            (block["in_core"], _CORE_SCORE),
            (~block["in_core"], _OUTSIDE_CORE_SCORE),
            (block["tag"] == "h1", _TITLE_SCORE),
            (2 * block["link_chars"] > n_chars, _HIGH_LINK_DENSITY_SCORE),
            (is_notice, _NOTICE_SCORE),
        ]
        gain = lit(shape_scores)[_shape_bucket(block)]
        gain += sum(
            when(condition, score).otherwise(0) for condition, score in scoring_rules
        )
        return array(gain, block["parent"], block["steps"])

    article_exists = exists(
        blocks, lambda block: (block["zone"] == ARTICLE) & block["in_core"]
    )
    return let(
        article_exists,
        lambda has_article: transform(blocks, lambda b: build_node(b, has_article)),
    )


def _iter_edges(
    gains: list[int], parents: list[int], distances: list[int]
) -> Iterator[tuple[int, int, int]]:
    # Boilerplate often appears next to content, so it must not influence its neighbours' labels.
    can_link = [gain > _BOILERPLATE_SCORE // 2 for gain in gains]
    last_child = {}
    for i, parent in enumerate(parents):
        if can_link[i]:
            if i and can_link[i - 1]:
                yield i - 1, i, _NEIGHBOUR_WEIGHT // max(distances[i], 2)
            if parent in last_child and can_link[last_child[parent]]:
                yield last_child[parent], i, _SIBLING_WEIGHT
        last_child[parent] = i


def _label_pages(graphs: pa.Array) -> pa.Array:
    # Convert through NumPy to avoid allocating an Arrow scalar for each value.
    nodes = graphs.flatten().flatten().to_numpy().reshape(-1, 3)
    labels = []
    for start, end in pairwise(lengths_to_offsets(graphs.value_lengths())):
        gains, parents, distances = nodes[start:end].T.tolist()
        labels.append(label_by_min_cut(gains, _iter_edges(gains, parents, distances)))
    return pa.array(labels, pa.list_(pa.bool_()))
