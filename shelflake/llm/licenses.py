"""License notice detection with an exact set-similarity join, using only Spark SQL functions.

A text block matches a template if it contains at least a given fraction of the template's distinct words. Words are
ordered by block frequency across the corpus, rarest first. Two sets can then reach the required overlap only if their
prefixes share a word, so prefix words are the join key. Length and positional filters prune candidates before the
overlap is computed, with no false negatives. See Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008).
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.joins import with_measured_join_hint
from shelflake.llm.corpus import bind_once, texts
from shelflake.session import materialize_to_scratch

# Digits, lowercase letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_TYPE = """array<struct<word: int, template_position: int, template_words: array<int>, needed: int,
    label: string, required: array<int>, excluded: array<int>>>"""


class Template(NamedTuple):
    """The standard wording of a license notice.

    Notices for different licenses may differ by a single word, so a matching block gets the label only if it
    contains all the ``required`` words and none of the ``excluded`` ones.
    """

    label: str
    text: str
    required: str = ""
    excluded: str = ""


# Phrases matched as exact word sequences, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening sentences of common licenses.
TEMPLATES = (
    Template(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"
    ),
    Template("mit", "Released under the MIT License", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "permission granted",
    ),
    Template("bsd", "Distributed under the BSD License", "bsd license"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "redistribution",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "permission fee",
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    Template(
        "epl", "made available under the terms of the Eclipse Public License", "eclipse"
    ),
    Template(
        "gpl",
        "licensed under the GNU General Public License",
        "gnu general",
        "lesser affero",
    ),
    Template(
        "lgpl", "under the terms of the GNU Lesser General Public License", "gnu lesser"
    ),
    Template(
        "agpl", "under the terms of the GNU Affero General Public License", "affero"
    ),
    Template(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        "gnu documentation",
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        "creative commons attribution",
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA", "cc by sa"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike License", "sharealike"
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC", "cc by nc"),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        "noncommercial",
    ),
    Template("cc-by-nd", "Licensed under CC BY-ND", "cc by nd"),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives License",
        "noderivatives",
    ),
    Template("cc0", "CC0 Universal Public Domain Dedication", "cc0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Template(
        "reserved",
        "No part of this publication may be reproduced without the prior written permission",
        "reproduced permission",
    ),
)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER_CASE))


def _lower_case(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but would also change non-ASCII letters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _find_phrase_matches(words: Column, phrase: Sequence[str], label: str) -> Column:
    """Return an array with a (start, label) struct for each occurrence of the phrase."""
    candidates = F.when(
        F.array_contains(words, phrase[0]) & (F.size(words) >= len(phrase)),
        F.sequence(F.lit(0), F.size(words) - len(phrase)),
    ).otherwise(F.array().cast("array<int>"))
    starts = F.filter(
        candidates,
        lambda pos: reduce(
            and_, (words[pos + i] == word for i, word in enumerate(phrase))
        ),
    )
    return F.transform(
        starts,
        lambda pos: F.struct(
            pos.cast("long").alias("start"), F.lit(label).alias("label")
        ),
    )


def _extract_match_features(
    docs: DataFrame,
    phrases: Mapping[str, str],
    vocabulary: Sequence[str],
    separator: str,
) -> DataFrame:
    """Extract each document's phrase matches and per-block template words. Other words cannot affect the overlap."""

    def build_features(blocks: Column, words: Column) -> Column:
        matches = F.array(
            *(
                _find_phrase_matches(words, _split_words(phrase), label)
                for phrase, label in phrases.items()
            )
        )
        word_sets = F.transform(
            blocks,
            lambda block: F.array_distinct(
                F.filter(block, lambda word: word.isin(vocabulary))
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.flatten(
                matches.cast("array<array<struct<start: long, label: string>>>")
            ).alias("places"),
            word_sets.alias("blocks"),
        )

    parts = F.split(_lower_case(F.col("text")), separator)
    tokenized = F.transform(
        parts, lambda part: F.regexp_extract_all(part, F.lit(_WORD), 0)
    )
    features = bind_once(
        tokenized,
        lambda blocks: bind_once(
            F.flatten(blocks), lambda words: build_features(blocks, words)
        ),
    )
    return (
        texts(docs)
        .select("doc_id", F.inline(F.array(features)))
        .withColumn("row", F.monotonically_increasing_id())
    )


def _sort_words_by_frequency(
    features: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort template words by descending block frequency in the corpus. Collects one count per word to the driver."""
    counts = dict(
        features.select(F.explode(F.flatten("blocks")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    ranked_words: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Build an index with one row per prefix word of each template. Word IDs start at 1 for the most frequent word."""
    word_ids = {word: word_id for word_id, word in enumerate(ranked_words, 1)}

    def encode_rarest_first(text: str) -> list[int]:
        return sorted({word_ids[word] for word in _split_words(text)}, reverse=True)

    entries = []
    for template in templates:
        words = encode_rarest_first(template.text)
        min_overlap = math.ceil(threshold * len(words))
        metadata = {
            "template_words": words,
            "needed": min_overlap,
            "label": template.label,
        }
        metadata |= {
            "required": encode_rarest_first(template.required),
            "excluded": encode_rarest_first(template.excluded),
        }
        prefix = words[: len(words) - min_overlap + 1]
        entries += [
            {"word": word, "template_position": pos, **metadata}
            for pos, word in enumerate(prefix)
        ]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), _INDEX_TYPE))
    )


def _find_matching_blocks(
    features: DataFrame, index: DataFrame, ranked_words: Sequence[str], min_overlap: int
) -> DataFrame:
    # The most frequent words come first in ``ranked_words``, so the linear search is short on average.
    word_ids = F.transform(
        "words",
        lambda word: F.array_position(F.lit(list(ranked_words)), word).cast("int"),
    )
    blocks = (
        features.select("row", F.posexplode("blocks").alias("block", "words"))
        .filter(F.size("words") >= min_overlap)
        .withColumn("words", F.sort_array(word_ids, asc=False))
    )
    prefixes = blocks.selectExpr(
        "*",
        f"posexplode(slice(words, 1, size(words) - {min_overlap} + 1)) (position, word)",
    )
    length_filter = "size(words) >= needed"
    positional_filter = "least(size(words) - position, size(template_words) - template_position) >= needed"
    return (
        prefixes.join(with_measured_join_hint(index), "word")
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("overlap", F.array_intersect("template_words", "words"))
        # A pair may join on several prefix words. Keep only the rarest to deduplicate without a shuffle.
        .filter("size(overlap) >= needed AND word = array_max(overlap)")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_separator: str = r"\n",
) -> DataFrame:
    """Find license phrases and template matches in each document.

    Returns one row per input row, including rows with a duplicate or null doc_id:

    - n_words: the word count;
    - places: (start, label) for each phrase match, where start is a zero-based word offset into the whole text;
    - matches: (block, label, containment) for each block and template pair at or above ``threshold``;
    - labels: the sorted, distinct labels from places and matches;
    - score: 1 if a phrase matches, otherwise the maximum containment, or 0 with no match (e.g. null or empty text).

    ``block_separator`` is a regex that must not match any part of a word. The default suits one paragraph per line;
    use blank lines for wrapped text. The corpus is read once and never shuffled.
    """
    min_containment = Fraction(threshold).limit_denominator(10_000)
    min_overlap = min(
        math.ceil(min_containment * len(set(_split_words(template.text))))
        for template in templates
    )
    if min_overlap < 1:
        raise ValueError(
            "The threshold must be above 0, and every template must have a word."
        )
    vocabulary = sorted(
        {
            word
            for _, *text_fields in templates
            for word in _split_words(" ".join(text_fields))
        }
    )
    features = materialize_to_scratch(
        _extract_match_features(docs, phrases, vocabulary, block_separator)
    )
    ranked_words = _sort_words_by_frequency(features, vocabulary)
    index = _build_prefix_index(
        docs.sparkSession, templates, ranked_words, min_containment
    )
    match = F.struct(
        "block", "label", F.expr("size(overlap) / size(template_words) AS containment")
    )
    matches = (
        _find_matching_blocks(features, index, ranked_words, min_overlap)
        .filter(
            "size(array_except(required, words)) = 0 AND NOT arrays_overlap(excluded, words)"
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("found"))
    )
    return features.join(matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "sort_array(places) AS places",
        "coalesce(found, array()) AS matches",
        "sort_array(array_union(places.label, matches.label)) AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(found.containment), 0D)) AS score",
    )
