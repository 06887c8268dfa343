"""Sentence-based licence detection (after German, Manabe and Inoue, ASE 2010), using only Spark SQL functions.

Each text is split into sentences. Those containing a legal keyword are normalised and classified with the patterns
in :mod:`.license_rules`, and the resulting sequence of sentence ids is matched against ordered rules.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from scorebox.llm.license_rules import EQUIVALENTS, KEYWORDS, RULES, SENTENCES, Rule
from scorebox.llm.tasks import text_column

# Placeholder ids for an unrecognised sentence with a legal keyword, and for a run of sentences with no keyword.
UNKNOWN, _OTHER = "unknown", "~"

# Split at punctuation followed by whitespace (except in "v. 2" or "License: MIT"), at a line with no words, and
# before a line that starts a notice. Other line breaks are treated as line wrapping.
_SENTENCE_END = (
    r"[.!?:](?<!\bv\.)(?<!identifier:)(?<!licen[cs]e:)\s"
    r"|\n[^\p{L}\p{N}\n]*+(?=\n|copyright (?:\(c\)|\d)|spdx-|licen[cs]e:|all rights reserved)"
)
# A tag such as "SPDX-License-Identifier: MIT" extends to the end of its line.
_TAG_LINE = r"(licen[cs]e(?:-identifier)?:[^\n]++)"


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Scan the full text of each document and add the detected licences, without a shuffle.

    ``licenses`` holds the distinct licences in order of appearance, and ``license`` is the first one, or null.
    ``sentence_ids`` holds the ids of all legal sentences; rows with an ``unknown`` id are worth a manual review.
    Null or empty text yields empty arrays. Duplicate rows and all other columns are preserved, including nulls,
    except that existing columns with the output names are overwritten.
    """

    def has_legal_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in keywords))

    def classify_sentence(normalised: Column) -> Column:
        cases = (
            when(normalised.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        )
        return coalesce(when(normalised.isNull(), _OTHER), *cases, lit(UNKNOWN))

    def extract_sentence_ids(text: Column) -> Column:
        sentences = split(regexp_replace(text, _TAG_LINE, "$1.\n"), _SENTENCE_END)
        normalised = transform(
            sentences,
            lambda sentence: when(has_legal_keyword(sentence), normalise(sentence)),
        )
        return when(
            has_legal_keyword(text), transform(normalised, classify_sentence)
        ).otherwise(array().cast("array<string>"))

    # Explode a single-element array so Spark evaluates the expression once, not once per use in a later filter.
    tmp_col = f"_{uuid.uuid4().hex}"
    docs = docs.withColumn(
        tmp_col,
        explode_outer(
            transform(array(lower(text_column(text_col))), extract_sentence_ids)
        ),
    )
    docs = docs.withColumn("licenses", match_rules(col(tmp_col), rules)).withColumn(
        "license", get("licenses", 0)
    )
    return docs.withColumn("sentence_ids", array_remove(tmp_col, _OTHER)).drop(tmp_col)


def normalise(sentence: Column) -> Column:
    """Strip punctuation, comment markers and line breaks from a lower-case sentence and standardise its spelling."""
    words = regexp_replace(
        replace(sentence, lit("©"), lit(" c ")), r"[^\p{L}\p{N}]+", " "
    )
    return trim(
        reduce(
            lambda acc, substitution: regexp_replace(acc, *substitution),
            EQUIVALENTS,
            words,
        )
    )


def match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the licences whose rules match an array of sentence ids.

    The array is serialised as ``<one><two>``, then each rule in turn replaces its matches with its bracketed licence.
    """

    def apply_rule(sequence: Column, rule: Column) -> Column:
        rewritten = regexp_replace(sequence, rule["pattern"], rule["result"])
        return when(sequence.contains(rule["opening"]), rewritten).otherwise(sequence)

    def extract_licenses(sequence: Column) -> Column:
        regular, fallback = (
            regexp_extract_all(sequence, lit(regex))
            for regex in (r"\[(.*?)\]", r"\{(.*?)\}")
        )
        return array_distinct(when(sequence.contains("["), regular).otherwise(fallback))

    serialised = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    serialised = regexp_replace(
        serialised, f"<{_OTHER}[<>{_OTHER}]*{_OTHER}>", f"<{_OTHER}>"
    )
    licenses = aggregate(
        array(*map(_compile_rule, rules)), serialised, apply_rule, extract_licenses
    )
    return when(size(sentence_ids) > 0, licenses).otherwise(sentence_ids)


def _compile_rule(rule: Rule) -> Column:
    gap_pattern = f"(?:<(?:{_OTHER}|{UNKNOWN})>){{0,{rule.gap}}}"
    return struct(
        lit(f"<{rule.sentences[0]}>").alias("opening"),
        lit(
            gap_pattern.join(f"<{re.escape(sentence)}>" for sentence in rule.sentences)
        ).alias("pattern"),
        lit(f"{{{rule.license}}}" if rule.fallback else f"[{rule.license}]").alias(
            "result"
        ),
    )
