"""Line-level cleaning: remove lines that fail a rule, then evaluate the remaining document.

A menu or a copyright notice is no reason to drop a good page, but a page that consists mostly of
such lines is not worth keeping. Everything here is a built-in expression on one row, so cleaning is
a scan without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.llm.expressions import array_sum, let
from mansard.llm.text_statistics import has_word, visible_characters, word_count

RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Filter settings for lines and documents. Phrases are case-insensitive regular expressions."""

    # Navigation: short items between separators, or a line that is just the label of a link.
    separators: str = r"\s(?:[|>»›•·/]|::)\s"
    max_words_per_item: int = 4
    link_labels: tuple[str, ...] = (
        "home",
        "menu",
        "next(?: page)?",
        "previous(?: page)?",
        "back to top",
        "skip to (?:main )?content",
        "read more",
        "(?:log|sign) ?(?:in|out|up)",
        r"share(?: this| on \w+)?",
        r"\d+ (?:comments?|likes?|shares?|views?)",
    )
    # Boilerplate: a notice, as opposed to a longer paragraph that happens to mention one.
    notices: tuple[str, ...] = (
        "all rights reserved",
        r"copyright (?:©|\(c\)|\d{4})",
        r"© ?\d{4}",
        "(?:released|licensed|distributed) under",
        "spdx-license-identifier",
        "(?:privacy|cookie) policy",
        "terms of (?:use|service)",
        "uses? cookies",
        "enable javascript",
        "subscribe to our",
        "lorem ipsum",
    )
    max_notice_characters: int = 200
    # Punctuation: the line has no sentence terminator, or too many runs of symbols or punctuation.
    sentence_end: str = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？]"""
    litter: str = r"[#*$%&|<>=~^]{2,}|[!?]{2,}"
    max_litter_per_word: float = 0.25
    # Maximum fraction of visible characters that can be removed before a document is rejected.
    max_loss: float = 0.5

    def fault(self, line: Column) -> Column:
        """Return the first of ``RULES`` that a line fails, or null if it passes or is blank."""
        num_words = word_count(line)

        def is_menu(num_separators: Column) -> Column:
            num_items = num_separators + 1
            return (num_items >= 3) & (
                num_words - num_separators <= num_items * self.max_words_per_item
            )

        def has_excess_symbols(num_symbol_runs: Column) -> Column:
            return (num_symbol_runs > 1) & (
                num_symbol_runs > num_words * self.max_litter_per_word
            )

        num_separators = F.regexp_count(line, F.lit(self.separators))
        is_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(self.link_labels)})\W*$")
        is_short = F.length(line) <= self.max_notice_characters
        return (
            F.when(~has_word(line), F.lit(None))
            .when(let(num_separators, is_menu) | is_label, "navigation")
            .when(
                is_short & line.rlike(f"(?i){'|'.join(self.notices) or '(?!)'}"),
                "boilerplate",
            )
            .when(~line.rlike(self.sentence_end), "punctuation")
            .when(
                let(F.regexp_count(line, F.lit(self.litter)), has_excess_symbols),
                "punctuation",
            )
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the number of lines removed by each rule, ``lost_share`` and ``kept``.

    A document is kept if some text remains and ``lost_share`` is at most ``rules.max_loss``. Blank
    lines are preserved and not counted. A text that is null or has no words has a ``lost_share`` of
    0 and is not kept. Each row is cleaned independently and in full, regardless of its id or
    length. Existing columns with the output names are replaced.
    """

    def classify_line(line: Column) -> Column:
        return F.struct(line.alias("line"), rules.fault(line).alias("fault"))

    def summarize(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.fault == rule)).cast("long")

        passed = F.filter(lines, lambda line: line.fault.isNull())["line"]
        failed = F.filter(lines, lambda line: line.fault.isNotNull())["line"]
        removed_chars = array_sum(F.transform(failed, visible_characters))
        removed_ratio = let(
            removed_chars,
            lambda n: F.when(n > 0, n / visible_characters(text)).otherwise(0.0),
        )
        return F.struct(
            F.array_join(passed, "\n").alias("clean_text"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in RULES),
            removed_ratio.alias("lost_share"),
        )

    text = F.coalesce("text", F.lit(""))
    summary = F.col("clean_text")
    output_cols = ("clean_text", *(f"n_{rule}_lines" for rule in RULES), "lost_share")
    cleaned = docs.withColumn(
        "clean_text", let(F.transform(F.split(text, "\n"), classify_line), summarize)
    )
    return cleaned.withColumns(
        {name: summary[name] for name in output_cols}
    ).withColumn(
        "kept", has_word(F.col("clean_text")) & (F.col("lost_share") <= rules.max_loss)
    )
