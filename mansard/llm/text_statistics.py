"""Counts of words, symbols and repetition in a text, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mansard.llm.expressions import array_sum, let
from mansard.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def visible_characters(text: Column) -> Column:
    """The number of code points in words."""
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), "")
    )


def text_statistics(text: Column) -> Column:
    """A struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    A duplicate line has a word and equals an earlier line. A repeated word lies in a window of
    ``REPEAT_WINDOW`` words that the text has twice or more. A null text has zeros throughout.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)

    def count(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_))
            ),
            "n_repeat_words": let(_sliding_windows(words), _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), count)


def _sliding_windows(words: Column) -> Column:
    # Indexing takes constant time here, whereas every slice would copy the whole array.
    def window(first: Column, at: Column) -> Column:
        return F.concat_ws(
            " ", first, *(words[at + step] for step in range(1, REPEAT_WINDOW))
        )

    count = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    return F.transform(F.slice(words, 1, count), window)


def _count_repeated_words(windows: Column) -> Column:
    """Sorting brings equal windows together, so a long text costs n log n."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (entry["words"] == before["words"]) | (
                entry["words"] == after["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def until_next(start: Column, at: Column) -> Column:
            return F.least(F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, until_next))

    def with_start(words: Column, at: Column) -> Column:
        return F.struct(words.alias("words"), at.alias("start"))

    placed = F.transform(windows, with_start)
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(placed), repeated_starts), covered)
    )
