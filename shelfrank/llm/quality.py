"""Document quality rules, compiled from a table of thresholds into one projection of built-in functions."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import WORD_PATTERN, temp_column_name


class QualityRule(NamedTuple):
    """Inclusive ``low`` and ``high`` bounds for a measure; None means unbounded."""

    measure: str
    low: float | None = None
    high: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", 10, 100_000),
    QualityRule("mean_word_length", 3, 10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.04),
    QualityRule("dup_line_ratio", high=0.3),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# The most frequent function words in English, French, German and Spanish, one line per language.
DEFAULT_STOP_WORDS = """
a and are as at be by for from have in is it not of on or that the this to was with
au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
al con de del el en es la las lo los no para por que se su un una y
""".split()

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Maps each ratio to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
MEASURES = frozenset(_RATIOS).union(*_RATIOS.values())


def apply_quality_rules(
    docs: DataFrame,
    rules: Iterable[tuple] = DEFAULT_RULES,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Add a column for each quality measure, plus ``base_failed``, ``failed_rules`` and ``kept``.

    ``rules`` are (measure, low, high) tuples, such as rows collected from a table. ``failed_rules`` lists
    the measures that are out of bounds. Regardless of the rules, a text fails the base check if it has
    fewer than 10 words or more than 20% of its words are in repeated 5-grams. Words are delimited by ASCII
    whitespace, and only lines containing a word are counted.

    A null or empty text has counts and ratios of 0 and fails the base check. Long texts are not truncated.
    Thresholds are inclusive. Results depend only on ``text``, so duplicate rows get the same result.
    Existing columns with the same names as the outputs are replaced. Empty input yields empty output.
    """
    rules = [QualityRule(*rule) for rule in rules]
    if unknown := {rule.measure for rule in rules} - MEASURES:
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {sorted(MEASURES)}"
        )
    text = F.coalesce("text", F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = _evaluate_once(
        tokenized,
        lambda parts: _compute_counts(text, parts.words, parts.lines, stop_words),
    )
    temp_col = temp_column_name()
    # Emit the result struct from a generator so Spark computes it once, even when filtering on its fields.
    evaluated = docs.select(
        "*",
        F.explode(
            F.array(_evaluate_once(counts, lambda c: _evaluate_rules(c, rules)))
        ).alias(temp_col),
    )
    result_cols = evaluated.schema[temp_col].dataType.names
    return evaluated.drop(*result_cols).select("*", f"{temp_col}.*").drop(temp_col)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a bound variable so Spark does not recompute it on every lambda call."""
    return F.transform(F.array(value), func)[0]


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(
                words, lambda word: F.rtrim(word, F.lit(".,;:!?")).isin(stop_word_forms)
            )
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": F.regexp_count(
            text, F.lit(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)")
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_ngrams, i - 1).window, F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            _evaluate_once(
                _evaluate_once(F.sort_array(indexed), find_repeat_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), ngram_at)
    return F.when(
        F.size(words) > REPEAT_WINDOW, _evaluate_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def _evaluate_rules(counts: Column, rules: list[QualityRule]) -> Column:
    ratios = {
        name: F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )
        for name, (numerator, denominator) in _RATIOS.items()
    }

    def get_failed_measure(rule: QualityRule) -> Column:
        value = ratios.get(rule.measure, counts[rule.measure])
        return F.when(
            (value < F.lit(rule.low)) | (value > F.lit(rule.high)), rule.measure
        )

    failed_rules = F.array_compact(
        F.array(*map(get_failed_measure, rules)).cast("array<string>")
    )
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    base_failed = (counts.n_words < MIN_WORDS) | is_repetitive
    passed = ~base_failed & (F.size(failed_rules) == 0)
    result = counts
    for name, value in (
        ratios
        | {"base_failed": base_failed, "failed_rules": failed_rules, "kept": passed}
    ).items():
        result = result.withField(name, value)
    return result
