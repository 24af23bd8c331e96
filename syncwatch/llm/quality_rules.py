"""Rule-based cleaning: remove low-quality lines, then flag documents that lose too much text."""

import re
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwatch.llm.batches import lengths_to_offsets, to_utf8_buffer, with_text_columns
from syncwatch.llm.words import Words, factorize_columns

SYMBOLS = "#*$%&|<>"

# Terminal punctuation at the end of a word, optionally followed by closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""

# Separators between menu items or breadcrumbs.
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•/]\s"

# Lines that consist of one of these labels are links or buttons.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "click here",
    "back to top",
    "skip to content",
    "contact us",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_METRIC_COLUMNS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_navigation_lines": "bigint",
    "n_boilerplate_lines": "bigint",
    "n_punctuation_lines": "bigint",
    "lost_chars": "bigint",
    "clean_text": "string",
}


@dataclass(frozen=True)
class CleaningRules:
    """Line and document thresholds. Character counts are code points, excluding whitespace.

    Attributes:
        max_separator_share: A line with two or more menu separators is classified as navigation
            if its separator-to-word ratio exceeds this value.
        max_boilerplate_words: Lines with more words are exempt from the boilerplate rule.
        max_mark_share: Maximum fraction of a line's characters that may be symbols, `!` or `?`.
            Applies only to lines with at least two of them.
        max_lost_share: Maximum fraction of characters that may be removed from a kept document.
        min_words: Minimum word count of a kept document, before cleaning.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated n-grams.
        repeat_window: The n-gram size, in words.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_separator_share: float = 0.2
    max_boilerplate_words: int = 30
    max_mark_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex for the phrases. It matches nothing if there are none."""
    return f"(?i:{'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(False)


def _count_ascii(lines: pa.Array, characters: str) -> np.ndarray:
    data, offsets = to_utf8_buffer(lines)
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    match_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(match_positions, offsets))


def _evaluate_line_rules(
    lines: pa.Array,
    word_counts: np.ndarray,
    char_counts: np.ndarray,
    rules: CleaningRules,
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule."""
    separator_counts = pc.count_substring_regex(
        lines, MENU_SEPARATOR_PATTERN
    ).to_numpy()
    is_menu = separator_counts > np.maximum(1, rules.max_separator_share * word_counts)
    is_label = _matches_pattern(
        lines,
        rf"^[^\pL\pN]*{_build_phrase_pattern(rules.navigation_labels)}[^\pL\pN]*$",
    )
    has_phrase = _matches_pattern(
        lines, _build_phrase_pattern(rules.boilerplate_phrases)
    )
    is_noisy = _count_ascii(lines, SYMBOLS + "!?") > np.maximum(
        1, rules.max_mark_share * char_counts
    )
    return {
        "navigation": is_menu | is_label,
        "boilerplate": has_phrase & (word_counts <= rules.max_boilerplate_words),
        "punctuation": (word_counts > 0)
        & (is_noisy | ~_matches_pattern(lines, SENTENCE_END_PATTERN)),
    }


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = words.window_starts(width)
    ngram_ids = factorize_columns(
        [words.owners[starts], *(words.ids[starts + i] for i in range(width))]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(width):
        is_covered[repeated_starts + offset] = True
    return words.sum_per_text(is_covered)


def _compute_text_metrics(texts: pa.Array, rules: CleaningRules) -> dict:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[line_lists.offsets.to_numpy()])

    line_words = Words.of(lines)
    words = replace(
        line_words,
        owners=text_indices[line_words.owners],
        counts=sum_by_text(line_words.counts),
    )
    char_counts = line_words.sum_per_text(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )

    is_duplicate = line_words.counts > 0
    line_keys = factorize_columns(
        [text_indices, lines.dictionary_encode().indices.to_numpy()]
    )
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

    metrics = {}
    is_removed = np.zeros(len(lines), bool)
    for rule, fails_rule in _evaluate_line_rules(
        lines, line_words.counts, char_counts, rules
    ).items():
        metrics[f"n_{rule}_lines"] = sum_by_text(fails_rule & ~is_removed)
        is_removed |= fails_rule
    clean_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sum_by_text(~is_removed)), lines.filter(~is_removed)
    )
    return metrics | {
        "n_words": words.counts,
        "word_chars": sum_by_text(char_counts),
        "n_symbols": _count_ascii(texts, SYMBOLS),
        "n_dup_lines": sum_by_text(is_duplicate),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "lost_chars": sum_by_text(char_counts * is_removed),
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def clean_documents(
    docs: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Remove lines that fail the cleaning rules and flag which documents to keep.

    A line is counted under the first rule it fails: *navigation* (a menu or button label),
    *boilerplate* (a short line with a boilerplate phrase) or *punctuation* (no terminal
    punctuation, or too many symbols). Blank lines are preserved. Adds these columns:

    - `clean_text`, `n_<rule>_lines` and `lost_chars` (the character count of the removed lines);
    - metrics of the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words`;
    - `base_failed` (too few words or too much repetition) and `kept` (not `base_failed`, and
      within `max_lost_share`). A value exactly at a threshold passes.

    Each row is processed independently and in full, without a shuffle, so duplicate rows get
    identical results. A null text is treated as empty: all metrics are 0 and `kept` is false.
    """
    metrics_df = with_text_columns(
        docs, partial(_compute_text_metrics, rules=rules), _METRIC_COLUMNS
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_loss_limit = F.col("lost_chars") <= rules.max_lost_share * F.col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )
